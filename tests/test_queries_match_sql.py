"""Each query with a SQL statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from paidlens import analytics, jobs
from paidlens.plans import sql

from .compare import assert_same_rows
from .conftest import tables_dir


def _job(name):
    return getattr(jobs, name, None) or getattr(analytics, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.available())
def test_query_matches_sql(spark, name, scale):
    folder = tables_dir(scale)
    assert_same_rows(_job(name)(spark, folder), sql.load(name), folder)
