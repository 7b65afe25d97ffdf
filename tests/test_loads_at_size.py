"""What keeps loads in proportion to their input: shuffles, micro-batches and looks at a table's versions."""

from __future__ import annotations

import datetime as dt

import pytest
from paidlens.session import TASK_BYTES, TASK_BYTES_CONF, apply_job_conf
from paidlens.sources.store import StoredTable

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(4)]


def shuffles(df):
    """How many sorts and aggregates there are after the last shuffle, before it, and so on down to the scan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [part.count("Aggregate") + part.count("Sort") + part.count("WindowGroupLimit") for part in plan.split("Exchange")]


@pytest.fixture
def rates(spark):
    return spark.createDataFrame([], "from_currency_id int, rate decimal(11,6)")


def test_versions_are_listed_once_and_others_seen(spark, tmp_path, monkeypatch):
    schema = spark.createDataFrame([], "day date, n long").schema
    first, second = StoredTable(spark, f"{tmp_path}/table", schema), StoredTable(spark, f"{tmp_path}/table", schema)
    first.replace(spark.createDataFrame([(DAYS[0], 1)], schema))
    assert second.version().number == first.version().number == 1
    monkeypatch.setattr(StoredTable, "versions", lambda table: pytest.fail("listed again"))
    first.replace(spark.createDataFrame([(DAYS[1], 2), (None, 3)], schema))
    first.replace(spark.createDataFrame([(None, 4)], schema), [None])
    assert second.version().number == 3 and second.changed_days(second.version(1)) == ["2024-01-02", None]
    assert sorted(row["n"] for row in second.read().collect()) == [1, 2, 4]


def test_tasks_stay_small_unless_a_size_is_set(spark):
    session = spark.newSession()
    apply_job_conf(session)
    assert session.conf.get(TASK_BYTES_CONF) == str(TASK_BYTES)
    session.conf.set(TASK_BYTES_CONF, "8m")
    apply_job_conf(session)
    assert session.conf.get(TASK_BYTES_CONF) == "8m"
