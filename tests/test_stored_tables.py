"""Stored tables: replaced days, repeated batches, stopped runs and earlier versions."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from paidlens.sources.store import StoredTable

MONDAY, TUESDAY, FRIDAY = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 5)


@pytest.fixture
def table(spark, tmp_path):
    schema = spark.createDataFrame([], "day date, name string, n long").schema
    return StoredTable(spark, f"{tmp_path}/{uuid.uuid4().hex}", schema)


def rows(spark, *values):
    return spark.createDataFrame(list(values), "day date, name string, n long")


def held(table, **which):
    return sorted(map(tuple, table.read(**which).collect()), key=repr)


def test_replaces_only_the_given_days(spark, table):
    assert held(table) == []
    table.replace(rows(spark, (MONDAY, "a", 1), (TUESDAY, "b", 2), (TUESDAY, None, None)))
    table.replace(rows(spark, (TUESDAY, "c", 3)), days=[TUESDAY, FRIDAY])
    assert held(table) == [(MONDAY, "a", 1), (TUESDAY, "c", 3)]
    table.replace(rows(spark), days=[MONDAY])
    assert held(table) == [(TUESDAY, "c", 3)]
    assert held(table, days=[MONDAY, FRIDAY]) == []
    assert held(table, version=1) == [(MONDAY, "a", 1), (TUESDAY, "b", 2), (TUESDAY, None, None)]


def test_rows_may_come_from_the_table_itself(spark, table):
    table.replace(rows(spark, (MONDAY, "a", 1), (TUESDAY, "b", 2)))
    table.replace(table.read().selectExpr("day", "name", "n + 1 AS n"))
    assert held(table) == [(MONDAY, "a", 2), (TUESDAY, "b", 3)]


def test_a_repeated_batch_adds_nothing(spark, table):
    batch = rows(spark, (MONDAY, "a", 1))
    assert table.append(batch, "first") and table.append(batch, "second")
    assert not table.append(batch, "first") and not table.replace(batch, batch="second")
    assert held(table) == [(MONDAY, "a", 1)] * 2


def test_a_stopped_run_leaves_the_table_as_it_was(spark, table, monkeypatch):
    table.replace(rows(spark, (MONDAY, "a", 1)))

    def killed(version):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(table, "_publish", killed)
        with pytest.raises(KeyboardInterrupt):
            table.replace(rows(spark, (MONDAY, "b", 2), (TUESDAY, "c", 3)))
    assert held(table) == [(MONDAY, "a", 1)]
    assert len(os.listdir(f"{table.path}/data")) == 2  # the files are there, but no version names them


def test_rows_outside_the_days_or_of_a_second_run_fail(spark, table, monkeypatch):
    with pytest.raises(ValueError, match="outside"):
        table.replace(rows(spark, (MONDAY, "a", 1)), days=[TUESDAY])
    assert held(table) == []
    seen = table.version()
    table.replace(rows(spark, (MONDAY, "a", 1)))
    monkeypatch.setattr(table, "version", lambda number=None: seen)  # as a run that began before
    with pytest.raises(RuntimeError, match="another run"):
        table.replace(rows(spark, (MONDAY, "b", 2)))
    monkeypatch.undo()
    assert held(table) == [(MONDAY, "a", 1)]
