"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["perf_report", "slot_report", "keyword_report", "geo_report", "ad_elements",
          "geo_codes", "fx_rates", "first_visits", "journey_touches", "user_profiles", "user_ltv"]


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.9g}")
    if isinstance(v, Decimal):
        return (1, format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return (1, format(Decimal(v), "f"))
    if isinstance(v, dt.datetime):
        return (2, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (2, v.isoformat())
    return (3, str(v))


def canonical(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, sql: str, folder: str) -> None:
    cols, expected = duck_rows(sql, folder)
    assert list(df.columns) == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    got, want = canonical(actual), canonical(expected)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        have = set(got)
        missing = [r for r in want if r not in have]
        raise AssertionError(f"{len(missing)} rows differ, e.g. {missing[:3]}")
