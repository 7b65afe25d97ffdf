"""Row filters on report lines, visits and touches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paidlens.functions.classify import contains_ci
from paidlens.functions.parsing import col, parse_day


def keep_dated_rows(df: DataFrame, column: str = "day") -> DataFrame:
    """Drop title, header and total lines: the first field must parse as a date."""
    return df.where(parse_day(column).isNotNull())


def drop_banner_rows(df: DataFrame, column: str, title: str) -> DataFrame:
    """For undated exports: drop ``Account``/``Total`` lines and the report title line."""
    first_word = F.substring_index(F.col(column), " ", 1)
    banner = F.col(column).isin("Account", "Total") | (first_word == title)
    return df.where(~F.coalesce(banner, F.lit(False)))


def drop_incomplete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop every line with a NULL in any of ``columns`` (Bing preamble, footer, blanks)."""
    return df.dropna(how="any", subset=columns)


def dedupe_lines(df: DataFrame) -> DataFrame:
    """Identical repeated export lines (same file and line number) give one row.

    Hardly any line is repeated, so they are dealt out first: looking for copies in each split before
    the shuffle would sort all of it for nothing.
    """
    return df.repartition("file_name", "line_no").dropDuplicates(["file_name", "line_no"])


def account_name_rule(account: str | Column, include: list[str] | None = None,
                      exclude: list[str] | None = None) -> Column:
    """Case-insensitive account-name rule: contains every ``include``, no ``exclude``.

    A NULL account name contains nothing, so it passes ``exclude`` and fails
    ``include``.
    """
    rule = F.lit(True)
    for text in include or []:
        rule = rule & F.coalesce(contains_ci(account, text), F.lit(False))
    for text in exclude or []:
        rule = rule & ~F.coalesce(contains_ci(account, text), F.lit(False))
    return rule


def select_accounts(df: DataFrame, include: list[str] | None = None,
                    exclude: list[str] | None = None, ids: DataFrame | None = None,
                    column: str = "account") -> DataFrame:
    """Limit a report to accounts by name rule, or to an explicit account list."""
    out = df.where(account_name_rule(column, include, exclude))
    if ids is not None:
        out = out.join(F.broadcast(ids.select(column).distinct()), column, "left_semi")
    return out


def filter_date_range(df: DataFrame, column: str, first: dt.date, last: dt.date) -> DataFrame:
    """Keep rows whose day lies in ``[first, last]``."""
    return df.where(F.col(column).between(F.lit(first), F.lit(last)))


def last_n_days(as_of: dt.date, n: int) -> tuple[dt.date, dt.date]:
    """The days T-n to T-1."""
    return as_of - dt.timedelta(days=n), as_of - dt.timedelta(days=1)


def date_preset(preset: str, as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Vendor date presets: yesterday, last 7 or 14 days, or the last six whole months."""
    if preset == "YESTERDAY":
        return last_n_days(as_of, 1)
    if preset == "LAST_7_DAYS":
        return last_n_days(as_of, 7)
    if preset == "LAST_14_DAYS":
        return last_n_days(as_of, 14)
    if preset == "LAST_SIX_MONTHS":
        month_start = as_of.replace(day=1)
        year, month = month_start.year, month_start.month - 6
        while month < 1:
            month += 12
            year -= 1
        return dt.date(year, month, 1), month_start - dt.timedelta(days=1)
    raise ValueError(f"unknown date preset {preset!r}")


def filter_active(df: DataFrame, metric: str = "impressions") -> DataFrame:
    """Keep rows with a positive metric (impressions, or clicks)."""
    return df.where(F.col(metric) > 0)


def filter_paid_search(visits: DataFrame) -> DataFrame:
    """First visits whose level-2 category is exactly ``Paid Search``."""
    return visits.where(F.col("attr_category_level_2") == "Paid Search")


def filter_paid_touches(touches: DataFrame) -> DataFrame:
    """Touches with medium exactly ``cpc`` and a non-NULL first-paid-touch credit."""
    return touches.where((F.col("medium") == "cpc") & F.col("first_paid_touch").isNotNull())


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def payment_between(ts: str | Column, after: dt.datetime, before: dt.datetime) -> Column:
    """``after < ts < before`` on a timestamp without zone."""
    ts = col(ts)
    return (ts > F.lit(after).cast("timestamp_ntz")) & (ts < F.lit(before).cast("timestamp_ntz"))


def payment_days(ts: str | Column, first: dt.date, last: dt.date) -> Column:
    """The payment's calendar day lies in ``[first, last]``."""
    return col(ts).cast("date").between(F.lit(first), F.lit(last))
