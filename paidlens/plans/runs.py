"""Daily runs: what a scheduler calls once per run date, and their replay over many dates.

Attribution is stored by payment day. A run replaces exactly the payment window it computes; rows
of the window's first and last day that lie outside it are carried over. So each run is safe to
repeat, and consecutive runs neither lose nor double a payment at a window's edge.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paidlens.functions.classify import event_day
from paidlens.operators.filters import payment_between, payment_days
from paidlens.operators.lookups import adgroup_lookup, usd_rate
from paidlens.operators.restatement import LTV_COLUMNS, awaits_names, backfill_names, refresh_ltv
from paidlens.plans import attribution, facts, feeds
from paidlens.session import fresh_folder
from paidlens.sources.store import StoredTable, table_schema
from paidlens.sources.tables import Tables

PAY_DAY = "pay_day"
PAID_AT = "first_successful_payment_transferred"


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def payment_table(spark: SparkSession, path: str, like: DataFrame) -> StoredTable:
    """A stored attribution table with the columns of ``like``."""
    return StoredTable(spark, path, T.StructType([*like.schema, T.StructField(PAY_DAY, T.DateType())]), PAY_DAY)


def replace_payment_window(table: StoredTable, rows: DataFrame, in_window: Column, days: list[dt.date],
                           batch: str | None = None) -> None:
    """Replace the stored rows of a payment window by ``rows``, which must lie inside it.

    ``days`` are all days that the window touches.
    """
    carried = table.read(days).where(~F.coalesce(in_window, F.lit(False)))
    table.replace(rows.withColumn(PAY_DAY, event_day(PAID_AT)).unionByName(carried), days, batch)


def store_history(table: StoredTable, rows: DataFrame, batch: str) -> None:
    """Store attribution rows of any payment days, in the place of what those days held."""
    table.replace(rows.withColumn(PAY_DAY, event_day(PAID_AT)), batch=batch)


def store_first_visit_run(spark: SparkSession, path: str, rows: DataFrame, as_of: dt.date,
                          days: int = 9) -> DataFrame:
    """Store a first-visit run, which replaces payment days T-9..T-1; returns those days."""
    window = days_between(as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1))
    rows = rows.select(*attribution.V1_COLUMNS)
    table = payment_table(spark, path, rows)
    replace_payment_window(table, rows, payment_days(PAID_AT, window[0], window[-1]), window)
    list_unnamed(table, window)
    return table.read(window).select(*attribution.V1_COLUMNS)


def store_journey_run(spark: SparkSession, path: str, rows: DataFrame, paid_after: dt.datetime,
                      paid_before: dt.datetime, batch: str | None = None) -> DataFrame:
    """Store a journey run, which replaces payments strictly inside its window; returns those."""
    window = payment_between(PAID_AT, paid_after, paid_before)
    days = days_between(paid_after.date(), (paid_before - dt.timedelta(microseconds=1)).date())
    rows = rows.select(*attribution.V2_COLUMNS)
    table = payment_table(spark, path, rows)
    replace_payment_window(table, rows, window, days, batch)
    return table.read(days).where(window).select(*attribution.V2_COLUMNS)


# Repairs of stored attribution --------------------------------------------------

UNNAMED_SCHEMA = table_schema("engine string, campaign_id long, adgroup_id long, pay_day date")


def unnamed_table(table: StoredTable) -> StoredTable:
    """For each payment day of an attribution table, the ad IDs that still lack a name."""
    return StoredTable(table.spark, f"{table.path}-unnamed", UNNAMED_SCHEMA, PAY_DAY)


def list_unnamed(table: StoredTable, days: Iterable[dt.date] | None = None) -> None:
    """Bring the list of unnamed ads up to date for ``days``, or for all days."""
    ids = table.read(days).where(awaits_names()).select(*UNNAMED_SCHEMA.fieldNames()).distinct()
    unnamed_table(table).replace(ids, days)


def repair_names(table: StoredTable, elements: DataFrame, since: dt.date) -> list[dt.date]:
    """Name stored first visits whose ads have entered the dimension since; returns the days rewritten.

    The list of unnamed ads is matched with the dimension. Only days with a match are read.
    """
    named = adgroup_lookup(elements).where("account_name is not null").select("engine", "campaign_id", "adgroup_id")
    waiting = unnamed_table(table).read().where(F.col(PAY_DAY) >= F.lit(since))
    matched = waiting.join(named, ["engine", "campaign_id", "adgroup_id"], "left_semi").select(PAY_DAY).distinct()
    days = sorted(row[PAY_DAY] for row in matched.collect())  # at most one per calendar day
    if days:
        table.replace(backfill_names(table.read(days), elements, since), days)
        list_unnamed(table, days)
    return days


def refresh_stored_ltv(table: StoredTable, user_ltv: DataFrame, as_of: dt.date, days: int = 60) -> list[dt.date]:
    """Bring the lifetime values of recent payers up to date; returns the days rewritten.

    Only days on which some user's value has changed are written again.
    """
    recent = table.read(days_between(as_of - dt.timedelta(days=days), as_of + dt.timedelta(days=days)))
    fresh = refresh_ltv(recent.withColumn("before", F.struct(*LTV_COLUMNS)), user_ltv, as_of, days)
    changed = fresh.where(~F.struct(*LTV_COLUMNS).eqNullSafe(F.col("before"))).select(PAY_DAY).distinct()
    found = sorted(row[PAY_DAY] for row in changed.collect())
    if found:
        table.replace(fresh.where(F.col(PAY_DAY).isin(found)), found)
    return found


# Replays --------------------------------------------------------------------------


def run_name(run_date: dt.date) -> str:
    return f"run {run_date}"


def unfinished(table: StoredTable, start: dt.date, end: dt.date) -> Iterator[dt.date]:
    """The run dates from ``start`` to ``end`` that a table has yet to take in."""
    done = set(table.version().batches)
    return (day for day in days_between(start, end) if run_name(day) not in done)


def replay_journey_runs(spark: SparkSession, store: str, candidates: DataFrame,
                        start: dt.date, end: dt.date) -> DataFrame:
    """Replay the daily journey run for every date from ``start`` to ``end``, in order.

    ``candidates`` holds the attribution rows for the whole replayed range;
    it is materialised once in the shared checkpoint folder and every run
    takes its own payment window from it, so the inputs are scanned once.
    The stored table knows its finished runs; a restarted replay resumes after them.
    """
    staged = candidates.select(*attribution.V2_COLUMNS)
    table = payment_table(spark, store, staged)
    todo = list(unfinished(table, start, end))
    staged = staged.checkpoint(eager=True) if todo else staged
    for run_date in todo:
        after, before = attribution.v2_window(run_date)
        window = payment_between(PAID_AT, after, before)
        store_journey_run(spark, store, staged.where(window), after, before, run_name(run_date))
    return table.read().select(*attribution.V2_COLUMNS)


def lines_by_pull_date(report: DataFrame, folder: str) -> DataFrame:
    """Export lines sorted into a folder per date on which they were pulled, ``pulled_on``.

    So a run that asks for its own date opens only that date's files, however long the history is.
    """
    (report.withColumn("pulled_on", F.col("pulled_at").cast("date")).hint("rebalance", "pulled_on")
     .write.partitionBy("pulled_on").parquet(folder))
    return report.sparkSession.read.parquet(folder)


LOG_SCHEMA = "run_date date, fact string, files bigint, fact_rows bigint, fact_impressions bigint"


def replay_fact_loads(spark: SparkSession, t: Tables, store: str, start: dt.date, end: dt.date) -> DataFrame:
    """Load the spend, slot and quality facts below ``store``, one run per date; returns the run log.

    A run reads only the lines pulled on its date and restates the days that they hold. The three
    facts are independent, so they are loaded side by side. The log has one row per run and fact: the
    files read, and the rows and impressions that the fact held afterwards.
    """
    rate = usd_rate(t.fx_rates)
    loads = {  # report, how its lines are typed, stored fact, and how typed lines get there
        "spend": (t.perf_report, lambda report: facts.spend_rows_in_gbp(feeds.spend_rows(report), rate),
                  facts.spend_table(spark, f"{store}/spend"), facts.merge_spend_rows),
        "slot": (t.slot_report, feeds.slot_lines, StoredTable(spark, f"{store}/slot", facts.SLOT_STORED_SCHEMA),
                 lambda table, lines, *run: facts.merge_newer_days(table, facts.slot_fact_rows(lines, rate), *run)),
        "quality": (t.keyword_report, feeds.keyword_lines,
                    StoredTable(spark, f"{store}/quality", facts.QUALITY_STORED_SCHEMA),
                    lambda table, lines, *run: facts.merge_newer_days(table, facts.quality_fact_rows(lines), *run)),
    }

    def replay(fact: str) -> list[tuple]:
        report, typed, table, load = loads[fact]
        pulled = F.col("pulled_at").cast("date")
        report = report.where(pulled.between(F.lit(start), F.lit(end)))
        files = dict(tuple(row) for row in report.groupBy(pulled).agg(F.countDistinct("file_name")).collect())
        todo = [day for day in unfinished(table, start, end) if day in files]  # a date without lines changes nothing
        if todo:
            lines = typed(lines_by_pull_date(report.where(pulled.isin(todo)), fresh_folder(spark, f"pulls-{fact}")))
            days = dict(tuple(row) for row in lines.groupBy(pulled).agg(F.collect_set("day")).collect())
            last = max(table.version().batches, default="")
            for day in todo:  # runs are in order, so only a store with later runs needs a look at what it holds
                load(table, lines.where(F.col("pulled_on") == F.lit(day)), run_name(day), days.get(day, []) if run_name(day) > last else None)
        written = {(row["change"], f"day={row['day']}"): row for row in table.changes().groupBy("change", "day").agg(
            F.count("*").alias("n"), F.coalesce(F.sum("impressions"), F.lit(0)).alias("impressions")).collect()}
        states, known = {}, set()
        for number in table.versions():
            version = table.version(number)
            held = [written[change, day] for day, changes in version.days.items() for change in changes]
            for batch in set(version.batches) - known:
                states[batch] = sum(row["n"] for row in held), sum(row["impressions"] for row in held)
            known.update(version.batches)
        log, state = [], (0, 0)
        for day in days_between(start, end):
            state = states.get(run_name(day), state)
            log.append((day, fact, files.get(day, 0), *state))
        return log

    with ThreadPoolExecutor(len(loads)) as side_by_side:
        logs = list(side_by_side.map(replay, loads))
    return spark.createDataFrame([row for log in logs for row in log], LOG_SCHEMA)
