"""Named jobs: each takes ``(spark, tables_dir)`` and returns its result DataFrame.

``tables_dir`` holds the input tables as Parquet (``perf_report.parquet``,
``fx_rates.parquet``, ...). Jobs write below the warehouse folder
(``spark.paidlens.warehouse``, else a fresh folder under the shared checkpoint folder) and return what
they wrote, read back. ``store`` names the folder of the lasting tables that a job maintains (see
``paidlens.warehouse``).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidlens.operators.filters import payment_between
from paidlens.plans import attribution, facts, feeds, reports
from paidlens.plans.runs import (
    PAID_AT,
    days_between,
    refresh_stored_ltv,
    repair_names,
    replay_fact_loads,
    replay_journey_runs,
)
from paidlens.session import apply_job_conf, fresh_folder
from paidlens.sources.exports import read_exports
from paidlens.sources.sinks import replace_partitions, replace_table
from paidlens.sources.tables import Tables
from paidlens.warehouse import Warehouse

DEFAULT_RUN_DATE = dt.date(2025, 1, 1)
DEFAULT_BACKFILL_START = dt.date(2024, 9, 11)
NAME_REPAIR_SINCE = dt.date(2018, 3, 1)
DEFAULT_INGEST_START, DEFAULT_INGEST_END = dt.date(2024, 9, 2), dt.date(2025, 1, 7)


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    apply_job_conf(spark)
    return Tables(spark, tables_dir)


def _written(spark: SparkSession, df: DataFrame, name: str,
             partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a fresh table and return it read back."""
    path = fresh_folder(spark, name)
    if partition_by:
        replace_partitions(df, path, partition_by)
    else:
        replace_table(df, path)
    return spark.read.parquet(path).select(*df.columns)


# Feeds -----------------------------------------------------------------------


def google_adgroup_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the Google ad-group export into the spend staging folder."""
    t = _tables(spark, tables_dir)
    return _written(spark, feeds.google_adgroup_feed(t.perf_report), "staging-google-adgroup")


def google_app_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the Google app-campaign export into the spend staging folder."""
    t = _tables(spark, tables_dir)
    return _written(spark, feeds.google_app_feed(t.perf_report), "staging-google-app")


def bing_adgroup_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the Bing ad-group export into the spend staging folder."""
    t = _tables(spark, tables_dir)
    return _written(spark, feeds.bing_adgroup_feed(t.perf_report), "staging-bing-adgroup")


def google_combined_feed(spark: SparkSession, tables_dir: str,
                         as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Stage the last seven days of both Google feeds as one declared batch.

    The batch folder is named for its engine and date range, so a load knows
    exactly which days it restates.
    """
    t = _tables(spark, tables_dir)
    first = as_of - dt.timedelta(days=7)
    last = as_of - dt.timedelta(days=1)
    name = f"staging-batch-engine=google-from={first}-to={last}"
    return _written(spark, feeds.google_combined_feed(t.perf_report, as_of), name)


def ingest_exports(spark: SparkSession, files: DataFrame, folder: str, in_folders: bool = False) -> DataFrame:
    """Read raw spend exports into clean staging rows, which keep their report and pull time.

    ``files`` lists the files in ``folder``: ``file_name``, ``report`` and ``pulled_at``; with ``in_folders``, each lies in
    a folder ``file_name=...``. A count that is not a number fails the run.
    """
    apply_job_conf(spark)
    lines = read_exports(spark, files, folder, feeds.BING_FIELDS, in_folders)
    rows = feeds.spend_rows(lines, exclude_managers=False)  # each record is read once, so there are no copies
    return _written(spark, rows.select("file_name", "line_no", "report", "pulled_at", *feeds.SPEND_COLUMNS[2:]), "staging-spend")


def slot_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll the slot export up into the slot staging folder."""
    t = _tables(spark, tables_dir)
    return _written(spark, feeds.slot_feed(t.slot_report), "staging-slot")


def quality_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll keyword quality scores up into the quality staging folder."""
    t = _tables(spark, tables_dir)
    return _written(spark, feeds.quality_feed(t.keyword_report), "staging-quality")


def geo_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the geographic export into the geo staging folder."""
    t = _tables(spark, tables_dir)
    return _written(spark, feeds.geo_feed(t.geo_report, t.geo_codes), "staging-geo")


def google_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the Google ad dimension."""
    t = _tables(spark, tables_dir)
    return _written(spark, feeds.google_elements(t.ad_elements), "dim-google-elements")


def bing_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the Bing ad dimension."""
    t = _tables(spark, tables_dir)
    return _written(spark, feeds.bing_elements(t.ad_elements), "dim-bing-elements")


def app_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the app-campaign dimension."""
    t = _tables(spark, tables_dir)
    return _written(spark, feeds.app_elements(t.ad_elements), "dim-app-elements")


def element_dimension_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the joint element dimension and its one-row-per-ad-group lookup."""
    from paidlens.operators.lookups import adgroup_lookup

    t = _tables(spark, tables_dir)
    full = _written(spark, feeds.element_dimension(t.ad_elements), "dim-elements")
    lookup = adgroup_lookup(full).select("engine", "campaign_id", "adgroup_id",
                                         "account_name", "campaign_name", "adgroup_name")
    return _written(spark, lookup, "dim-adgroup-lookup")


# Facts -----------------------------------------------------------------------


def load_adgroup_performance(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load the spend fact in GBP, partitioned by day, latest pull winning per key."""
    warehouse = Warehouse(_tables(spark, tables_dir), store)
    warehouse.load_spend()
    return warehouse.spend_fact()


def load_slot_performance(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load the slot fact in GBP, partitioned by day; a day's latest pull wins."""
    warehouse = Warehouse(_tables(spark, tables_dir), store)
    warehouse.load_slots()
    return warehouse.slot_fact()


def load_quality(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load the quality fact, partitioned by day; a day's latest pull wins."""
    warehouse = Warehouse(_tables(spark, tables_dir), store)
    warehouse.load_quality()
    return warehouse.quality_fact()


def daily_fact_ingest(spark: SparkSession, tables_dir: str, start: dt.date = DEFAULT_INGEST_START,
                      end: dt.date = DEFAULT_INGEST_END, store: str | None = None) -> DataFrame:
    """Run the daily load once per date into lasting spend, slot and quality facts; returns the run log.

    A stopped job goes on after the last finished date of each fact.
    """
    t = _tables(spark, tables_dir)
    return replay_fact_loads(spark, t, store or f"{Warehouse(t).folder}/ingest-since-{start}", start, end)


def load_geo_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the geographic fact in GBP, one partition per report date."""
    t = _tables(spark, tables_dir)
    df = facts.load_geo_performance(t.geo_report, t.geo_codes, t.fx_rates)
    return _written(spark, df, "fact-geo-performance", ["report_date"])


# Attribution -----------------------------------------------------------------


def parse_first_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engine and IDs of every first visit."""
    t = _tables(spark, tables_dir)
    return attribution.parse_first_visits(t.first_visits)


def parse_touches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid-search touches with engine and IDs."""
    t = _tables(spark, tables_dir)
    return attribution.parse_touches(t.journey_touches)


def backfill_journey(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """The attribution rows a replay from ``start`` to ``end`` leaves stored.

    Every payment strictly after ``start``-10 00:00 and before ``end`` 00:00 is
    covered by some run; the last run covering it wrote it.
    """
    after = attribution.midnight(start - dt.timedelta(days=10))
    return Warehouse(t).journey_rows(after, attribution.midnight(end))


def attribute_first_visit(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_RUN_DATE,
                          store: str | None = None) -> DataFrame:
    """First-visit attribution for the last nine payment days, stored by payment day."""
    return Warehouse(_tables(spark, tables_dir), store).run_first_visits(as_of)


def attribute_journey(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_RUN_DATE,
                      store: str | None = None) -> DataFrame:
    """Journey attribution for payments of the last ten days, stored by payment day."""
    return Warehouse(_tables(spark, tables_dir), store).run_journeys(as_of)


# Reports ---------------------------------------------------------------------


def summary_v1(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_RUN_DATE,
               store: str | None = None) -> DataFrame:
    """Ten-day spend against first-visit new users per ad group and device bucket.

    Replaces the days of the stored summary from nine days before the run date on.
    """
    warehouse = Warehouse(_tables(spark, tables_dir), store)
    summary = reports.summary_v1(warehouse.spend_fact(), warehouse.first_visit_rows(as_of), as_of)
    return warehouse.replace_summary("summary-v1", summary, as_of - dt.timedelta(days=9))


def summary_v2(spark: SparkSession, tables_dir: str,
               as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Sixty-day spend, credited users, quality, top slot and LTV per ad group."""
    warehouse = Warehouse(_tables(spark, tables_dir))
    after = attribution.midnight(as_of - dt.timedelta(days=60))
    journey = warehouse.journey_rows(after, attribution.midnight(as_of))
    return reports.summary_v2(warehouse.spend_fact(), journey, warehouse.quality_fact(), warehouse.slot_fact(), as_of)


def ltv_report(spark: SparkSession, tables_dir: str,
               as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Forty-five-day campaign spend against first-visit users and both LTV models."""
    warehouse = Warehouse(_tables(spark, tables_dir))
    users = warehouse.first_visit_rows(as_of, as_of - dt.timedelta(days=44))
    report = reports.ltv_report(warehouse.spend_fact(), users, warehouse.t.user_ltv, as_of)
    return _written(spark, report, "report-ltv")


# Daily runs and table maintenance ---------------------------------------------


def daily_run_backfill(spark: SparkSession, tables_dir: str,
                       start: dt.date = DEFAULT_BACKFILL_START,
                       end: dt.date = DEFAULT_RUN_DATE, store: str | None = None) -> DataFrame:
    """Replay the daily journey attribution for every run date from ``start`` to ``end``.

    Each run replaces only its own payment window in the stored table; a
    restarted replay on the same ``store`` resumes after the last finished date.
    """
    t = _tables(spark, tables_dir)
    store = store or fresh_folder(spark, "attribution-v2-replay")
    return replay_journey_runs(spark, store, backfill_journey(t, start, end), start, end)


def refresh_ltv(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_RUN_DATE,
                store: str | None = None) -> DataFrame:
    """Bring the LTV columns of stored journeys paid in the last 60 days up to date; returns all journeys.

    Payment days on which no user's value has changed are not written again.
    """
    warehouse = Warehouse(_tables(spark, tables_dir), store)
    table = warehouse.stored_journeys(as_of)
    refresh_stored_ltv(table, warehouse.t.user_ltv, as_of)
    return table.read().select(*attribution.V2_COLUMNS)


def backfill_names(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_RUN_DATE,
                   since: dt.date = NAME_REPAIR_SINCE, store: str | None = None) -> DataFrame:
    """Name stored first visits whose ads were missing from the dimension; returns all first visits.

    Only payment days with an ad that has entered the dimension since are read and written again.
    """
    warehouse = Warehouse(_tables(spark, tables_dir), store)
    table = warehouse.stored_first_visits(as_of)
    repair_names(table, feeds.element_dimension(warehouse.t.ad_elements), since)
    return table.read().select(*attribution.V1_COLUMNS)


def first_visit_daily_run(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_RUN_DATE,
                          store: str | None = None) -> DataFrame:
    """The first-visit chain for one run date; returns the stored ten-day summary.

    Spend load, first-visit attribution of the last nine payment days, name repair, LTV report on
    the users of its 44 days, ten-day summary. The first run on a store attributes all earlier payments too.
    """
    warehouse = Warehouse(_tables(spark, tables_dir), store)
    warehouse.update(warehouse.spend)
    table = warehouse.first_visits(as_of)
    repair_names(table, feeds.element_dimension(warehouse.t.ad_elements), NAME_REPAIR_SINCE)

    def paid_within(days: int) -> DataFrame:
        return table.read(days_between(as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)))

    report = reports.ltv_report(warehouse.spend_fact(), paid_within(44), warehouse.t.user_ltv, as_of)
    _written(spark, report, "report-ltv")
    summary = reports.summary_v1(warehouse.spend_fact(), paid_within(9), as_of)
    return warehouse.replace_summary("summary-v1", summary, as_of - dt.timedelta(days=9))


def journey_daily_run(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_RUN_DATE,
                      store: str | None = None) -> DataFrame:
    """The journey chain for one run date; returns the stored sixty-day summary.

    Quality, slot and spend loads; journey attribution of the last ten days; LTV refresh; summary.
    The first run on a store attributes all earlier payments too.
    """
    warehouse = Warehouse(_tables(spark, tables_dir), store)
    warehouse.update(warehouse.quality, warehouse.slots, warehouse.spend)
    table = warehouse.journeys(as_of)
    refresh_stored_ltv(table, warehouse.t.user_ltv, as_of)
    first_day = as_of - dt.timedelta(days=60)
    recent = table.read(days_between(first_day, as_of)).where(
        payment_between(PAID_AT, attribution.midnight(first_day), attribution.midnight(as_of)))
    summary = reports.summary_v2(warehouse.spend_fact(), recent, warehouse.quality_fact(), warehouse.slot_fact(), as_of)
    return warehouse.replace_summary("summary-v2", summary, first_day)


def report_ingest_run(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load every export into its fact or dimension; returns the rows that each table holds.

    Facts take in what was pulled since their last load, so a repeated run leaves them as they were.
    """
    from paidlens.operators.lookups import adgroup_lookup

    t = _tables(spark, tables_dir)
    warehouse = Warehouse(t, store)
    warehouse.update(warehouse.spend, warehouse.slots, warehouse.quality)
    elements = _written(spark, feeds.element_dimension(t.ad_elements), "dim-elements")
    held = {
        "spend": warehouse.spend_fact(), "slot": warehouse.slot_fact(), "quality": warehouse.quality_fact(),
        "geo": _written(spark, facts.load_geo_performance(t.geo_report, t.geo_codes, t.fx_rates),
                        "fact-geo-performance", ["report_date"]),
        "ad_elements": elements,
        "adgroup_names": _written(spark, adgroup_lookup(elements), "dim-adgroup-lookup"),
        "app_campaigns": _written(spark, feeds.app_elements(t.ad_elements), "dim-app-elements"),
    }
    counts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in held.items()]
    return reduce(DataFrame.unionByName, counts)


def report_rejects_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every non-banner spend export line the feeds reject to a rejects folder."""
    t = _tables(spark, tables_dir)
    return _written(spark, feeds.rejected_lines(t.perf_report), "rejects-spend")


# Predictions -----------------------------------------------------------------


def ltv_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted 12-month LTV of paying users from sign-up attributes and first-visit engine."""
    from paidlens.plans import models

    t = _tables(spark, tables_dir)
    return models.ltv_prediction(t.first_visits, t.user_profiles, t.user_ltv)


def payment_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each signed-up user pays, learned from first-visit attributes."""
    from paidlens.plans import models

    t = _tables(spark, tables_dir)
    return models.payment_propensity(t.first_visits, t.user_profiles)


def spend_forecast(spark: SparkSession, tables_dir: str,
                   as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Next week's daily cost per campaign from the spend fact."""
    from paidlens.plans import models

    t = _tables(spark, tables_dir)
    return models.spend_forecast(Warehouse(t).spend_fact(), as_of)
