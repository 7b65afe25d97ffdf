"""Fact loads: spend, slot, quality and geographic facts in GBP.

``*_fact`` functions are pure: staged rows in, fact rows out. ``merge_*``
functions fold a new batch into a stored fact and write back only the
partitions the batch touches, so a load is rerun-safe and batches may
arrive in any order: the stored fact keeps each line's provenance and the
same "latest pull wins" rule is applied to old and new rows together.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paidlens.operators.lookups import convert_currency, geo_iso_lookup
from paidlens.operators.restatement import SHARE, dealt_by_day, latest_pull_per_day, latest_pull_per_key
from paidlens.plans import feeds
from paidlens.sources.store import StoredTable, table_schema

# The day comes first: rows that are sorted by key for their restatement need no other sort to be stored by day.
SPEND_KEY = ["day", "engine", "campaign_id", "adgroup_id", "device"]

# What neighbouring lines of an export share. Side by side, these columns compress to little in a shuffle.
SHARED_COLUMNS = ["day", "pulled_at", "file_name", "engine", "currency", "account", "campaign", "campaign_id", "impression_share",
                  "adgroup", "adgroup_id", "device"]

SPEND_FACT_COLUMNS = ["day", "account", "campaign", "adgroup", "campaign_id", "adgroup_id",
                      "device", "impressions", "clicks", "avg_pos", "conversions", "cost_gbp",
                      "engine", "impression_share"]

# Stored spend fact: the fact columns plus each row's provenance.
SPEND_STORED_SCHEMA = T.StructType([
    T.StructField("account", T.StringType()), T.StructField("campaign", T.StringType()),
    T.StructField("adgroup", T.StringType()), T.StructField("campaign_id", T.LongType()),
    T.StructField("adgroup_id", T.LongType()), T.StructField("device", T.StringType()),
    T.StructField("impressions", T.LongType()), T.StructField("clicks", T.LongType()),
    T.StructField("avg_pos", T.DecimalType(4, 1)),
    T.StructField("conversions", T.DecimalType(12, 2)),
    T.StructField("cost_gbp", T.DecimalType(30, 12)), T.StructField("engine", T.StringType()),
    T.StructField("impression_share", T.DecimalType(5, 4)),
    T.StructField("currency", T.StringType()), T.StructField("cost", T.DecimalType(18, 6)),
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("pulled_at", T.TimestampNTZType()), T.StructField("day", T.DateType()),
])


def spend_fact_rows(staged: DataFrame, rates: DataFrame) -> DataFrame:
    """Restated spend rows in GBP, still carrying currency, cost and provenance.

    For each (engine, day, campaign, ad group, device) only the lines of the
    latest pulled file count. USD cost is converted at the latest rate.
    """
    latest = latest_pull_per_key(staged, SPEND_KEY)
    return convert_currency(latest, rates, "cost", "cost_gbp")


def spend_fact(staged: DataFrame, rates: DataFrame) -> DataFrame:
    """The spend fact from staged rows of the three spend feeds."""
    return spend_fact_rows(staged, rates).select(*SPEND_FACT_COLUMNS)


def load_adgroup_performance(perf_report: DataFrame, rates: DataFrame) -> DataFrame:
    """The spend fact over a whole export table."""
    return spend_fact(feeds.spend_rows(perf_report), rates)


def spend_table(spark: SparkSession, path: str) -> StoredTable:
    """The stored spend fact at ``path``."""
    return StoredTable(spark, path, SPEND_STORED_SCHEMA)


def merge_spend_batch(spark: SparkSession, fact_path: str, staged: DataFrame,
                      rates: DataFrame, batch: str | None = None) -> None:
    """Fold staged spend rows into the stored fact at ``fact_path``.

    Only the days present in the batch are rewritten; within them the
    latest pull per key wins across stored and new rows. Loading the same
    batch twice changes nothing, and one whose name is known is not even read.
    """
    table = spend_table(spark, fact_path)
    if table.version().days:
        merge_spend_rows(table, spend_rows_in_gbp(staged, rates), batch)
    else:  # no stored rows with their own rates: costs are converted behind the shuffle
        staged = staged.select(*[c for c in SPEND_STORED_SCHEMA.fieldNames() if c != "cost_gbp"])
        table.replace(spend_rows_in_gbp(restated_by_day(staged), rates), batch=batch, dealt=True)


def restated_by_day(rows: DataFrame) -> DataFrame:
    """The latest pull per key, dealt and sorted by day."""
    rows = rows.select(*SHARED_COLUMNS, *[c for c in rows.columns if c not in SHARED_COLUMNS])
    return latest_pull_per_key(dealt_by_day(rows), [*SPEND_KEY, SHARE])


def spend_rows_in_gbp(staged: DataFrame, rates: DataFrame) -> DataFrame:
    return convert_currency(staged, rates, "cost", "cost_gbp").select(*SPEND_STORED_SCHEMA.fieldNames())


def merge_spend_rows(table: StoredTable, rows: DataFrame, batch: str | None = None, days: list | None = None) -> None:
    """``days`` are those of ``rows``, where they are known already."""
    held = table.version()
    if batch is not None and batch in held.batches:
        return
    if held.days:
        if days is None:
            days = [row["day"] for row in rows.select("day").distinct().collect()]  # at most one per calendar day
        rows = table.read(days).union(rows)
    table.replace(restated_by_day(rows), batch=batch, dealt=True)


def read_spend_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The stored spend fact with its public columns."""
    return spend_table(spark, fact_path).read().select(*SPEND_FACT_COLUMNS)


SLOT_FACT_COLUMNS = ["day", "account", "campaign", "adgroup", "campaign_id", "adgroup_id",
                     "device", "engine", "slot", "impressions", "clicks", "cost_gbp",
                     "conversions", "position"]

# Stored slot and quality facts: the fact columns plus the pull that each day comes from.
SLOT_STORED_SCHEMA = table_schema(
    "day date, account string, campaign string, adgroup string, campaign_id long, adgroup_id long, device string, "
    "engine string, slot string, impressions long, clicks long, cost_gbp decimal(30,12), conversions decimal(12,2), "
    "position decimal(20,1), pulled_at timestamp_ntz")
QUALITY_STORED_SCHEMA = table_schema(
    "day date, account string, campaign string, adgroup string, campaign_id long, adgroup_id long, device string, "
    "engine string, impressions long, wqs long, pulled_at timestamp_ntz")


def _latest_lines(lines: DataFrame) -> DataFrame:
    """Lines of each day's latest pull, copies once, dealt by day; copies of a line share its day and ad group."""
    return dealt_by_day(latest_pull_per_day(lines)).dropDuplicates(["file_name", "line_no", "day", SHARE])


def slot_fact_rows(lines: DataFrame, rates: DataFrame | Decimal | None) -> DataFrame:
    """Slot fact rows of typed lines with the pull they come from: for each day, the latest one that holds it."""
    rolled = feeds.rollup_slot(_latest_lines(lines), F.max("pulled_at").alias("pulled_at"))
    return convert_currency(rolled, rates, "cost", "cost_gbp").select(*SLOT_STORED_SCHEMA.fieldNames())


def load_slot_performance(slot_report: DataFrame, rates: DataFrame) -> DataFrame:
    """The slot fact: for each day, the slot roll-up of the latest pull holding it, in GBP."""
    return slot_fact_rows(feeds.slot_lines(slot_report), rates).select(*SLOT_FACT_COLUMNS)


QUALITY_FACT_COLUMNS = ["day", "account", "campaign", "adgroup", "campaign_id", "adgroup_id",
                        "device", "engine", "impressions", "wqs"]


def quality_fact_rows(lines: DataFrame) -> DataFrame:
    """Quality fact rows of typed lines with the pull they come from: for each day, the latest one that holds it."""
    return feeds.rollup_quality(_latest_lines(lines), F.max("pulled_at").alias("pulled_at")).select(*QUALITY_STORED_SCHEMA.fieldNames())


def load_quality(keyword_report: DataFrame) -> DataFrame:
    """The quality fact: for each day, the roll-up of the latest keyword pull holding it."""
    return quality_fact_rows(feeds.keyword_lines(keyword_report)).select(*QUALITY_FACT_COLUMNS)


def latest_pulls(rows: DataFrame) -> dict:
    """The pull time of each day; at most one row per calendar day."""
    return dict(tuple(row) for row in rows.groupBy("day").agg(F.max("pulled_at")).collect())


def merge_newer_days(table: StoredTable, rows: DataFrame, batch: str | None = None, days: list | None = None) -> None:
    """Replace the stored days of which ``rows`` hold a pull that is as late or later.

    So batches may arrive in any order and more than once. All lines of a pull come in one batch.
    ``days`` are those of a batch that is known to be later than all that is stored. ``rows`` are fact rows, dealt by day.
    """
    held = table.version()
    if batch is not None and batch in held.batches:
        return
    if days is not None or not held.days:
        table.replace(rows, days, batch, dealt=True)
        return
    rows = rows.persist()
    new = latest_pulls(rows)
    stored = latest_pulls(table.read(new))
    days = [day for day, pulled_at in new.items() if day not in stored or stored[day] <= pulled_at]
    table.replace(rows.where(F.col("day").isin(days)), days, batch, dealt=True)
    rows.unpersist()


GEO_FACT_COLUMNS = ["report_date", "month", "code2", "code3", "account", "campaign", "adgroup",
                    "campaign_id", "adgroup_id", "clicks", "conversions", "cost_gbp", "engine"]


def geo_fact(geo_rows: DataFrame, geo_codes: DataFrame, rates: DataFrame) -> DataFrame:
    """Geographic fact rows from cleaned geo lines: ISO-2 and ISO-3 codes, cost in GBP."""
    coded = geo_iso_lookup(geo_rows.withColumnRenamed("country_code", "code2"), geo_codes)
    return convert_currency(coded, rates, "cost", "cost_gbp").select(*GEO_FACT_COLUMNS)


def load_geo_performance(geo_report: DataFrame, geo_codes: DataFrame,
                         rates: DataFrame) -> DataFrame:
    """The geographic fact over a whole export table."""
    return geo_fact(feeds.geo_feed(geo_report, geo_codes), geo_codes, rates)
