"""Feeds: clean raw export lines into staging rows and element dimensions.

Each feed takes the raw lines (one row per file line, every field text) and
returns typed rows. Spend feeds keep the line's provenance (``file_name``,
``line_no``, ``pulled_at``) so that later pulls can restate earlier ones.
All feeds are narrow transformations (filter and project) except for the
copy removal and the roll-ups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paidlens.functions.classify import slot_bucket, standardize_device
from paidlens.functions.parsing import (
    digits_to_long,
    micros_to_units,
    parse_day,
    require_whole_number,
    to_decimal,
    truncated_decimal,
    units,
    whole_number,
)
from paidlens.operators.filters import (
    account_name_rule,
    dedupe_lines,
    drop_incomplete_rows,
    filter_date_range,
    keep_dated_rows,
    last_n_days,
)
from paidlens.operators.lookups import country_code_lookup
from paidlens.operators.restatement import SHARE

# Columns of a spend staging row, in order.
SPEND_COLUMNS = ["file_name", "line_no", "day", "account", "campaign", "adgroup", "campaign_id",
                 "adgroup_id", "device", "impressions", "clicks", "avg_pos", "conversions", "cost",
                 "currency", "engine", "impression_share"]

# The fourteen fields of a Bing ad-group export line.
BING_FIELDS = ["day", "account", "campaign", "adgroup", "campaign_id", "adgroup_id", "device",
               "impressions", "clicks", "avg_pos", "conversions", "cost", "currency",
               "impression_share"]


def _report(perf_report: DataFrame, report: str) -> DataFrame:
    return perf_report.where(F.col("report") == report)


def _spend_row(day, adgroup, adgroup_id, device, conversions, cost, engine, share, kept=True):
    def count(name: str) -> Column:  # Spark may check it before banner lines are dropped; these must not fail
        return F.when(F.lit(kept) if kept is True else kept, require_whole_number(name, name)).alias(name)

    return [F.col("report"),
        F.col("file_name"), F.col("line_no"), day.alias("day"), F.col("account"),
        F.col("campaign"), adgroup.alias("adgroup"), digits_to_long("campaign_id").alias(
            "campaign_id"), adgroup_id.alias("adgroup_id"), device.alias("device"),
        count("impressions"), count("clicks"),
        to_decimal("avg_pos", 4, 1).alias("avg_pos"), conversions.alias("conversions"),
        cost.alias("cost"), F.col("currency"), F.lit(engine).alias("engine"),
        share.alias("impression_share"), F.col("pulled_at"),
    ]


def google_adgroup_rows(perf_report: DataFrame) -> DataFrame:
    """Google ad-group lines as spend rows, before copy removal.

    A line is kept when its day parses and its impressions are above 0; a
    count that is not a whole number on a dated line fails the job. Cost is
    micros / 1,000,000. Names are kept exactly as exported.
    """
    lines = keep_dated_rows(_report(perf_report, "google_adgroup"))
    rows = lines.select(*_spend_row(
        parse_day("day"), F.col("adgroup"), digits_to_long("adgroup_id"), F.col("device"),
        to_decimal("conversions", 12, 2), micros_to_units("cost"), "google",
        F.lit(None).cast("decimal(5,4)")))
    return rows.where(F.col("impressions") > 0)


def google_app_rows(perf_report: DataFrame) -> DataFrame:
    """Google app-campaign lines shaped like ad-group rows (ad group ``''``, ID 0)."""
    lines = keep_dated_rows(_report(perf_report, "google_app"))
    rows = lines.select(*_spend_row(
        parse_day("day"), F.lit(""), F.lit(0).cast("long"), F.col("device"),
        to_decimal("conversions", 12, 2), micros_to_units("cost"), "google",
        F.lit(None).cast("decimal(5,4)")))
    return rows.where(F.col("impressions") > 0)


def bing_adgroup_rows(perf_report: DataFrame) -> DataFrame:
    """Bing ad-group lines as spend rows with Google's device labels.

    Lines with any blank field drop (preamble, footer and incomplete lines),
    then the header. Cost is already in units; conversions are truncated.
    """
    lines = drop_incomplete_rows(_report(perf_report, "bing_adgroup"), BING_FIELDS)
    lines = lines.where(F.col("day") != "Day")
    rows = lines.select(*_spend_row(
        parse_day("day"), F.col("adgroup"), digits_to_long("adgroup_id"),
        standardize_device("device"), truncated_decimal("conversions", 12, 2), units("cost"),
        "bing", to_decimal("impression_share", 5, 4)))
    return rows.where(F.col("impressions") > 0)


def google_adgroup_feed(perf_report: DataFrame) -> DataFrame:
    """Cleaned Google ad-group staging rows, one per distinct export line."""
    return dedupe_lines(google_adgroup_rows(perf_report)).select(*SPEND_COLUMNS)


def google_app_feed(perf_report: DataFrame) -> DataFrame:
    """Cleaned Google app-campaign staging rows, one per distinct export line."""
    return dedupe_lines(google_app_rows(perf_report)).select(*SPEND_COLUMNS)


def bing_adgroup_feed(perf_report: DataFrame) -> DataFrame:
    """Cleaned Bing staging rows, one per distinct export line."""
    return dedupe_lines(bing_adgroup_rows(perf_report)).select(*SPEND_COLUMNS)


SEARCH_ACCOUNTS = {"exclude": ["mcc"]}
APP_ACCOUNTS = {"include": ["app campaign"], "exclude": ["mcc"]}


def google_combined_feed(perf_report: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """The last ``days`` days of both Google feeds, each from its own accounts.

    Ad-group rows come from accounts without "mcc" in the name; app-campaign
    rows only from app accounts, so that search spend is not staged twice.
    """
    first, last = last_n_days(as_of, days)
    adgroups = google_adgroup_rows(perf_report).where(account_name_rule("account",
                                                                        **SEARCH_ACCOUNTS))
    apps = google_app_rows(perf_report).where(account_name_rule("account", **APP_ACCOUNTS))
    both = filter_date_range(adgroups.unionByName(apps), "day", first, last)
    return dedupe_lines(both).select(*SPEND_COLUMNS)


def spend_rows(perf_report: DataFrame, exclude_managers: bool = True) -> DataFrame:
    """All three spend feeds in one pass over the export table, with provenance.

    The same line rules as the three feeds, chosen per line by its report, so
    the table is scanned once rather than once per report. Rows of manager
    ("mcc") accounts are left out unless ``exclude_managers`` is false.

    Copies of a line are not removed here; the fact load removes them in
    the same shuffle that picks the latest pull.
    """
    report = F.col("report")
    bing = report == "bing_adgroup"
    app = report == "google_app"
    complete = F.lit(True)
    for c in BING_FIELDS:
        complete = complete & F.col(c).isNotNull()
    kept = (report.isin("google_adgroup", "google_app") & parse_day("day").isNotNull()) | (
        bing & complete & (F.col("day") != "Day"))
    lines = perf_report.where(report.isin("google_adgroup", "google_app", "bing_adgroup")
                              & kept)
    rows = lines.select(*_spend_row(
        parse_day("day"),
        F.when(app, F.lit("")).otherwise(F.col("adgroup")),
        F.when(app, F.lit(0).cast("long")).otherwise(digits_to_long("adgroup_id")),
        F.when(bing, standardize_device("device")).otherwise(F.col("device")),
        F.when(bing, truncated_decimal("conversions", 12, 2))
        .otherwise(to_decimal("conversions", 12, 2)),
        F.when(bing, units("cost")).otherwise(micros_to_units("cost")),
        "google",
        F.when(bing, to_decimal("impression_share", 5, 4))
        .otherwise(F.lit(None).cast("decimal(5,4)")), kept))
    rows = rows.withColumn("engine", F.when(bing, "bing").otherwise("google"))
    rows = rows.where(F.col("impressions") > 0)
    if not exclude_managers:
        return rows
    return rows.where(account_name_rule("account", **SEARCH_ACCOUNTS))


def _share(lines: DataFrame) -> list[str]:
    """The share that lines were dealt with, if they were; it follows from the ad group."""
    return [SHARE] if SHARE in lines.columns else []


SLOT_KEYS = ["day", "account", "campaign", "adgroup", "campaign_id", "adgroup_id", "device",
             "currency", "engine", "slot"]


def slot_lines(slot_report: DataFrame) -> DataFrame:
    """Typed slot lines kept by the feed's line rules (dated, impressions above 0)."""
    lines = keep_dated_rows(slot_report)
    typed = lines.select(
        "file_name", "line_no", "pulled_at", parse_day("day").alias("day"), "account",
        "campaign", "adgroup", digits_to_long("campaign_id").alias("campaign_id"),
        digits_to_long("adgroup_id").alias("adgroup_id"), "device", "currency",
        F.lit("google").alias("engine"), slot_bucket("slot").alias("slot"),
        whole_number("impressions").alias("impressions"),
        whole_number("clicks").alias("clicks"),
        to_decimal("conversions", 12, 2).alias("conversions"),
        micros_to_units("cost_micros").alias("cost"),
        to_decimal("avg_pos", 4, 1).alias("avg_pos"))
    return typed.where(F.col("impressions") > 0)


def rollup_slot(lines: DataFrame, *more: Column) -> DataFrame:
    """Top versus other placements per ad group, day and device.

    Groups with a NULL key drop. ``position`` is the impression-weighted
    position, left undivided so that it stays additive. ``more`` are further aggregates.
    """
    keyed = lines.dropna(how="any", subset=SLOT_KEYS)
    return keyed.groupBy(*SLOT_KEYS, *_share(lines)).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").cast("decimal(12,2)").alias("conversions"),
        F.sum("cost").cast("decimal(18,6)").alias("cost"),
        F.sum(F.col("avg_pos") * F.col("impressions")).cast("decimal(20,1)").alias("position"),
        *more)


def slot_feed(slot_report: DataFrame) -> DataFrame:
    """Rolled-up slot staging rows."""
    return rollup_slot(dedupe_lines(slot_lines(slot_report)))


QUALITY_KEYS = ["day", "account", "campaign", "adgroup", "campaign_id", "adgroup_id", "device",
                "engine"]


def keyword_lines(keyword_report: DataFrame) -> DataFrame:
    """Typed keyword lines that carry a quality score and impressions above 0."""
    lines = keep_dated_rows(keyword_report).where(F.col("has_quality_score") == "true")
    typed = lines.select(
        "file_name", "line_no", "pulled_at", parse_day("day").alias("day"), "account",
        "campaign", "adgroup", "keyword",
        digits_to_long("campaign_id").alias("campaign_id"),
        digits_to_long("adgroup_id").alias("adgroup_id"), "device",
        F.lit("google").alias("engine"),
        whole_number("impressions").alias("impressions"),
        whole_number("quality_score").alias("quality_score"))
    return typed.where(F.col("impressions") > 0)


def rollup_quality(lines: DataFrame, *more: Column) -> DataFrame:
    """Keyword lines up to ad group, day and device: impressions and ``wqs``.

    ``wqs`` is quality score x impressions, left undivided. Groups with a
    NULL key drop. ``more`` are further aggregates.
    """
    keyed = lines.dropna(how="any", subset=QUALITY_KEYS)
    return keyed.groupBy(*QUALITY_KEYS, *_share(lines)).agg(
        F.sum("impressions").alias("impressions"),
        F.sum(F.col("quality_score") * F.col("impressions")).cast("long").alias("wqs"),
        *more)


def quality_feed(keyword_report: DataFrame) -> DataFrame:
    """Rolled-up quality staging rows."""
    return rollup_quality(dedupe_lines(keyword_lines(keyword_report)))


GEO_COLUMNS = ["file_name", "line_no", "report_date", "month", "country_id", "country_code",
               "account", "campaign", "adgroup", "campaign_id", "adgroup_id", "clicks",
               "conversions", "cost", "currency", "engine"]


def geo_feed(geo_report: DataFrame, geo_codes: DataFrame) -> DataFrame:
    """Cleaned geographic lines with their two-letter country code.

    Lines whose month parses and whose clicks are above 0, once per export
    line. An ID missing from the code table fails the job.
    """
    lines = keep_dated_rows(geo_report, "month")
    typed = lines.select(
        "file_name", "line_no", F.col("pulled_at").cast("date").alias("report_date"),
        parse_day("month").alias("month"),
        digits_to_long("country_id").alias("country_id"), "account", "campaign", "adgroup",
        digits_to_long("campaign_id").alias("campaign_id"),
        digits_to_long("adgroup_id").alias("adgroup_id"),
        whole_number("clicks").alias("clicks"),
        to_decimal("conversions", 12, 2).alias("conversions"),
        micros_to_units("cost_micros").alias("cost"), "currency",
        F.lit("google").alias("engine"))
    kept = dedupe_lines(typed.where(F.col("clicks") > 0))
    return country_code_lookup(kept, geo_codes).select(*GEO_COLUMNS)


ELEMENT_COLUMNS = ["account_name", "campaign_name", "adgroup_name", "campaign_id", "adgroup_id",
                   "ad_id", "engine"]


def _element_rows(df: DataFrame, engine: str) -> DataFrame:
    return df.select(
        F.col("account").alias("account_name"), F.col("campaign").alias("campaign_name"),
        F.col("adgroup").alias("adgroup_name"),
        digits_to_long("campaign_id").alias("campaign_id"),
        digits_to_long("adgroup_id").alias("adgroup_id"),
        digits_to_long("ad_id").alias("ad_id"), F.lit(engine).alias("engine"))


def google_elements(ad_elements: DataFrame) -> DataFrame:
    """The Google ad dimension: distinct names per campaign, ad group and ad ID.

    Ads of ``REMOVED`` ad groups drop (a NULL status is kept). A renamed ad
    group keeps one row per name.
    """
    rows = ad_elements.where(
        (F.col("export") == "google_ads")
        & ~F.coalesce(F.col("adgroup_status") == "REMOVED", F.lit(False)))
    return _element_rows(rows, "google").distinct()


def bing_elements(ad_elements: DataFrame) -> DataFrame:
    """The Bing ad dimension; rows with any blank field (spend included) drop."""
    rows = drop_incomplete_rows(
        ad_elements.where(F.col("export") == "bing_ads"),
        ["account", "campaign", "adgroup", "campaign_id", "adgroup_id", "ad_id", "spend"])
    return _element_rows(rows, "bing").distinct()


def app_elements(ad_elements: DataFrame) -> DataFrame:
    """The app-campaign dimension: distinct (account, campaign, campaign ID) with clicks."""
    rows = ad_elements.where((F.col("export") == "google_app")
                             & (whole_number("clicks") > 0))
    return rows.select("account", "campaign",
                       digits_to_long("campaign_id").alias("campaign_id")).distinct()


def element_dimension(ad_elements: DataFrame) -> DataFrame:
    """The joint Google and Bing element dimension, whole-row distinct."""
    return google_elements(ad_elements).unionByName(bing_elements(ad_elements))


def rejected_lines(perf_report: DataFrame) -> DataFrame:
    """Non-banner spend export lines the feeds reject or stage only in part, with a reason.

    Banner lines (a day that is NULL or not a date) are not listed. Reasons,
    first match: ``incomplete`` (a Bing line with a blank field),
    ``bad_number`` (impressions or clicks not a whole number), ``inactive``
    (no impressions), ``bad_id`` (an ID that is not all digits; staged with a
    NULL ID). One row per export line.
    """
    from paidlens.functions.parsing import is_all_digits

    lines = keep_dated_rows(perf_report.where(F.col("report").isin(
        "google_adgroup", "google_app", "bing_adgroup")))
    lines = lines.dropDuplicates(["file_name", "line_no"])
    incomplete = (F.col("report") == "bing_adgroup") & F.greatest(
        *[F.col(c).isNull() for c in BING_FIELDS])
    whole = F.coalesce(is_all_digits("impressions") & is_all_digits("clicks"), F.lit(False))
    inactive = F.col("impressions").try_cast("long") == 0
    bad_id = F.greatest(*[F.coalesce(F.col(c).isNotNull() & ~is_all_digits(c), F.lit(False))
                          for c in ("campaign_id", "adgroup_id")])
    reason = (F.when(incomplete, "incomplete").when(~whole, "bad_number")
              .when(inactive, "inactive").when(bad_id, "bad_id"))
    return (lines.select("file_name", "line_no", "report", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
