"""Reports: daily spend against acquisitions, quality, placement and LTV.

Every side is aggregated to the report's keys before it is joined, so the
joins see one row per key and hot keys (the brand campaign, ``UNKNOWN``
names, app campaigns) are already collapsed by partial aggregation.
Keys are names, not IDs; they match exactly and NULL never matches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidlens.functions.classify import device_bucket, event_day, platform_bucket
from paidlens.operators.restatement import ltv_model_rows

SIX_KEYS = ["day", "engine", "account", "campaign", "adgroup", "device"]


def daily_spend(fact: DataFrame, first_day: dt.date) -> DataFrame:
    """Spend fact from ``first_day`` on, by the six keys: sums and weighted sums.

    ``wpos`` = impressions x position and ``wis`` = impressions x share are
    kept undivided so that they stay additive.
    """
    rows = fact.where(F.col("day") >= F.lit(first_day))
    return rows.groupBy(
        "day", "engine", "account", "campaign", "adgroup",
        device_bucket("device").alias("device"),
    ).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("cost_gbp").cast("decimal(38,12)").alias("cost"),
        F.sum("conversions").cast("decimal(22,2)").alias("conversions"),
        F.sum(F.col("impressions") * F.col("avg_pos")).cast("decimal(38,1)").alias("wpos"),
        F.sum(F.col("impressions") * F.col("impression_share")).cast("decimal(38,4)")
        .alias("wis"),
    )


def daily_new_users(attribution_v1: DataFrame) -> DataFrame:
    """First-visit users by payment day and the six keys: ``mnu`` counts user IDs."""
    return attribution_v1.groupBy(
        event_day("first_successful_payment_transferred").alias("day"), "engine",
        F.col("account_name").alias("account"), F.col("campaign_name").alias("campaign"),
        F.col("adgroup_name").alias("adgroup"),
        platform_bucket("creation_platform").alias("device"),
    ).agg(F.count("user_id").alias("mnu"))


SUMMARY_V1_COLUMNS = ["day", "engine", "account", "campaign", "adgroup", "device", "impressions",
                      "clicks", "cost", "conversions", "mnu", "wpos", "wis"]


def summary_v1(fact: DataFrame, attribution_v1: DataFrame, as_of: dt.date,
               days: int = 10) -> DataFrame:
    """Daily spend against first-visit new users, from T-9 on.

    Users without a matching spend row are dropped; ``mnu`` is NULL where a
    spend row has no users.
    """
    first_day = as_of - dt.timedelta(days=days - 1)
    spend = daily_spend(fact, first_day)
    users = daily_new_users(attribution_v1.where(
        event_day("first_successful_payment_transferred") >= F.lit(first_day)))
    return spend.join(users, SIX_KEYS, "left").select(*SUMMARY_V1_COLUMNS)


def daily_credited_users(attribution_v2: DataFrame, first_day: dt.date) -> DataFrame:
    """Credited journey rows by the six keys (NULL names become ``UNKNOWN``).

    The credit weight is summed; the business flag and LTV count once per
    credited row.
    """
    rows = attribution_v2.where(
        (event_day("first_successful_payment_transferred") >= F.lit(first_day))
        & (F.col("first_paid_touch") > 0))
    unknown = F.lit("UNKNOWN")
    return rows.groupBy(
        event_day("first_successful_payment_transferred").alias("day"),
        platform_bucket("creation_platform").alias("device"),
        F.coalesce("engine", unknown).alias("engine"),
        F.coalesce("account_name", unknown).alias("account"),
        F.coalesce("campaign_name", unknown).alias("campaign"),
        F.coalesce("adgroup_name", unknown).alias("adgroup"),
    ).agg(
        F.sum("first_paid_touch").alias("new_users"),
        F.sum("business").alias("business_users"),
        F.sum("ltr_12m").alias("ltr_12m"),
        F.sum("costs_12m").alias("costs_12m"),
        F.sum("ltv_12m").alias("ltv_12m"),
    )


def daily_quality(quality_fact: DataFrame, first_day: dt.date) -> DataFrame:
    """Quality fact by the six keys: impressions and ``wqs``."""
    rows = quality_fact.where(F.col("day") >= F.lit(first_day))
    return rows.groupBy("day", "engine", "account", "campaign", "adgroup",
                        device_bucket("device").alias("device")).agg(
        F.sum("impressions").alias("impressions_qs"), F.sum("wqs").alias("wqs"))


def daily_top_slot(slot_fact: DataFrame, first_day: dt.date) -> DataFrame:
    """Top-of-page slot rows by the six keys."""
    rows = slot_fact.where((F.col("day") >= F.lit(first_day)) & (F.col("slot") == "Top"))
    return rows.groupBy("day", "engine", "account", "campaign", "adgroup",
                        device_bucket("device").alias("device")).agg(
        F.sum("impressions").alias("top_page_impressions"),
        F.sum("clicks").alias("top_page_clicks"),
        F.sum("cost_gbp").alias("top_page_cost"),
        F.sum("conversions").alias("top_page_conversions"),
        F.sum("position").alias("top_page_wpos"))


SUMMARY_V2_COLUMNS = ["day", "engine", "account", "campaign", "adgroup", "impressions", "clicks",
                      "cost", "conversions", "new_users", "wpos", "device", "wis",
                      "business_users", "impressions_qs", "wqs", "top_page_impressions",
                      "top_page_clicks", "top_page_cost", "top_page_conversions",
                      "top_page_wpos", "ltr_12m", "costs_12m", "ltv_12m"]


def summary_v2(fact: DataFrame, attribution_v2: DataFrame, quality_fact: DataFrame,
               slot_fact: DataFrame, as_of: dt.date, days: int = 60) -> DataFrame:
    """Daily spend, credited users, business users, quality, top slot and LTV.

    Quality and top-slot figures attach to the spend side first, so rows
    that only have users get none; then spend and users are fully joined
    with keys coalesced and every measure zero-filled.
    """
    first_day = as_of - dt.timedelta(days=days - 1)
    spend = (daily_spend(fact, first_day)
             .join(daily_quality(quality_fact, first_day), SIX_KEYS, "left")
             .join(daily_top_slot(slot_fact, first_day), SIX_KEYS, "left"))
    users = daily_credited_users(attribution_v2, first_day)
    s, u = spend.alias("s"), users.alias("u")
    cond = [F.col(f"s.{k}") == F.col(f"u.{k}") for k in SIX_KEYS]
    joined = s.join(u, cond, "full")
    out = {k: F.coalesce(F.col(f"s.{k}"), F.col(f"u.{k}")).alias(k) for k in SIX_KEYS}
    spend_measures = ["impressions", "clicks", "cost", "conversions", "wpos", "wis",
                      "impressions_qs", "wqs", "top_page_impressions", "top_page_clicks",
                      "top_page_cost", "top_page_conversions", "top_page_wpos"]
    user_measures = ["new_users", "business_users", "ltr_12m", "costs_12m", "ltv_12m"]
    for m in spend_measures:
        out[m] = F.coalesce(F.col(f"s.{m}"), F.lit(0)).alias(m)
    for m in user_measures:
        out[m] = F.coalesce(F.col(f"u.{m}"), F.lit(0)).alias(m)
    return joined.select(*[out[c] for c in SUMMARY_V2_COLUMNS])


LTV_REPORT_COLUMNS = ["engine", "account", "campaign", "device", "clicks", "cost_gbp",
                      "conversions", "new_users", "ltr12", "ltrres12", "costs_12m",
                      "costs_12m_resp"]


def campaign_spend(fact: DataFrame, first_day: dt.date) -> DataFrame:
    """Spend by engine, account, campaign and device bucket from ``first_day`` on."""
    rows = fact.where(F.col("day") >= F.lit(first_day))
    return rows.groupBy("engine", "account", "campaign",
                        device_bucket("device").alias("device")).agg(
        F.sum("clicks").alias("clicks"),
        F.sum("cost_gbp").cast("decimal(38,12)").alias("cost_gbp"),
        F.sum("conversions").cast("decimal(22,2)").alias("conversions"))


def campaign_ltv(attribution_v1: DataFrame, user_ltv: DataFrame) -> DataFrame:
    """First-visit users by campaign and platform bucket, with both LTV models summed."""
    main = ltv_model_rows(user_ltv, "ltv_12m").select(
        F.col("id_user").alias("user_id"), F.col("ltr_12m").alias("_ltr"),
        F.col("costs_12m").alias("_costs"))
    responsive = ltv_model_rows(user_ltv, "responsive").select(
        F.col("id_user").alias("user_id"), F.col("ltr_12m").alias("_ltr_resp"),
        F.col("costs_12m").alias("_costs_resp"))
    joined = (attribution_v1.join(main, "user_id", "left")
              .join(responsive, "user_id", "left"))
    return joined.groupBy(
        "engine", F.col("account_name").alias("account"),
        F.col("campaign_name").alias("campaign"),
        platform_bucket("creation_platform").alias("device"),
    ).agg(
        F.count("user_id").alias("new_users"),
        F.sum("_ltr").cast("decimal(30,2)").alias("ltr12"),
        F.sum("_ltr_resp").cast("decimal(30,2)").alias("ltrres12"),
        F.sum("_costs").cast("decimal(30,2)").alias("costs_12m"),
        F.sum("_costs_resp").cast("decimal(30,2)").alias("costs_12m_resp"))


def ltv_report(fact: DataFrame, attribution_v1: DataFrame, user_ltv: DataFrame,
               as_of: dt.date, days: int = 45) -> DataFrame:
    """Campaign spend from T-44 against first-visit users paid T-44..T-1 and their LTV.

    One row per spend group; user columns are NULL where no group matches.
    """
    first_day = as_of - dt.timedelta(days=days - 1)
    return (campaign_spend(fact, first_day)
            .join(campaign_ltv(attribution_v1, user_ltv), ["engine", "account", "campaign",
                                                           "device"], "left")
            .select(*LTV_REPORT_COLUMNS))
