"""Analytical queries over the spend, slot, quality and geo facts and attribution.

Each function takes ``(spark, tables_dir)``. The spend, slot and quality facts are
the stored ones (``paidlens.warehouse``), and the journey attribution is the table a daily
replay from 2024-09-11 to the run date leaves (``jobs.backfill_journey``).
Aggregation always happens before a join, so hot keys are collapsed by
partial aggregation before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paidlens import jobs
from paidlens.functions.classify import device_bucket, engine_from_visit, event_day, platform_bucket, week_start
from paidlens.functions.parsing import digits_to_long
from paidlens.operators.filters import filter_paid_search
from paidlens.operators.restatement import ltv_model_rows
from paidlens.plans import attribution, coverage, facts, feeds, journeys
from paidlens.sources.tables import Tables
from paidlens.warehouse import Warehouse

RUN_DATE = jobs.DEFAULT_RUN_DATE
BACKFILL_START = jobs.DEFAULT_BACKFILL_START
SPEND_SPAN_START = dt.date(2024, 9, 1)


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return jobs._tables(spark, tables_dir)


def _fact(t: Tables) -> DataFrame:
    return Warehouse(t).spend_fact()


def _credited(t: Tables, end: dt.date = RUN_DATE) -> DataFrame:
    """Backfilled journey rows with a positive first-paid-touch credit."""
    rows = jobs.backfill_journey(t, BACKFILL_START, end)
    return rows.where(F.col("first_paid_touch") > 0)


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when the denominator is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on keys where NULL equals NULL, keeping one copy of each key column."""
    r = right.select(*[F.col(c).alias("_r_" + c) if c in keys else F.col(c)
                       for c in right.columns])
    cond = [left[k].eqNullSafe(r["_r_" + k]) for k in keys]
    joined = left.join(r, cond, how)
    merged = [F.coalesce(left[k], r["_r_" + k]).alias(k) if how == "full" else left[k]
              for k in keys]
    rest = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
    return joined.select(*merged, *rest)


# Spend fact reports -----------------------------------------------------------


def engine_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily impressions, clicks, conversions and GBP cost per search engine."""
    return engine_totals(_fact(_t(spark, tables_dir)))


def engine_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("day", "engine").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("conversions").cast("decimal(22,2)").alias("conversions"),
        F.sum("cost_gbp").cast("decimal(38,12)").alias("cost_gbp"))


def device_split_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign's cost and clicks split by device bucket, with shares."""
    fact = _fact(_t(spark, tables_dir))
    split = fact.groupBy("engine", "campaign_id", device_bucket("device").alias("bucket")).agg(
        F.sum("cost_gbp").cast("decimal(38,12)").alias("cost_gbp"),
        F.sum("clicks").alias("clicks"))
    campaign = Window.partitionBy("engine", "campaign_id")
    return split.select(
        "engine", "campaign_id", "bucket", "cost_gbp", "clicks",
        _ratio(F.col("cost_gbp"), F.sum("cost_gbp").over(campaign)).alias("cost_share"),
        _ratio(F.col("clicks"), F.sum("clicks").over(campaign)).alias("click_share"))


def daily_campaign_cost(fact: DataFrame) -> DataFrame:
    return fact.groupBy("engine", "campaign_id", "day").agg(
        F.sum("cost_gbp").cast("decimal(38,12)").alias("cost_gbp"))


def week_over_week_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly campaign spend with the change from the week before."""
    fact = _fact(_t(spark, tables_dir))
    weekly = fact.groupBy(week_start("day").alias("week"), "engine", "campaign_id").agg(
        F.sum("cost_gbp").cast("decimal(38,12)").alias("cost_gbp"))
    prior = weekly.select((F.date_add("week", 7)).alias("week"), "engine", "campaign_id",
                          F.col("cost_gbp").alias("prev_cost"))
    joined = _null_safe_join(weekly, prior, ["week", "engine", "campaign_id"], "left")
    prev = F.coalesce(F.col("prev_cost"), F.lit(0).cast("decimal(38,12)"))
    return joined.select("week", "engine", "campaign_id", "cost_gbp", prev.alias("prev_cost"),
                         _ratio(F.col("cost_gbp") - prev, prev).alias("change"))


def campaign_pacing_mtd(spark: SparkSession, tables_dir: str,
                        as_of: dt.date = RUN_DATE) -> DataFrame:
    """Month-to-date campaign cost against the same days of the previous month."""
    last = as_of - dt.timedelta(days=1)
    month_start = last.replace(day=1)
    prev_end_of_month = month_start - dt.timedelta(days=1)
    prev_start = prev_end_of_month.replace(day=1)
    prev_last = prev_start.replace(day=min(last.day, prev_end_of_month.day))
    fact = _fact(_t(spark, tables_dir)).where(
        F.col("day").between(F.lit(prev_start), F.lit(last)))
    in_mtd = F.col("day").between(F.lit(month_start), F.lit(last))
    in_prior = F.col("day").between(F.lit(prev_start), F.lit(prev_last))
    zero = F.lit(0).cast("decimal(30,12)")
    out = fact.where(in_mtd | in_prior).groupBy("engine", "campaign_id").agg(
        F.sum(F.when(in_mtd, F.col("cost_gbp")).otherwise(zero)).cast("decimal(38,12)")
        .alias("mtd"),
        F.sum(F.when(in_prior, F.col("cost_gbp")).otherwise(zero)).cast("decimal(38,12)")
        .alias("prior"),
        F.max(F.when((in_mtd | in_prior) & F.col("cost_gbp").isNotNull(), 1)).alias("_any"))
    return out.where(F.col("_any") == 1).drop("_any")


def cost_anomaly_flags(spark: SparkSession, tables_dir: str, history: int = 28,
                       threshold: float = 3.0) -> DataFrame:
    """Campaign days whose cost is more than ``threshold`` standard deviations
    from the previous ``history`` calendar days (missing days count as 0).

    Only days with a full history inside the fact's span are scored. The
    trailing mean and variance are a range window over each campaign's daily totals.
    """
    daily = daily_campaign_cost(_fact(_t(spark, tables_dir)))
    first_day = daily.agg(F.min("day")).first()[0]
    if first_day is None:
        return daily.select("engine", "campaign_id", "day", "cost_gbp",
                            *[F.lit(None).cast("double").alias(c) for c in ("mean", "sd", "z")])
    c = F.col("cost_gbp").cast("double")
    past = (Window.partitionBy("engine", "campaign_id").orderBy(F.unix_date("day"))
            .rangeBetween(-history, -1))
    # days without spend are not rows: they add their part to the spread of the others
    scored = daily.select("engine", "campaign_id", "day", "cost_gbp",
                          F.count(c).over(past).alias("_days"),
                          F.coalesce(F.avg(c).over(past), F.lit(0.0)).alias("_mean"),
                          F.coalesce(F.var_pop(c).over(past), F.lit(0.0)).alias("_var")).where(
        F.col("day") >= F.lit(first_day + dt.timedelta(days=history)))
    days, n = F.col("_days"), float(history)
    mean = F.col("_mean") * days / n
    sd = F.sqrt((F.col("_var") * days + F.col("_mean") * F.col("_mean") * days * (n - days) / n) / (n - 1))
    out = scored.select("engine", "campaign_id", "day", "cost_gbp", mean.alias("mean"),
                        sd.alias("sd"))
    out = out.withColumn("z", (F.col("cost_gbp").cast("double") - F.col("mean")) / F.col("sd"))
    return out.where((F.col("sd") > 0) & (F.abs(F.col("z")) > threshold))


def approx_daily_cost_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each campaign's daily cost."""
    daily = daily_campaign_cost(_fact(_t(spark, tables_dir)))
    q = F.percentile_approx(F.col("cost_gbp").cast("double"), [0.5, 0.9], 10000)
    return daily.groupBy("engine", "campaign_id").agg(q.alias("_q")).select(
        "engine", "campaign_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def fx_usd_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each account's daily GBP spend that was booked in US dollars."""
    t = _t(spark, tables_dir)
    rows = facts.spend_fact_rows(feeds.spend_rows(t.perf_report), t.fx_rates)
    usd = F.coalesce(F.col("currency") == "USD", F.lit(False))
    out = rows.groupBy("day", "engine", "account").agg(
        F.sum(F.when(usd, F.col("cost")).otherwise(F.lit(0).cast("decimal(18,6)")))
        .cast("decimal(38,6)").alias("usd_cost"),
        F.sum("cost_gbp").cast("decimal(38,12)").alias("cost_gbp"),
        F.sum(F.when(usd, F.col("cost_gbp"))).alias("_usd_gbp"))
    return out.select("day", "engine", "account", "usd_cost", "cost_gbp",
                      _ratio(F.coalesce(F.col("_usd_gbp"), F.lit(0)), F.col("cost_gbp"))
                      .alias("usd_share"))


def staging_fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged feed rows against loaded fact rows per day and engine."""
    t = _t(spark, tables_dir)
    staged = feeds.dedupe_lines(feeds.spend_rows(t.perf_report)).groupBy("day", "engine").agg(
        F.count(F.lit(1)).alias("staged_rows"), F.sum("clicks").alias("staged_clicks"))
    loaded = _fact(t).groupBy("day", "engine").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("clicks").alias("fact_clicks"))
    joined = _null_safe_join(staged, loaded, ["day", "engine"], "full")
    zero = F.lit(0).cast("long")
    return joined.select(
        "day", "engine", F.coalesce("staged_rows", zero).alias("staged_rows"),
        F.coalesce("staged_clicks", zero).alias("staged_clicks"),
        F.coalesce("fact_rows", zero).alias("fact_rows"),
        F.coalesce("fact_clicks", zero).alias("fact_clicks"),
        (F.coalesce("staged_rows", zero) - F.coalesce("fact_rows", zero))
        .alias("superseded_rows"))


def restatement_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How later pulls revised conversions and cost for the same day, ad group and device."""
    t = _t(spark, tables_dir)
    return pull_revisions(feeds.spend_rows(t.perf_report, exclude_managers=False))


def pull_revisions(rows: DataFrame) -> DataFrame:
    """First and last figures of each ad group, day and device that several pulls hold.

    Spend rows are dealt by that key before anything is grouped, so a task only ever holds its own keys,
    however much of the input a split has. Copies of a line have the same key.
    """
    key = ["report", "day", "campaign_id", "adgroup_id", "device"]
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # named, so that they aren't merged into large ones
    lines = rows.repartition(tasks, *key).dropDuplicates([*key, "file_name", "line_no"])
    per_file = lines.groupBy(*key, "file_name", "pulled_at").agg(
        F.sum("conversions").alias("conv"), F.sum("cost").alias("cost"))
    version = F.struct("pulled_at", "file_name")
    out = per_file.groupBy(*key).agg(
        F.count(F.lit(1)).alias("pulls"),
        F.min_by("conv", version).cast("decimal(22,2)").alias("first_conv"),
        F.max_by("conv", version).cast("decimal(22,2)").alias("last_conv"),
        (F.max_by("cost", version) - F.min_by("cost", version)).cast("decimal(38,6)")
        .alias("cost_delta"))
    return out.where(F.col("pulls") > 1)


# Attribution reports ----------------------------------------------------------


def campaign_cpa(t: Tables, as_of: dt.date = RUN_DATE) -> DataFrame:
    spend = _fact(t).where(F.col("day").between(
        F.lit(SPEND_SPAN_START), F.lit(as_of - dt.timedelta(days=1))))
    spend = spend.groupBy("day", "engine", "campaign_id").agg(
        F.sum("cost_gbp").cast("decimal(38,12)").alias("cost_gbp"))
    users = _credited(t, as_of).groupBy(
        event_day("first_successful_payment_transferred").alias("day"), "engine",
        "campaign_id").agg(F.sum("first_paid_touch").alias("credited"))
    joined = _null_safe_join(spend, users, ["day", "engine", "campaign_id"], "full")
    cost = F.coalesce("cost_gbp", F.lit(0).cast("decimal(38,12)"))
    credited = F.coalesce("credited", F.lit(0.0))
    return joined.select("day", "engine", "campaign_id", cost.alias("cost_gbp"),
                         credited.alias("credited"), _ratio(cost, credited).alias("cpa"))


def campaign_cpa_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cost per credited new user for each campaign."""
    return campaign_cpa(_t(spark, tables_dir))


def rolling_7d_cpa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day cost per credited user per campaign."""
    daily = campaign_cpa(_t(spark, tables_dir))
    week = (Window.partitionBy("engine", "campaign_id")
            .orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    cost = F.sum("cost_gbp").over(week).cast("decimal(38,12)")
    credited = F.sum("credited").over(week)
    return daily.select("day", "engine", "campaign_id", cost.alias("cost_7d"),
                        credited.alias("credited_7d"), _ratio(cost, credited).alias("cpa_7d"))


def campaign_roas_ltv(spark: SparkSession, tables_dir: str,
                      as_of: dt.date = RUN_DATE, days: int = 60) -> DataFrame:
    """Credited 12-month value against cost per campaign over the last 60 days."""
    t = _t(spark, tables_dir)
    first, last = as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)
    cost = _fact(t).where(F.col("day").between(F.lit(first), F.lit(last))).groupBy(
        "engine", "campaign_id").agg(F.sum("cost_gbp").cast("decimal(38,12)").alias("cost_gbp"))
    value = _credited(t, as_of).where(
        event_day("first_successful_payment_transferred").between(F.lit(first), F.lit(last))
    ).groupBy("engine", "campaign_id").agg(F.sum("ltv_12m").alias("value"))
    joined = _null_safe_join(cost.where(F.col("cost_gbp") > 0), value,
                             ["engine", "campaign_id"], "left")
    v = F.coalesce(F.col("value"), F.lit(0)).cast("decimal(30,2)")
    return joined.select("engine", "campaign_id", "cost_gbp", v.alias("value"),
                         _ratio(v, F.col("cost_gbp")).alias("roas"))


def orphan_spend(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE,
                 days: int = 30) -> DataFrame:
    """Ad groups that spent in the last 30 days but brought no credited user."""
    t = _t(spark, tables_dir)
    first, last = as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)
    keys = ["engine", "campaign_id", "adgroup_id"]
    cost = _fact(t).where(F.col("day").between(F.lit(first), F.lit(last))).groupBy(*keys).agg(
        F.sum("cost_gbp").cast("decimal(38,12)").alias("cost_gbp")).where(F.col("cost_gbp") > 0)
    users = _credited(t, as_of).where(
        event_day("first_successful_payment_transferred").between(F.lit(first), F.lit(last))
    ).select(*keys).distinct()
    return cost.join(users, keys, "left_anti").select(*keys, "cost_gbp")


def business_user_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of credited journey rows that are business customers, per campaign name."""
    rows = _credited(_t(spark, tables_dir))
    out = rows.groupBy("engine", "campaign_name").agg(
        F.sum("first_paid_touch").alias("credited"),
        F.sum("business").cast("long").alias("business_rows"),
        F.count(F.lit(1)).alias("_rows"))
    return out.select("engine", "campaign_name", "credited", "business_rows",
                      _ratio(F.col("business_rows"), F.col("_rows")).alias("share"))


def unattributed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited-or-not journey rows without a resolved account name, per payment day and engine."""
    rows = jobs.backfill_journey(_t(spark, tables_dir), BACKFILL_START, RUN_DATE)
    return rows.where(F.col("account_name").isNull()).groupBy(
        event_day("first_successful_payment_transferred").alias("day"), "engine").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("first_paid_touch").alias("credit"),
        F.count("campaign_id").alias("with_ids"))


# Placement and quality reports ------------------------------------------------


def top_slot_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of impressions and clicks won at the top of the page, per campaign."""
    t = _t(spark, tables_dir)
    slots = Warehouse(t).slot_fact()
    top = F.col("slot") == "Top"
    out = slots.groupBy("day", "campaign_id").agg(
        F.sum(F.when(top, F.col("impressions")).otherwise(0)).alias("top_impressions"),
        F.sum("impressions").alias("impressions"),
        F.sum(F.when(top, F.col("clicks")).otherwise(0)).alias("top_clicks"),
        F.sum("clicks").alias("clicks"))
    return out.withColumn("top_share", _ratio(F.col("top_impressions"), F.col("impressions")))


def quality_score_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impression-weighted quality score per ad group and week."""
    quality = Warehouse(_t(spark, tables_dir)).quality_fact()
    out = quality.groupBy(week_start("day").alias("week"), "campaign_id", "adgroup_id").agg(
        F.sum("impressions").alias("impressions"), F.sum("wqs").alias("wqs"))
    return out.withColumn("avg_qs", _ratio(F.col("wqs"), F.col("impressions")))


def low_quality_adgroups(spark: SparkSession, tables_dir: str, as_of: dt.date = RUN_DATE,
                         threshold: float = 5.0, days: int = 30) -> DataFrame:
    """Ad groups with spend whose 30-day weighted quality score is below ``threshold``."""
    t = _t(spark, tables_dir)
    first, last = as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)
    in_range = F.col("day").between(F.lit(first), F.lit(last))
    quality = Warehouse(t).quality_fact().where(in_range).groupBy(
        "campaign_id", "adgroup_id").agg(
        _ratio(F.sum("wqs"), F.sum("impressions")).alias("avg_qs"))
    cost = _fact(t).where(in_range & (F.col("engine") == "google")).groupBy(
        "campaign_id", "adgroup_id").agg(
        F.sum("cost_gbp").cast("decimal(38,12)").alias("cost_gbp"))
    return (quality.join(cost, ["campaign_id", "adgroup_id"])
            .where((F.col("avg_qs") < threshold) & (F.col("cost_gbp") > 0)))


def keyword_quality_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords per quality score and account, on each keyword's latest reported day."""
    lines = feeds.keyword_lines(_t(spark, tables_dir).keyword_report)
    key = ["account", "campaign_id", "adgroup_id", "keyword"]
    latest = lines.groupBy(*key).agg(
        F.max(F.struct("day", "quality_score")).alias("_latest"))
    return latest.groupBy("account", F.col("_latest.quality_score").cast("int")
                          .alias("quality_score")).agg(F.count(F.lit(1)).alias("keywords"))


def approx_top_keywords(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` keywords with the most impressions across all accounts.

    Totals are summed with partial aggregation; only the top ``k`` rows are
    kept per task before the final merge (no global sort).
    """
    lines = feeds.dedupe_lines(feeds.keyword_lines(_t(spark, tables_dir).keyword_report))
    totals = lines.groupBy("keyword").agg(F.sum("impressions").alias("impressions"))
    return totals.orderBy(F.col("impressions").desc(), F.col("keyword")).limit(k)


def geo_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend per country from each month's latest month-to-date pull."""
    t = _t(spark, tables_dir)
    geo = facts.load_geo_performance(t.geo_report, t.geo_codes, t.fx_rates)
    latest = geo.groupBy("month").agg(F.max("report_date").alias("report_date"))
    rows = geo.join(F.broadcast(latest), ["month", "report_date"])
    return rows.groupBy("month", "code2").agg(
        F.max("code3").alias("code3"), F.sum("clicks").alias("clicks"),
        F.sum("conversions").cast("decimal(22,2)").alias("conversions"),
        F.sum("cost_gbp").cast("decimal(38,12)").alias("cost_gbp"))


def geo_spend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's share of a campaign's monthly spend, from each month's latest pull."""
    t = _t(spark, tables_dir)
    geo = facts.load_geo_performance(t.geo_report, t.geo_codes, t.fx_rates)
    latest = geo.groupBy("month").agg(F.max("report_date").alias("report_date"))
    rows = geo.join(F.broadcast(latest), ["month", "report_date"]).groupBy("month", "campaign_id", "code2").agg(
        F.sum("clicks").alias("clicks"), F.sum("cost_gbp").cast("decimal(38,12)").alias("cost_gbp"))
    campaign = Window.partitionBy("month", "campaign_id")
    return rows.withColumn("share", _ratio(F.col("cost_gbp"), F.sum("cost_gbp").over(campaign)))


def country_acquisition_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a new paying Google user costs in each country and month.

    Spend comes from each month's latest month-to-date pull, users from the month of their first
    payment. Each side is summed on its own, then both are stacked, so a country with only one of
    them, or without a code, keeps its row.
    """
    t = _t(spark, tables_dir)
    return acquisition_cost(facts.load_geo_performance(t.geo_report, t.geo_codes, t.fx_rates), t.first_visits)


def acquisition_cost(geo: DataFrame, visits: DataFrame) -> DataFrame:
    latest = geo.groupBy("month").agg(F.max("report_date").alias("report_date"))
    spend = geo.join(F.broadcast(latest), ["month", "report_date"]).groupBy("month", "code3").agg(
        F.sum("clicks").alias("clicks"), F.sum("cost_gbp").alias("cost_gbp"), F.lit(0).cast("long").alias("new_users"))
    paid = F.col("first_successful_payment_transferred")
    users = filter_paid_search(visits).where(
        paid.isNotNull() & (engine_from_visit("attr_category_level_3", "url_first_visit") == "google")).groupBy(
        F.trunc(paid, "month").alias("month"), F.col("cntry_first_address").alias("code3")).agg(
        F.lit(0).cast("long").alias("clicks"), F.lit(0).cast("decimal(38,12)").alias("cost_gbp"),
        F.countDistinct("id_user").alias("new_users"))
    totals = spend.unionByName(users).groupBy("month", "code3").agg(
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("clicks"),
        F.coalesce(F.sum("cost_gbp"), F.lit(0)).cast("decimal(38,12)").alias("cost_gbp"),
        F.sum("new_users").alias("new_users"))
    return totals.withColumn("cost_per_user", _ratio(F.col("cost_gbp"), F.col("new_users")))


def avg_position_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly impression-weighted average page position per campaign."""
    shown = F.when(F.col("avg_pos").isNotNull(), F.col("impressions"))
    weeks = _fact(_t(spark, tables_dir)).groupBy(week_start("day").alias("week"), "engine", "campaign_id").agg(
        F.sum(F.col("impressions") * F.col("avg_pos")).cast("decimal(38,1)").alias("wpos"),
        F.sum(shown).alias("_shown"))
    return weeks.where(F.col("_shown") > 0).select(
        "week", "engine", "campaign_id", "wpos", _ratio(F.col("wpos"), F.col("_shown")).alias("avg_position"))


# Element, touch and user audits -----------------------------------------------


def element_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad groups whose name changed across element pulls."""
    rows = _t(spark, tables_dir).ad_elements.where(
        F.col("export").isin("google_ads", "bing_ads") & F.col("adgroup").isNotNull())
    rows = rows.select("export", digits_to_long("adgroup_id").alias("adgroup_id"),
                       "pulled_on", "adgroup").where(F.col("adgroup_id").isNotNull())
    per_day = rows.groupBy("export", "adgroup_id", "pulled_on").agg(
        F.min("adgroup").alias("least"))
    names = rows.groupBy("export", "adgroup_id").agg(
        F.count_distinct("adgroup").alias("names"))
    ends = per_day.groupBy("export", "adgroup_id").agg(
        F.min_by("least", "pulled_on").alias("first_name"),
        F.max_by("least", "pulled_on").alias("last_name"))
    return names.where(F.col("names") > 1).join(ends, ["export", "adgroup_id"])


def duplicate_touch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose journey holds identical touches that attribution would merge."""
    touches = _t(spark, tables_dir).journey_touches
    groups = touches.groupBy(*touches.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_user = groups.groupBy("user_id").agg(
        F.sum("_n").alias("touches"), F.count(F.lit(1)).alias("distinct_touches"),
        F.max("_n").alias("_most"))
    return per_user.where(F.col("_most") > 1).select(
        "user_id", "touches", "distinct_touches",
        (F.col("touches") - F.col("distinct_touches")).alias("merged"))


def weight_sum_check(spark: SparkSession, tables_dir: str, tolerance: float = 1e-9) -> DataFrame:
    """Users whose even weights do not sum to one over their distinct touches."""
    touches = _t(spark, tables_dir).journey_touches.distinct()
    out = touches.groupBy("user_id").agg(F.sum("even_weights").alias("weight_sum"),
                                         F.count(F.lit(1)).alias("touches"))
    return out.where(F.abs(F.col("weight_sum") - 1.0) > tolerance)


def approx_distinct_users_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per campaign tag, from sketches that are exact for small counts."""
    touches = _t(spark, tables_dir).journey_touches
    return touches.groupBy("campaign").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(14))).alias("users"))


def ltv_model_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and cost under both LTV models for users who have both."""
    ltv = _t(spark, tables_dir).user_ltv
    main = ltv_model_rows(ltv, "ltv_12m").select("id_user", "ltr_12m", "costs_12m")
    resp = ltv_model_rows(ltv, "responsive").select(
        "id_user", F.col("ltr_12m").alias("ltr_resp"), F.col("costs_12m").alias("costs_resp"))
    both = main.join(resp, "id_user")
    return both.select("id_user", "ltr_12m", "ltr_resp", "costs_12m", "costs_resp",
                       (F.col("ltr_resp") - F.col("ltr_12m")).alias("ltr_diff"))


def _one_visit_per_user(visits: DataFrame, order: list[str]) -> DataFrame:
    """One first-visit row per user: the least by ``order`` (NULLs last)."""
    parts = []
    for c in order:
        parts += [F.col(c).isNull().alias("_n_" + c), F.col(c).alias("_o_" + c)]
    keep = [c for c in visits.columns if c != "id_user"]
    best = F.min(F.struct(*parts, *[F.col(c) for c in keep])).alias("_v")
    return visits.groupBy("id_user").agg(best).select("id_user", *[F.col("_v." + c).alias(c)
                                                                   for c in keep])


def payment_lag_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days from sign-up to first payment, per sign-up platform."""
    visits = _t(spark, tables_dir).first_visits.where(
        F.col("first_successful_payment_transferred").isNotNull())
    users = _one_visit_per_user(visits, ["first_successful_payment_transferred"])
    seconds = (F.unix_micros(F.col("first_successful_payment_transferred").cast("timestamp"))
               - F.unix_micros(F.col("date_user_created").cast("timestamp"))) / 1e6
    lag = F.floor(seconds / 86400).cast("int")
    return users.groupBy("creation_platform", lag.alias("lag")).agg(
        F.count(F.lit(1)).alias("users"))


def platform_mix_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paying paid-search users per payment day, engine and sign-up platform bucket."""
    visits = _t(spark, tables_dir).first_visits
    users = _one_visit_per_user(visits, ["date_user_created", "url_first_visit"])
    paid = users.where((F.col("attr_category_level_2") == "Paid Search")
                       & F.col("first_successful_payment_transferred").isNotNull())
    ids = attribution.visit_ids("attr_category_level_3", "url_first_visit")
    return paid.groupBy(event_day("first_successful_payment_transferred").alias("day"),
                        ids["engine"].alias("engine"),
                        platform_bucket("creation_platform").alias("bucket")).agg(
        F.count(F.lit(1)).alias("users"))


def summary_v2_conservation(spark: SparkSession, tables_dir: str,
                            as_of: dt.date = RUN_DATE, days: int = 60) -> DataFrame:
    """Check that the sixty-day summary keeps total spend and credit of its inputs.

    One row per measure: the input total over the window, the summary total
    and their difference (zero when conserved).
    """
    t = _t(spark, tables_dir)
    first = as_of - dt.timedelta(days=days - 1)
    fact = _fact(t)
    journey = attribution.attribute_journey(
        t.journey_touches, t.user_profiles, t.user_ltv, feeds.element_dimension(t.ad_elements),
        feeds.app_elements(t.ad_elements), attribution.midnight(as_of - dt.timedelta(days=60)),
        attribution.midnight(as_of))
    from paidlens.plans import reports

    summary = reports.summary_v2(fact, journey, Warehouse(t).quality_fact(),
                                 Warehouse(t).slot_fact(), as_of)
    spend_in = fact.where(F.col("day") >= F.lit(first)).agg(
        F.sum("cost_gbp").cast("double").alias("input_total")).withColumn(
        "measure", F.lit("cost_gbp"))
    credit_in = journey.where(
        (event_day("first_successful_payment_transferred") >= F.lit(first))
        & (F.col("first_paid_touch") > 0)).agg(
        F.sum("first_paid_touch").cast("double").alias("input_total")).withColumn(
        "measure", F.lit("credited_users"))
    cost_out = summary.agg(F.sum("cost").cast("double").alias("summary_total")).withColumn(
        "measure", F.lit("cost_gbp"))
    credit_out = summary.agg(F.sum("new_users").cast("double").alias("summary_total")
                             ).withColumn("measure", F.lit("credited_users"))
    both = spend_in.unionByName(credit_in).join(cost_out.unionByName(credit_out), "measure")
    return both.select("measure", "input_total", "summary_total",
                       (F.coalesce("summary_total", F.lit(0.0))
                        - F.coalesce("input_total", F.lit(0.0))).alias("difference"))


# Channel journeys and export coverage -------------------------------------------


def conversion_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel sequences that lead to a first payment: users, days it took and 12-month value."""
    t = _t(spark, tables_dir)
    return journeys.conversion_paths(t.journey_touches, t.user_profiles, t.user_ltv)


def removal_effect_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paying users credited to channels by how many would be lost without each."""
    t = _t(spark, tables_dir)
    return journeys.removal_effect_attribution(t.journey_touches, t.user_profiles)


def export_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date ranges that an account's exports never delivered."""
    return coverage.export_gaps(_t(spark, tables_dir).perf_report)
