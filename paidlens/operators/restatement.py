"""Restatement and table maintenance as pure DataFrame functions.

Reports are pulled again later with revised figures. These operators decide
which version of a row counts and compute a table's next state; writing that
state is left to ``paidlens.sources.sinks``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paidlens.operators.lookups import adgroup_lookup, join_ids, prefixed

def latest_pull_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep, for every key, only the lines of the file with the latest pull.

    NULL key parts count as values. Identical copies of a line (same file and
    line number) give one row; every other line of the winning file is kept.

    The input is read once, shuffled once and sorted once, behind the shuffle. Most lines are never
    restated, so sorting each split before the shuffle as well, to drop older pulls there, would only fill
    memory and disk. Rows that ``dealt_by_day`` has dealt aren't shuffled again if its share is a key.
    """
    newest = Window.partitionBy(*keys).orderBy(F.desc("pulled_at"), F.desc("file_name"), "line_no")
    latest = F.struct("pulled_at", "file_name")
    return (df.withColumns({"_latest": F.first(latest).over(newest), "_before": F.lag("line_no").over(newest)})
            .where(latest.eqNullSafe(F.col("_latest")) & ~F.col("line_no").eqNullSafe(F.col("_before")))
            .select(*df.columns))


#: The share of a day's ad groups that a row was dealt with, and how many there are.
SHARE, SHARES = "_share", 4


def dealt_by_day(df: DataFrame) -> DataFrame:
    """Rows dealt to tasks by day and by ``_share``, a quarter of the ad groups.

    Grouping by day, ad group and share, and storing by day, then need no further shuffle. A large day
    is split between tasks, yet ends up in four files at most.
    """
    share = F.pmod(F.xxhash64("campaign_id", "adgroup_id"), F.lit(SHARES))
    return df.withColumn(SHARE, share).repartition("day", SHARE)


def latest_pull_per_day(df: DataFrame, day: str = "day") -> DataFrame:
    """Keep, for every day, only lines of the latest pull holding that day.

    The latest pull time per day is joined back by broadcast: it has one row per calendar day,
    however many lines there are.
    """
    latest = df.groupBy(day).agg(F.max("pulled_at").alias("_latest"))
    return (df.join(F.broadcast(latest), day)
            .where(F.col("pulled_at") == F.col("_latest")).drop("_latest"))


LTV_COLUMNS = ["ltr_12m", "costs_12m", "ltv_12m"]


def ltv_model_rows(user_ltv: DataFrame, model: str = "ltv_12m") -> DataFrame:
    """One row per user of one LTV model; identical copies merge, two versions fail."""
    rows = user_ltv.where(F.col("model") == model).select("id_user", *LTV_COLUMNS).distinct()
    counted = rows.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("id_user")))
    return counted.withColumn(
        "ltr_12m",
        F.when(F.col("_n") > 1, F.raise_error(F.concat(
            F.lit("conflicting LTV rows for user "), F.col("id_user").cast("string"))))
        .otherwise(F.col("ltr_12m")),
    ).drop("_n")


def refresh_ltv(attribution: DataFrame, user_ltv: DataFrame, as_of: dt.date,
                days: int = 60) -> DataFrame:
    """Overwrite the three LTV columns on rows paid in the last ``days`` days.

    A user without a current model row gets NULLs; older rows keep their
    values. One left join on the user.
    """
    since = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    ltv = prefixed(ltv_model_rows(user_ltv), "_new_", ["id_user"])
    joined = attribution.join(ltv, attribution["user_id"] == ltv["id_user"], "left")
    recent = F.coalesce(F.col("first_successful_payment_transferred")
                        > F.lit(since).cast("timestamp_ntz"), F.lit(False))
    out = joined
    for c in LTV_COLUMNS:
        out = out.withColumn(c, F.when(recent, F.col("_new_" + c)).otherwise(F.col(c)))
    return out.select(*attribution.columns)


def awaits_names() -> Column:
    """Whether a first-visit row has a campaign ID but no account name, on an engine with a dimension."""
    return F.coalesce(F.col("campaign_id").isNotNull() & F.col("account_name").isNull()
                      & F.col("engine").isin("google", "bing"), F.lit(False))


def backfill_names(attribution: DataFrame, elements: DataFrame, since: dt.date) -> DataFrame:
    """Retry the ad-group name lookup on first-visit rows missing their account name.

    Rows of google or bing with a campaign ID and a NULL account name, paid
    on or after ``since``, take all three names from the dimension (NULLs when
    it still misses). Other rows are unchanged.
    """
    joined = join_ids(attribution, prefixed(adgroup_lookup(elements), "_dim_", []), "_dim_",
                      ["engine", "campaign_id", "adgroup_id"])
    retry = awaits_names() & F.coalesce(
        F.col("first_successful_payment_transferred")
        >= F.lit(dt.datetime.combine(since, dt.time())).cast("timestamp_ntz"), F.lit(False))
    names = {c: F.when(retry, F.col("_dim_" + c)).otherwise(F.col(c)) for c in ("account_name", "campaign_name", "adgroup_name")}
    return joined.withColumns(names).select(*attribution.columns)
