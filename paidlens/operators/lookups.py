"""Lookups: currency conversion, code tables and ad-name dimensions.

Dimensions are broadcast only when the optimizer's size estimate of the
(already reduced) dimension is under ``BROADCAST_LIMIT_BYTES``; beyond that
the join is left to a shuffle join, which AQE may still turn into a
broadcast once it has measured the real size.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

USD_CURRENCY_ID = 3


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan (an upper bound without statistics)."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if its estimated size is within ``limit`` bytes."""
    try:
        size = estimated_bytes(df)
    except Exception:
        return df
    return F.broadcast(df) if size <= limit else df


def usd_rate(rates: DataFrame, currency_id: int = USD_CURRENCY_ID) -> Decimal | None:
    """The latest rate into GBP for one currency.

    At most two rows are fetched: two rows mean the rate table is ambiguous and
    the job fails; none means the currency cannot be converted (NULL cost).
    """
    rows = (rates.where(F.col("from_currency_id") == currency_id)
            .select("rate").limit(2).collect())
    if len(rows) > 1:
        raise ValueError(f"more than one exchange rate for currency id {currency_id}")
    return rows[0]["rate"] if rows else None


def convert_currency(df: DataFrame, rates: DataFrame | Decimal | None, cost: str, out: str,
                     currency: str = "currency", code: str = "USD",
                     currency_id: int = USD_CURRENCY_ID) -> DataFrame:
    """``out`` = ``cost`` x rate for rows booked exactly in ``code``, else ``cost`` unchanged.

    ``rates`` is the rate table, or the rate where it is known already. The rate is a literal in
    the plan, so the conversion is a projection with no join. The result type is decimal(30,12) for a decimal(18,6) cost.
    """
    rate = usd_rate(rates, currency_id) if isinstance(rates, DataFrame) else rates
    rate_lit = (F.lit(rate) if rate is not None else F.lit(None)).cast("decimal(11,6)")
    converted = (F.col(cost) * rate_lit).cast("decimal(30,12)")
    return df.withColumn(
        out,
        F.when(F.coalesce(F.col(currency) == code, F.lit(False)), converted)
        .otherwise(F.col(cost).cast("decimal(30,12)")),
    )


def least_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the least by ``order``, compared as text, NULLs last.

    An aggregate (min over a struct), so it combines partially before the
    shuffle and needs no sort of whole groups.
    """
    parts = []
    for c in order:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    best = F.min(F.struct(*parts)).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order]))


def country_code_lookup(df: DataFrame, codes: DataFrame, id_col: str = "country_id",
                        out: str = "country_code") -> DataFrame:
    """Attach the two-letter code of a geo criterion ID; an unknown ID fails the job."""
    dim = least_per_key(codes.select(F.col("criteria_id").alias(id_col),
                                     F.col("country_code").alias(out)),
                        [id_col], [out]).withColumn("_found", F.lit(True))
    joined = df.join(broadcast_small(dim), id_col, "left")
    return joined.withColumn(
        out,
        F.when(F.col("_found").isNull(),
               F.raise_error(F.concat(F.lit("unknown country id: "),
                                      F.coalesce(F.col(id_col).cast("string"), F.lit("NULL")))))
        .otherwise(F.col(out)),
    ).drop("_found")


def geo_iso_lookup(df: DataFrame, codes: DataFrame, code_col: str = "code2",
                   out: str = "code3") -> DataFrame:
    """Attach the three-letter code for a two-letter code; misses stay NULL."""
    dim = least_per_key(codes.select(F.col("country_code").alias(code_col),
                                     F.col("iso3").alias(out)), [code_col], [out])
    return df.join(broadcast_small(dim), code_col, "left")


NAME_COLUMNS = ["account_name", "campaign_name", "adgroup_name"]


def adgroup_lookup(elements: DataFrame) -> DataFrame:
    """One row per (engine, campaign_id, adgroup_id) with both IDs present: the least names."""
    keyed = elements.where(F.col("campaign_id").isNotNull() & F.col("adgroup_id").isNotNull())
    return least_per_key(keyed, ["engine", "campaign_id", "adgroup_id"], NAME_COLUMNS)


def creative_lookup(elements: DataFrame) -> DataFrame:
    """One row per (engine, ad_id) with the least names."""
    return least_per_key(elements.where(F.col("ad_id").isNotNull()), ["engine", "ad_id"],
                         NAME_COLUMNS)


def app_campaign_lookup(app_elements: DataFrame) -> DataFrame:
    """One row per app campaign ID with the least (account, campaign) pair."""
    return least_per_key(app_elements.where(F.col("campaign_id").isNotNull()),
                         ["campaign_id"], ["account", "campaign"])


def prefixed(df: DataFrame, prefix: str, keep: list[str]) -> DataFrame:
    """Rename every column except ``keep`` with a prefix, for joining several lookups."""
    return df.select(*[F.col(c).alias(c if c in keep else prefix + c) for c in df.columns])


#: Rows without an ID are spread over so many join keys.
SPREAD = 10_007


def join_ids(df: DataFrame, names: DataFrame, prefix: str, keys: list[str]) -> DataFrame:
    """Left join of a name dimension, whose columns all start with ``prefix``, on engine and ad IDs.

    A row without an ID matches nothing. Such rows would all meet in one task if the dimension is too large
    to broadcast, so each takes a negative number as its key, by its user; IDs are never negative.
    """
    spread = -1 - F.pmod(F.xxhash64("user_id"), F.lit(SPREAD))
    same = [F.col(k) == F.col(prefix + k) if k == "engine" else F.coalesce(F.col(k), spread) == F.col(prefix + k)
            for k in keys]
    return df.join(broadcast_small(names), reduce(and_, same), "left").drop(*[prefix + k for k in keys])


def first_true(*pairs: tuple[Column, Column]) -> Column:
    """CASE WHEN chain: the value of the first condition that holds, else NULL."""
    (cond, value), *rest = pairs
    out = F.when(F.coalesce(cond, F.lit(False)), value)
    for cond, value in rest:
        out = out.when(F.coalesce(cond, F.lit(False)), value)
    return out
