"""Journeys as sequences of channels: which ones lead to payment, and what each channel adds to that.

Touches of one user are only ordered within a window, where repeats of a channel are merged
before anything is collected. Journeys that are alike are counted as one row from then on.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paidlens.functions.classify import engine_from_source
from paidlens.operators.restatement import ltv_model_rows

CREDIT_SCHEMA = "channel string, users bigint, removal_effect double, credit double"


def channel_journeys(touches: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per user: ``channels`` in order, ``first_touch`` and ``paid_at``, NULL for those who never paid.

    Neighbouring touches of one channel count once. Touches after the payment are left out,
    and so are payers who have no others.
    """
    paid = profiles.where(F.col("transfer_date").isNotNull()).select("user_id", F.col("transfer_date").alias("paid_at"))
    order = Window.partitionBy("user_id").orderBy("touch_ts", "channel")
    steps = (touches.select("user_id", "touch_ts", engine_from_source("source").alias("channel"))
             .join(paid, "user_id", "left")
             .where(F.col("paid_at").isNull() | (F.col("touch_ts") <= F.col("paid_at")))
             .withColumn("before", F.lag("channel").over(order))
             .where(~F.col("channel").eqNullSafe(F.col("before"))))
    ordered = F.array_sort(F.collect_list(F.struct("touch_ts", "channel")))
    return steps.groupBy("user_id", "paid_at").agg(
        F.min("touch_ts").alias("first_touch"), F.transform(ordered, lambda x: x["channel"]).alias("channels"))


def conversion_paths(touches: DataFrame, profiles: DataFrame, user_ltv: DataFrame) -> DataFrame:
    """Users, mean days from first touch to payment, and 12-month value of each path to a first payment."""
    value = ltv_model_rows(user_ltv).select(F.col("id_user").alias("user_id"), "ltv_12m")
    days = F.expr("timestampdiff(MICROSECOND, first_touch, paid_at)") / F.lit(86_400e6)
    payers = profiles.where(F.col("transfer_date").isNotNull())
    journeys = channel_journeys(touches.join(payers.select("user_id"), "user_id", "left_semi"), payers)
    return (journeys.join(value, "user_id", "left")
            .groupBy(F.array_join("channels", " > ").alias("path"))
            .agg(F.count(F.lit(1)).alias("users"), F.avg(days).alias("avg_days"),
                 F.coalesce(F.sum("ltv_12m"), F.lit(0)).cast("decimal(30,2)").alias("value")))


def removal_effects(steps: np.ndarray, paid: np.ndarray, starts: np.ndarray, lost: np.ndarray) -> np.ndarray:
    """The share of payments that each channel's removal would cost, in a Markov chain of journeys.

    ``steps[a, b]`` counts steps between channels, ``starts`` first steps, and ``paid`` and ``lost`` last ones.
    """
    leaving = steps.sum(axis=1) + paid + lost
    visits = np.linalg.inv(np.eye(len(steps)) - steps / leaving[:, None])  # expected visits to b after one to a
    begin = starts / starts.sum()
    pays = visits @ (paid / leaving)
    reached = begin @ visits / np.diag(visits)  # the chance that a journey comes to the channel at all
    return reached * pays / (begin @ pays)


def removal_effect_attribution(touches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Credit for paid journeys by channel, in proportion to how many would be lost without the channel.

    Spark counts the steps between channels. Only those counts, one row for each pair of channels that
    follow each other, are brought together to solve the chain.
    """
    alike = (channel_journeys(touches, profiles).groupBy("channels", F.col("paid_at").isNotNull().alias("paid"))
             .agg(F.count(F.lit(1)).alias("n")))
    alike = alike.persist()
    users = {row["channel"]: row["n"] for row in alike.select(F.explode(F.array_distinct("channels")).alias("channel"), "n")
             .groupBy("channel").agg(F.sum("n").alias("n")).collect()}
    nothing = F.array(F.lit(None).cast("string"))
    pairs = F.arrays_zip(F.concat(nothing, "channels").alias("a"), F.concat("channels", nothing).alias("b"))
    counts = (alike.select(F.explode(pairs).alias("step"), "paid", "n")
              .groupBy("step.a", "step.b", F.when(F.col("step.b").isNull(), F.col("paid")).alias("paid"))
              .agg(F.sum("n").alias("n")).collect())
    alike.unpersist()
    place = {channel: k for k, channel in enumerate(sorted(users))}
    steps, (starts, paid, lost) = np.zeros((len(place), len(place))), np.zeros((3, len(place)))
    for a, b, pays, n in counts:
        if a is None:
            starts[place[b]] += n
        elif b is None:
            (paid if pays else lost)[place[a]] += n
        else:
            steps[place[a], place[b]] += n
    rows = [(channel, users[channel], None, None) for channel in place]
    if paid.sum():
        effects = removal_effects(steps, paid, starts, lost)
        credit = paid.sum() * effects / effects.sum()
        rows = [(channel, users[channel], float(effects[k]), float(credit[k])) for channel, k in place.items()]
    return touches.sparkSession.createDataFrame(rows, CREDIT_SCHEMA)
