"""What the report exports hold and what they miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paidlens.functions.parsing import parse_day


def export_gaps(lines: DataFrame) -> DataFrame:
    """Runs of days between two delivered days of an account for which no export holds a line.

    ``whole_report`` tells that no account of the report has a line in that time, so the export itself is
    missing. Lines are reduced to days before they are ordered: an account has at most one row a day.
    """
    days = (lines.select("report", "account", parse_day("day").alias("day"))
            .where(F.col("day").isNotNull() & F.col("account").isNotNull()).distinct())
    following = F.lead("day").over(Window.partitionBy("report", "account").orderBy("day"))
    gaps = days.withColumn("next", following).where(F.datediff("next", "day") > 1)
    any_following = F.lead("day").over(Window.partitionBy("report").orderBy("day"))
    reports = days.select("report", "day").distinct().withColumn("any_next", any_following)
    return gaps.join(reports, ["report", "day"]).select(
        "report", "account", F.date_add("day", 1).alias("first_day"), F.date_sub("next", 1).alias("last_day"),
        (F.datediff("next", "day") - 1).cast("long").alias("days"), (F.col("next") == F.col("any_next")).alias("whole_report"))
