"""Reports and restatement on a few hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paidlens import analytics
from paidlens.operators.restatement import latest_pull_per_key
from paidlens.plans.models import spend_forecast


def test_latest_pull_keeps_every_line_of_the_latest_file(spark):
    rows = [("old", 1, 1, None, 5), ("new", 1, 2, None, 6), ("new", 2, 2, None, 7), ("new", 2, 2, None, 7),
            ("old", 3, 1, 8, 9)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, pulled_at int, adgroup_id long, clicks long")
    found = latest_pull_per_key(df, ["adgroup_id"]).select("file_name", "line_no", "clicks").collect()
    assert sorted(map(tuple, found)) == [("new", 1, 6), ("new", 2, 7), ("old", 3, 9)]


def test_forecast_holds_spend_without_a_campaign(spark):
    fact = spark.createDataFrame([("bing", None, dt.date(2024, 12, 25), 28.0)],
                                 "engine string, campaign_id long, day date, cost_gbp double")
    total = spend_forecast(fact, dt.date(2025, 1, 1)).agg(F.sum("forecast_cost")).first()[0]
    assert total == 7.0


def test_equal_costs_have_no_spread(spark, monkeypatch):
    start = dt.date(2024, 9, 1)
    daily = spark.createDataFrame([("google", c, start + dt.timedelta(days=k), 1000.1 if k < 28 else 1000.11 if c == 1 else 5000.0)
                                   for c in (1, 2) for k in range(29) if c == 1 or k != 3],
                                  "engine string, campaign_id long, day date, cost_gbp double")
    monkeypatch.setattr(analytics, "_t", lambda *_: None)
    monkeypatch.setattr(analytics, "_fact", lambda *_: None)
    monkeypatch.setattr(analytics, "daily_campaign_cost", lambda *_: daily)
    flags = analytics.cost_anomaly_flags(spark, "").collect()
    assert [r["campaign_id"] for r in flags] == [2]
    assert abs(flags[0]["mean"] - 1000.1 * 27 / 28) < 1e-6 and abs(flags[0]["sd"] - 1000.1 * (1 / 28) ** 0.5) < 1e-6


def test_small_user_counts_are_exact(spark, tmp_path):
    touches = spark.range(99).select(F.col("id").alias("user_id"), F.lit("tag").alias("campaign"))
    touches.union(touches).write.parquet(f"{tmp_path}/journey_touches.parquet")
    assert analytics.approx_distinct_users_by_campaign(spark, str(tmp_path)).first()["users"] == 99


def test_acquisition_cost_keeps_countries_with_one_side_only(spark):
    month, old, new = dt.date(2024, 12, 1), dt.date(2024, 12, 5), dt.date(2024, 12, 6)
    geo = spark.createDataFrame([(month, old, "GBR", 90, 900.0), (month, new, "GBR", 5, 30.0), (month, new, "GBR", 5, 10.0),
                                 (month, new, "FRA", 2, 7.0), (month, new, None, 1, 3.0)],
                                "month date, report_date date, code3 string, clicks long, cost_gbp double"
                                ).withColumn("cost_gbp", F.col("cost_gbp").cast("decimal(38,12)"))
    paid = dt.datetime(2024, 12, 31, 23, 59)
    visits = spark.createDataFrame(
        [(1, paid, "Paid Search", "Google Brand", "GBR"), (1, paid, "Paid Search", "Google Brand", "GBR"),
         (2, paid, "Paid Search", "Mobile App iOS", "GBR"), (3, paid, "Paid Search", "Bing Search", "GBR"),
         (4, None, "Paid Search", "Google Brand", "GBR"), (5, paid, "paid search", "Google Brand", "GBR"),
         (6, paid, "Paid Search", "Google Brand", None), (7, paid, "Paid Search", "Google Brand", "ESP")],
        "id_user long, first_successful_payment_transferred timestamp_ntz, attr_category_level_2 string, "
        "attr_category_level_3 string, cntry_first_address string").withColumn("url_first_visit", F.lit(None).cast("string"))
    found = {r["code3"]: (r["month"], r["clicks"], float(r["cost_gbp"]), r["new_users"], r["cost_per_user"])
             for r in analytics.acquisition_cost(geo, visits).collect()}
    assert found == {"GBR": (month, 10, 40.0, 2, 20.0), "FRA": (month, 2, 7.0, 0, None),
                     None: (month, 1, 3.0, 1, 3.0), "ESP": (month, 0, 0.0, 1, 0.0)}
