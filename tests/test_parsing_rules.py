"""Hand-written cases for visit and touch parsing, device and platform buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from paidlens.functions.classify import device_bucket, platform_bucket, standardize_device
from paidlens.plans.attribution import parse_touches, visit_ids

VISIT_CASES = [
    # category, url, engine, creative, campaign, ad group
    ("Google 100___1000", "x?campaignid=7&adgroupid=8", "google", None, 100, 1000),
    ("Other", "x?utm_source=bing&campaignid=7&adgroupid=8#x", "bing", None, 7, 8),
    ("Google", "x?creative=55&x=1", "google", 55, None, None),
    ("Google", "x?creative=55#x", "google", None, None, None),
    ("Google", "x?xcreative=55", "google", 55, None, None),
    ("Mobile App iOS", None, "google", None, 0, 0),
    ("Old Mobile App", None, "google", None, None, None),
    ("Quora 1___2", "x?creative=55", "quora", None, None, None),
    ("Plumbing", None, "bing", None, None, None),
    ("Google 100___", "x?adgroupid=8", "google", None, 100, None),
    ("Google", "x?campaignid={id}", "google", None, None, None),
    (None, None, None, None, None, None),
    ("Google 99999999999999999999___1", None, "google", None, None, 1),
]


def test_first_visit_ids(spark):
    schema = "cat string, url string"
    df = spark.createDataFrame([(c, u) for c, u, *_ in VISIT_CASES], schema)
    ids = visit_ids("cat", "url")
    got = df.select("cat", "url", *[v.alias(k) for k, v in ids.items()]).collect()
    by_input = {(r.cat, r.url): (r.engine, r.creative_id, r.campaign_id, r.adgroup_id)
                for r in got}
    for cat, url, *want in VISIT_CASES:
        assert by_input[(cat, url)] == tuple(want), (cat, url)


TOUCH_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("touch_ts", T.TimestampNTZType()),
    T.StructField("source", T.StringType()), T.StructField("medium", T.StringType()),
    T.StructField("campaign", T.StringType()), T.StructField("content", T.StringType()),
    T.StructField("first_paid_touch", T.DoubleType()), T.StructField("even_weights", T.DoubleType()),
    T.StructField("first_team_touch", T.DoubleType())])

TOUCH_CASES = [
    ("Google", "brand_100___1000", "google", 100, 1000),
    ("uac", "900", "google", 900, None),
    ("bing", "a___b", "bing", None, None),
    ("google", "quora_1___2", "google", None, None),
    ("quora", "1___2", "quora", 1, 2),
    ("partner", None, "partner", None, None),
    ("google", "x____", "google", None, None),
]


def test_touch_ids_and_filters(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [(i, ts, src, "cpc", tag, None, 1.0, 0.5, 0.0)
            for i, (src, tag, *_ ) in enumerate(TOUCH_CASES)]
    # Rows the parser must drop: upper-case medium and a NULL credit.
    rows += [(100, ts, "google", "CPC", "1___2", None, 1.0, 1.0, 0.0),
             (101, ts, "google", "cpc", "1___2", None, None, 1.0, 0.0)]
    # An identical repeat merges.
    rows.append(rows[0])
    parsed = parse_touches(spark.createDataFrame(rows, TOUCH_SCHEMA)).collect()
    assert len(parsed) == len(TOUCH_CASES)
    by_user = {r.user_id: (r.engine, r.campaign_id, r.adgroup_id) for r in parsed}
    for i, (_, _, *want) in enumerate(TOUCH_CASES):
        assert by_user[i] == tuple(want), TOUCH_CASES[i]


def test_buckets(spark):
    df = spark.createDataFrame(
        [("Computer",), ("Tablet",), ("Smartphone",), ("Unknown",), (None,),
         ("Mobile devices with full browsers",), ("iOS App",), ("web",)], "d string")
    out = df.select("d", standardize_device("d").alias("std"), device_bucket("d").alias("dev"),
                    platform_bucket("d").alias("plat")).collect()
    got = {r.d: (r.std, r.dev, r.plat) for r in out}
    assert got["Computer"] == ("Computers", "Computers", "Computers")
    assert got["Tablet"][0] == "Tablets with full browsers"
    assert got["Smartphone"][0] == "Mobile devices with full browsers"
    assert got["Unknown"][0] == "Other"
    assert got[None][1:] == ("Computers", "Computers")
    assert got["Mobile devices with full browsers"][1:] == ("Mobile", "Mobile")
    assert got["iOS App"][2] == "Mobile"
    assert got["web"][2] == "Computers"


def test_window_edges(spark):
    from paidlens.operators.filters import payment_between, payment_days
    from paidlens.plans.attribution import v2_window

    as_of = dt.date(2024, 1, 30)
    times = [dt.datetime(2024, 1, 20), dt.datetime(2024, 1, 20, 0, 0, 1),
             dt.datetime(2024, 1, 21), dt.datetime(2024, 1, 29, 23, 59, 59),
             dt.datetime(2024, 1, 30)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    after, before = v2_window(as_of)
    out = df.select("ts", payment_days("ts", dt.date(2024, 1, 21), dt.date(2024, 1, 29)).alias("v1"),
                    payment_between("ts", after, before).alias("v2")).collect()
    got = {r.ts: (r.v1, r.v2) for r in out}
    assert [got[t] for t in times] == [(False, False), (False, True), (True, True),
                                       (True, True), (False, False)]
    assert F is not None
