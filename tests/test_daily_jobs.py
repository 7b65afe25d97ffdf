"""Daily jobs work on the whole payment history and change stale stored values."""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import functions as F

from paidlens import jobs
from paidlens.plans import facts, feeds
from paidlens.plans.attribution import V1_COLUMNS
from paidlens.plans.runs import PAY_DAY, list_unnamed, refresh_stored_ltv, repair_names
from paidlens.sources.tables import Tables
from paidlens.warehouse import Warehouse

from .compare import canonical
from .conftest import tables_dir


def _rows(df):
    return canonical([tuple(r) for r in df.collect()])


def test_daily_ltv_report_counts_all_its_payment_days(spark, tmp_path):
    usual = spark.conf.get("spark.paidlens.warehouse")
    tables = tables_dir("sf0.01")
    expected = _rows(jobs.ltv_report(spark, tables))
    spark.conf.set("spark.paidlens.warehouse", str(tmp_path))
    try:
        summary = _rows(jobs.first_visit_daily_run(spark, tables))
        (written,) = glob.glob(f"{tmp_path}/report-ltv-*")
        assert _rows(spark.read.parquet(written)) == expected
    finally:
        spark.conf.set("spark.paidlens.warehouse", usual)
    assert summary == _rows(jobs.summary_v1(spark, tables))


def test_refresh_rewrites_only_days_with_changed_values(spark, tmp_path):
    tables, as_of, store = tables_dir("sf0.001"), jobs.DEFAULT_RUN_DATE, str(tmp_path)
    fresh = jobs.refresh_ltv(spark, tables, as_of, store)
    table = Warehouse(Tables(spark, tables), store).stored_journeys(as_of)
    before = table.version().number
    assert _rows(jobs.refresh_ltv(spark, tables, as_of, store)) == _rows(fresh) != []
    assert table.version().number == before  # nothing had changed, so nothing was written

    recent = F.col("first_successful_payment_transferred") > F.lit(as_of - dt.timedelta(days=60))
    days = sorted(row[0] for row in table.read().where(recent).select(PAY_DAY).distinct().collect())
    old = sorted(row[0] for row in table.read().where(~recent).select(PAY_DAY).distinct().collect())
    stale = table.read([days[0], old[-1]]).withColumn("ltr_12m", F.lit(-1).cast("decimal(20,2)"))
    table.replace(stale.checkpoint())
    found = jobs.refresh_ltv(spark, tables, as_of, store)
    assert _rows(found.where(recent)) == _rows(fresh.where(recent))
    assert {row["ltr_12m"] for row in table.read([old[-1]]).collect()} == {-1}  # too old to be refreshed
    assert refresh_stored_ltv(table, Tables(spark, tables).user_ltv, as_of) == []


def test_name_repair_reads_only_days_with_ads_that_got_a_name(spark, tmp_path):
    tables, as_of, store = tables_dir("sf0.001"), jobs.DEFAULT_RUN_DATE, str(tmp_path)
    named = _rows(jobs.backfill_names(spark, tables, store=store))
    table = Warehouse(Tables(spark, tables), store).stored_first_visits(as_of)
    elements = feeds.element_dimension(Tables(spark, tables).ad_elements)
    assert repair_names(table, elements, dt.date(2018, 3, 1)) == []
    names = ["account_name", "campaign_name", "adgroup_name"]
    known = F.col("adgroup_name").isNotNull() & (F.col("campaign_id") > 0) & F.col("engine").isin("google", "bing")
    days = sorted(row[0] for row in table.read().where(known).select(PAY_DAY).distinct().collect())[:2]
    lost = table.read(days).withColumns({c: F.when(known, None).otherwise(F.col(c)) for c in names})
    table.replace(lost.checkpoint(), days)
    list_unnamed(table, days)
    assert _rows(table.read().select(*V1_COLUMNS)) != named
    assert repair_names(table, elements, dt.date(2018, 3, 1)) == days
    assert _rows(table.read().select(*V1_COLUMNS)) == named


def test_daily_runs_on_one_store_equal_a_run_on_a_new_one(spark, tmp_path):
    tables, day = tables_dir("sf0.001"), dt.timedelta(days=1)
    for run_date in (jobs.DEFAULT_RUN_DATE - day, jobs.DEFAULT_RUN_DATE):
        first = _rows(jobs.first_visit_daily_run(spark, tables, run_date, f"{tmp_path}/kept"))
        journey = _rows(jobs.journey_daily_run(spark, tables, run_date, f"{tmp_path}/kept"))
    assert first == _rows(jobs.summary_v1(spark, tables)) != []
    assert journey == _rows(jobs.summary_v2(spark, tables)) != []
    before = _rows(jobs.report_ingest_run(spark, tables, f"{tmp_path}/kept"))
    assert _rows(jobs.report_ingest_run(spark, tables, f"{tmp_path}/kept")) == before


def test_daily_ingest_equals_one_load_and_resumes(spark, tmp_path):
    tables, start, end = tables_dir("sf0.001"), dt.date(2024, 9, 2), dt.date(2024, 9, 12)
    t, store = Tables(spark, tables), f"{tmp_path}/ingest"
    jobs.daily_fact_ingest(spark, tables, start, start + dt.timedelta(days=4), store)
    log = jobs.daily_fact_ingest(spark, tables, start, end, store)
    assert _rows(jobs.daily_fact_ingest(spark, tables, start, end, store)) == _rows(log)
    assert log.count() == 33
    loads = {"spend": lambda until: facts.load_adgroup_performance(t.perf_report.where(until), t.fx_rates),
             "slot": lambda until: facts.load_slot_performance(t.slot_report.where(until), t.fx_rates),
             "quality": lambda until: facts.load_quality(t.keyword_report.where(until))}
    for row in log.where(F.col("run_date").isin(start, start + dt.timedelta(days=6), end)).collect():
        until = F.col("pulled_at").cast("date") <= F.lit(row["run_date"])
        n, impressions = loads[row["fact"]](until).agg(F.count("*"), F.sum("impressions")).first()
        assert (row["fact_rows"], row["fact_impressions"]) == (n, impressions or 0), row
    stored = facts.read_spend_fact(spark, f"{store}/spend")
    assert _rows(stored) == _rows(loads["spend"](F.col("pulled_at").cast("date") <= F.lit(end))) != []
