"""Rerun safety of the spend load, and daily replays of journey attribution."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from paidlens import jobs
from paidlens.plans import facts, feeds
from paidlens.plans.runs import replay_journey_runs
from paidlens.sources.tables import Tables

from .compare import canonical
from .conftest import tables_dir


def _rows(df):
    return canonical([tuple(r) for r in df.collect()])


def _fresh(spark, name):
    return os.path.join(spark.conf.get("spark.paidlens.warehouse"), f"{name}-{uuid.uuid4().hex}")


def test_spend_load_is_rerun_safe_and_order_free(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    staged = feeds.spend_rows(t.perf_report)
    expected = _rows(facts.load_adgroup_performance(t.perf_report, t.fx_rates))
    once = _fresh(spark, "fact")
    facts.merge_spend_batch(spark, once, staged, t.fx_rates)
    facts.merge_spend_batch(spark, once, staged, t.fx_rates)
    assert _rows(facts.read_spend_fact(spark, once)) == expected
    # Two batches split by pull time, loaded newest first.
    cut = dt.datetime(2024, 11, 1)
    split = _fresh(spark, "fact")
    facts.merge_spend_batch(spark, split, staged.where(staged.pulled_at >= cut), t.fx_rates)
    facts.merge_spend_batch(spark, split, staged.where(staged.pulled_at < cut), t.fx_rates)
    assert _rows(facts.read_spend_fact(spark, split)) == expected


def test_replay_matches_single_window_and_resumes(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    start, end = dt.date(2024, 12, 20), dt.date(2024, 12, 26)
    candidates = jobs.backfill_journey(t, start, end)
    expected = _rows(candidates)
    store = _fresh(spark, "replay")
    # A stopped replay: the first three runs, then a restart over the full range.
    replay_journey_runs(spark, store, candidates, start, start + dt.timedelta(days=2))
    resumed = replay_journey_runs(spark, store, candidates, start, end)
    assert _rows(resumed) == expected
    # Running the whole replay again changes nothing.
    again = replay_journey_runs(spark, _fresh(spark, "replay"), candidates, start, end)
    assert _rows(again) == expected
