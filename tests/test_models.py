"""Held-out checks of the prediction jobs and the forecast's shape."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paidlens.plans import facts, models
from paidlens.sources.tables import Tables

from .conftest import tables_dir


def test_ltv_model_beats_the_mean_on_held_out_users(spark):
    t = Tables(spark, tables_dir("sf0.1"))
    feats = models.signup_features(t.first_visits, t.user_profiles)
    rows = models.ltv_training_rows(feats, t.user_ltv)
    train, test = rows.randomSplit([0.8, 0.2], seed=7)
    model = models.fit_ltv_model(train)
    mean = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test)
    err = scored.agg(F.avg((F.col("prediction") - F.col("label")) ** 2),
                     F.avg((F.lit(mean) - F.col("label")) ** 2)).first()
    assert err[0] <= err[1]


def test_propensity_model_is_calibrated_on_held_out_users(spark):
    """Held-out log loss is no worse than always predicting the training pay rate."""
    from pyspark.ml.functions import vector_to_array

    t = Tables(spark, tables_dir("sf0.1"))
    rows = models.propensity_rows(t.first_visits, t.user_profiles)
    train, test = rows.randomSplit([0.8, 0.2], seed=7)
    model = models.fit_propensity_model(train)
    rate = train.agg(F.avg("label")).first()[0]
    p = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-9)), F.lit(1 - 1e-9))
    y = F.col("label")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    base = -(y * F.log(F.lit(rate)) + (1 - y) * F.log(F.lit(1 - rate)))
    got = model.transform(test).agg(F.avg(loss), F.avg(base), F.avg(p), F.avg(y)).first()
    assert got[0] <= got[1] * 1.01
    assert abs(got[2] - got[3]) < 0.05


def test_forecast_covers_next_week_for_every_recent_campaign(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    fact = facts.load_adgroup_performance(t.perf_report, t.fx_rates)
    as_of = dt.date(2025, 1, 1)
    out = models.spend_forecast(fact, as_of)
    recent = fact.where(F.col("day") >= F.lit(as_of - dt.timedelta(days=28))).select(
        "engine", "campaign_id").distinct().count()
    assert out.count() == 7 * recent
    assert out.where(F.col("forecast_cost") < 0).count() == 0
