"""Predictive jobs: user value, payment propensity and a spend forecast.

The models are Spark ML pipelines, so feature encoding, training and
scoring run distributed over the same partitions as the inputs. Features are
what is known at sign-up: platform, country, profile type and the search
engine of the first visit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidlens.functions.classify import business_flag, platform_bucket
from paidlens.operators.restatement import ltv_model_rows
from paidlens.plans.attribution import visit_ids

CATEGORICAL = ["creation_platform", "country", "engine", "channel"]


def signup_features(visits: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per user with sign-up attributes and first-visit engine and channel.

    A user listed twice among first visits keeps the earliest sign-up row.
    Missing values become the category ``unknown``.
    """
    ids = visit_ids("attr_category_level_3", "url_first_visit")
    rows = visits.select(
        "id_user", "date_user_created", "first_successful_payment_transferred",
        F.col("creation_platform").alias("visit_platform"),
        F.col("cntry_first_address").alias("visit_country"),
        F.trim(F.lower("attr_category_level_2")).alias("channel"), ids["engine"].alias("engine"))
    first = rows.groupBy("id_user").agg(F.min(F.struct(
        "date_user_created", "first_successful_payment_transferred", "visit_platform",
        "visit_country", "channel", "engine")).alias("v"))
    users = first.select("id_user", "v.*")
    prof = profiles.select(F.col("user_id").alias("id_user"), "profile_country", "profile_type",
                           F.col("creation_platform").alias("profile_platform"))
    joined = users.join(prof, "id_user", "left")
    unknown = F.lit("unknown")
    return joined.select(
        "id_user", "first_successful_payment_transferred",
        F.coalesce("profile_platform", "visit_platform", unknown).alias("creation_platform"),
        F.coalesce("visit_country", "profile_country", unknown).alias("country"),
        F.coalesce("engine", unknown).alias("engine"),
        F.coalesce("channel", unknown).alias("channel"),
        business_flag("profile_type").cast("double").alias("business"),
        (platform_bucket(F.coalesce("profile_platform", "visit_platform")) == "Mobile")
        .cast("double").alias("mobile"))


def _encoder() -> list:
    indexers = [StringIndexer(inputCol=c, outputCol=c + "_ix", handleInvalid="keep")
                for c in CATEGORICAL]
    onehot = OneHotEncoder(inputCols=[c + "_ix" for c in CATEGORICAL],
                           outputCols=[c + "_oh" for c in CATEGORICAL], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[c + "_oh" for c in CATEGORICAL] + ["business",
                                                                             "mobile"],
                               outputCol="features")
    return [*indexers, onehot, assemble]


def ltv_training_rows(features: DataFrame, user_ltv: DataFrame) -> DataFrame:
    """Paying users with a 12-month LTV model row, labelled with that value."""
    labels = ltv_model_rows(user_ltv, "ltv_12m").select(
        "id_user", F.col("ltv_12m").cast("double").alias("label")).where(
        F.col("label").isNotNull())
    return features.join(labels, "id_user")


def fit_ltv_model(training: DataFrame):
    """A ridge regression of 12-month LTV on sign-up features."""
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1,
                             elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[*_encoder(), model]).fit(training)


def ltv_prediction(visits: DataFrame, profiles: DataFrame, user_ltv: DataFrame) -> DataFrame:
    """Predicted 12-month LTV for every paying user, next to the model value if any.

    Users without a model row are the ones the prediction is for; the others
    are scored too, so the error can be watched.
    """
    features = signup_features(visits, profiles).where(
        F.col("first_successful_payment_transferred").isNotNull())
    model = fit_ltv_model(ltv_training_rows(features, user_ltv))
    actual = ltv_model_rows(user_ltv, "ltv_12m").select("id_user", "ltv_12m")
    scored = model.transform(features).join(actual, "id_user", "left")
    return scored.select("id_user", "creation_platform", "country", "engine",
                         F.col("ltv_12m"), F.round("prediction", 2).cast("decimal(20,2)")
                         .alias("predicted_ltv_12m"),
                         F.col("ltv_12m").isNull().alias("needs_prediction"))


def propensity_rows(visits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every signed-up user labelled 1 if they have paid, else 0."""
    features = signup_features(visits, profiles)
    return features.withColumn(
        "label", F.col("first_successful_payment_transferred").isNotNull().cast("double"))


def fit_propensity_model(training: DataFrame):
    """A regularised logistic regression of paying on sign-up features."""
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                               maxIter=50)
    return Pipeline(stages=[*_encoder(), model]).fit(training)


def payment_propensity(visits: DataFrame, profiles: DataFrame) -> DataFrame:
    """The probability that each signed-up user pays, from sign-up attributes."""
    rows = propensity_rows(visits, profiles)
    model = fit_propensity_model(rows)
    scored = model.transform(rows)
    from pyspark.ml.functions import vector_to_array

    return scored.select("id_user", "creation_platform", "country", "engine", "channel",
                         F.col("label").cast("int").alias("paid"),
                         vector_to_array("probability")[1].alias("pay_probability"))


def spend_forecast(fact: DataFrame, as_of: dt.date, horizon: int = 7,
                   weeks: int = 4) -> DataFrame:
    """Daily cost per campaign for the ``horizon`` days from ``as_of``.

    A seasonal average: each forecast day takes the mean cost of the same
    weekday over the last ``weeks`` weeks (a day without spend counts as 0).
    """
    first = as_of - dt.timedelta(days=7 * weeks)
    recent = fact.where(F.col("day").between(F.lit(first), F.lit(as_of - dt.timedelta(days=1))))
    daily = recent.groupBy("engine", "campaign_id", "day").agg(
        F.sum("cost_gbp").cast("double").alias("cost"))
    by_weekday = daily.groupBy("engine", "campaign_id", F.dayofweek("day").alias("weekday")).agg(
        (F.sum("cost") / weeks).alias("forecast_cost"))
    horizon_days = F.sequence(F.lit(as_of), F.lit(as_of + dt.timedelta(days=horizon - 1)))
    campaigns = daily.select("engine", "campaign_id").distinct()
    days = campaigns.select("engine", "campaign_id", F.explode(horizon_days).alias("day"))
    days = days.withColumn("weekday", F.dayofweek("day"))
    by_weekday = by_weekday.withColumnsRenamed({"engine": "_engine", "campaign_id": "_campaign", "weekday": "_weekday"})
    # some spend has no campaign ID, and is forecast together
    out = days.join(by_weekday, F.col("campaign_id").eqNullSafe(F.col("_campaign"))
                    & F.col("engine").eqNullSafe(F.col("_engine")) & (F.col("weekday") == F.col("_weekday")), "left")
    return out.select("engine", "campaign_id", "day",
                      F.round(F.coalesce("forecast_cost", F.lit(0.0)), 6)
                      .alias("forecast_cost"))
