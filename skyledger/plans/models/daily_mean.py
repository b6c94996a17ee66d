"""Impute missing daily means more accurately than the midpoint of `tmin` and `tmax`.

Temperatures stay near the overnight low for longer than near the afternoon peak, so the true mean
tends to lie below the midpoint, and the gap grows with the diurnal range. The model learns this
offset from days that report all three temperatures.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import midpoint
from skyledger.operators.regression import fit_linear
from skyledger.plans.models.evaluation import TrainingResult, split_by_day
from skyledger.plans.series import MEASURES, pivot_plausible_readings, read_observations
from skyledger.scratch import materialize

TRIM_SIGMAS = 3


def train_daily_mean(observations_df: DataFrame) -> TrainingResult:
    """Fit a linear model of the offset from the midpoint, then refit it without outliers."""
    tmin, tmax, tavg = (F.col(name) for name in MEASURES)
    midrange = (tmin + tmax) / 2
    angle = 2 * math.pi * F.dayofyear("date") / 365.25
    features = {
        "range": tmax - tmin,
        "season_cos": F.cos(angle),
        "season_sin": F.sin(angle),
    }
    daily_df = materialize(
        pivot_plausible_readings(observations_df).dropna(subset=["tmin", "tmax"])
    )
    daily_df = daily_df.withColumn(
        "split", F.when(tavg.isNull(), "fill").otherwise(split_by_day())
    )
    features_df = daily_df.withColumns({**features, "offset": tavg - midrange})

    train_df = features_df.filter(F.col("split") == "train")
    model = fit_linear(train_df, list(features), "offset")
    if model.rmse:
        is_inlier = (
            F.abs(F.col("offset") - model.predict()) <= TRIM_SIGMAS * model.rmse + 1
        )
        model = fit_linear(train_df.filter(is_inlier), list(features), "offset")

    predictions_df = features_df.select(
        *daily_df.columns, (midrange + model.predict()).alias("predicted")
    )
    metrics_df = predictions_df.filter(F.col("split") == "test").select(
        F.count("*").alias("test_days"),
        F.avg(F.abs(tavg - F.col("predicted"))).alias("model_mae"),
        F.avg(F.abs(tavg - midpoint(tmin, tmax))).alias("midpoint_mae"),
    )
    return TrainingResult(
        "daily mean", model, predictions_df, metrics_df.first().asDict()
    )


def learned_daily_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the mean for every day with both `tmin` and `tmax`, and log the test metrics."""
    return train_daily_mean(read_observations(spark, folder)).reported()
