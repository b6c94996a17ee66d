"""Forecast the next day's mean temperature from a station's recent history.

Temperatures tend to revert to the seasonal mean. The model learns what fraction of the gap between
the previous day and each of several trailing averages closes in one day. It uses only differences,
so it generalizes to unseen stations.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.regression import fit_linear
from skyledger.plans.models.evaluation import TrainingResult
from skyledger.plans.series import compute_daily_means, read_observations
from skyledger.scratch import materialize

FIRST_TEST_DAY = date(2021, 1, 1)
TRAILING_DAYS = (2, 7, 21)
# A value this far from its 7-day mean is more likely a data error than weather, and won't persist.
WEATHER_RANGE = 60


def train_forecast(
    observations_df: DataFrame, first_test_day: date = FIRST_TEST_DAY
) -> TrainingResult:
    """Train on the days before `first_test_day` and make one-step-ahead forecasts for the rest."""
    station_window = Window.partitionBy("id").orderBy("day")
    previous_tavg = F.lag("tavg").over(station_window)
    reversion_features = {
        f"pull_{days}": F.avg("tavg").over(station_window.rangeBetween(-days, -1))
        - previous_tavg
        for days in TRAILING_DAYS
    }
    daily_df = (
        compute_daily_means(observations_df, plausible_only=True)
        .withColumn("day", F.unix_date("date"))
        .withColumns(
            {
                **reversion_features,
                "previous": previous_tavg,
                "previous_day": F.lag("day").over(station_window),
            }
        )
        .filter(F.col("previous_day") == F.col("day") - 1)
        .select(
            "id", "date", F.col("tavg").alias("actual"), "previous", *reversion_features
        )
    )
    weekly_delta = F.col("pull_7")
    features_df = materialize(daily_df).withColumns(
        {
            "excess": F.signum(weekly_delta)
            * F.greatest(F.abs(weekly_delta) - WEATHER_RANGE, F.lit(0)),
            "change": F.col("actual") - F.col("previous"),
        }
    )
    model = fit_linear(
        features_df.filter(F.col("date") < first_test_day),
        [*reversion_features, "excess"],
        "change",
    )
    predictions_df = features_df.filter(F.col("date") >= first_test_day).select(
        "id",
        "date",
        "actual",
        "previous",
        (F.col("previous") + model.predict()).alias("predicted"),
    )

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("actual") - F.col(prediction_col), 2)))

    metrics_df = predictions_df.select(
        F.count("*").alias("test_days"),
        rmse("predicted").alias("model_rmse"),
        rmse("previous").alias("persistence_rmse"),
    )
    return TrainingResult(
        "next-day forecast", model, predictions_df, metrics_df.first().asDict()
    )


def next_day_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each daily mean from 2021 on, and log the model and persistence baseline RMSE."""
    return train_forecast(read_observations(spark, folder)).reported()
