"""Impute a station's missing minimum and maximum temperatures from neighbouring stations.

A station is consistently warmer or colder than its peer median, mostly because of elevation. The
model learns that offset per station and element. It varies with the season and the available peers,
so a second offset per month and peer count refines it, weighted by the number of training days.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.peers import (
    SERIES_KEYS,
    compute_peer_medians,
    pack_station_years,
    fill_missing_years,
)
from skyledger.plans import series
from skyledger.plans.series import EXTREME_ELEMENTS
from skyledger.plans.spatial.outliers import PEER_RADIUS_M
from skyledger.scratch import materialize, materialized
from skyledger.sources.inputs import read_tables

logger = logging.getLogger(__name__)

FIRST_TEST_DAY = 25
# Number of training days at which the monthly offset gets a weight of 0.5.
HALF_WEIGHT_DAYS = 3


def infill(
    observations: DataFrame, stations: DataFrame, radius_m: int = PEER_RADIUS_M
) -> DataFrame:
    """Predict every day with peer data between a station's first and last reading of an element.

    `split` is `fill` on the days without a reading. Readings from the 25th of a month on are held
    out as `test`, and the model is fitted only on the `train` rows.
    """
    readings = series.pivot_plausible_readings(observations)
    station_years = pack_station_years(
        readings, series.get_station_positions(stations), EXTREME_ELEMENTS
    )
    with materialized(fill_missing_years(station_years)) as filled_years:
        return materialize(
            _add_predictions(compute_peer_medians(filled_years, radius_m))
        )


def neighbour_infill(
    spark: SparkSession, folder: str, radius_m: int = PEER_RADIUS_M
) -> DataFrame:
    """Impute each station's missing minima and maxima from its neighbours' readings."""
    predictions = infill(
        *read_tables(spark, folder, "observations", "stations"), radius_m
    )
    mae_exprs = (
        F.avg(F.abs(F.col(name) - F.col("value")))
        for name in ("predicted", "peer_median")
    )
    test_mae = predictions.filter(F.col("split") == "test").select(*mae_exprs).first()
    logger.info(
        "neighbour infill: test error %s, against %s for the peers' median", *test_mae
    )
    return predictions


def _add_predictions(df: DataFrame) -> DataFrame:
    held_out = F.day("date") >= FIRST_TEST_DAY
    split = F.when(F.isnull("value"), "fill").when(held_out, "test").otherwise("train")
    residual = F.when(F.col("split") == "train", F.col("value") - F.col("peer_median"))
    series_window = Window.partitionBy(*SERIES_KEYS)
    month_window = Window.partitionBy(*SERIES_KEYS, F.trunc("date", "month"), "peers")
    base_offset = F.coalesce(F.median(residual).over(series_window), F.lit(0.0))
    n_train = F.count(residual).over(month_window)
    month_offset = (
        (F.median(residual).over(month_window) - base_offset)
        * n_train
        / (n_train + HALF_WEIGHT_DAYS)
    )
    predicted = (
        F.col("peer_median") + base_offset + F.coalesce(month_offset, F.lit(0.0))
    )
    return df.withColumn("split", split).withColumn("predicted", predicted)
