"""Spatial outlier detection: compare readings with the same-day median of nearby stations (peers)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.peers import (
    DENSITY_THRESHOLD,
    compute_peer_medians,
    pack_station_years,
    fill_missing_years,
)
from skyledger.plans import series
from skyledger.plans.series import EXTREME_ELEMENTS
from skyledger.scratch import materialize, materialized
from skyledger.sources.inputs import read_tables

PEER_RADIUS_M = 50_000
MAX_DEVIATION = 100
MIN_PEERS = 2


def neighbour_outliers(
    spark: SparkSession,
    folder: str,
    radius_m: int = PEER_RADIUS_M,
    limit: int = MAX_DEVIATION,
    crowd: int = DENSITY_THRESHOLD,
) -> DataFrame:
    """Return TMIN and TMAX readings that deviate from the peer median by more than `limit`."""
    observations, stations = read_tables(spark, folder, "observations", "stations")
    daily_readings = series.pivot_daily_readings(observations, EXTREME_ELEMENTS)
    return outlying_readings(
        daily_readings, series.get_station_positions(stations), radius_m, limit, crowd
    )


def outlying_readings(
    reported: DataFrame,
    places: DataFrame,
    radius_m: int = PEER_RADIUS_M,
    limit: int = MAX_DEVIATION,
    crowd: int = DENSITY_THRESHOLD,
) -> DataFrame:
    """Find TMIN and TMAX outliers from the outputs of `pivot_daily_readings` and `get_station_positions`."""
    with materialized(
        fill_missing_years(pack_station_years(reported, places, EXTREME_ELEMENTS))
    ) as station_years:
        return materialize(
            compute_peer_medians(station_years, radius_m, limit, crowd)
            .filter(F.col("peers") >= MIN_PEERS)
            .select("id", "date", "element", "value", "peers", "peer_median")
            .withColumn("deviation", F.col("value") - F.col("peer_median"))
        )
