"""Monthly station temperatures on regular grids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import cell_centre, grid_cell
from skyledger.operators.spatial import POSITION_COLUMNS, grid_points_within
from skyledger.plans import series
from skyledger.plans.series import BASE_PERIOD
from skyledger.scratch import materialize
from skyledger.sources.inputs import read_tables

CELL_DEGREES = 5
INFLUENCE_RADIUS_M = 100_000
# Distances are clamped to this minimum to cap the weight of a station at or near a grid point.
MIN_DISTANCE_M = 1_000


def compute_cell_anomalies(anomalies: DataFrame, stations: DataFrame) -> DataFrame:
    """Average station anomalies per `month_start` and five-degree `cell`."""
    cells = series.get_station_positions(stations).withColumn(
        "cell", grid_cell(*POSITION_COLUMNS, CELL_DEGREES)
    )
    return (
        anomalies.filter(F.isnotnull("anomaly"))
        .join(cells, "id")
        .groupBy("month_start", "cell")
        .agg(F.count("*").alias("stations"), F.avg("anomaly").alias("anomaly"))
    )


def global_anomaly_series(
    spark: SparkSession, folder: str, base_period: tuple[int, int] = BASE_PERIOD
) -> DataFrame:
    """Compute the monthly area-weighted mean of cell anomalies, so dense networks do not dominate."""
    observations, stations = read_tables(spark, folder, "observations", "stations")
    anomalies = series.with_anomaly(
        series.compute_monthly_means(observations), base_period
    )
    latitude, _ = cell_centre("cell", CELL_DEGREES)
    area_weight = F.cos(F.radians(latitude))
    return (
        compute_cell_anomalies(anomalies, stations)
        .groupBy("month_start")
        .agg(
            F.sum("stations").alias("stations"),
            F.count("*").cast("int").alias("cells"),
            (F.sum(area_weight * F.col("anomaly")) / F.sum(area_weight)).alias(
                "anomaly"
            ),
        )
    )


def gridded_monthly_temperature(
    spark: SparkSession, folder: str, radius_m: int = INFLUENCE_RADIUS_M
) -> DataFrame:
    """Interpolate monthly means onto a one-degree grid using inverse distance weighting (power 2)."""
    observations, stations = read_tables(spark, folder, "observations", "stations")
    grid_columns = ["grid_latitude", "grid_longitude"]
    weight = F.pow(MIN_DISTANCE_M / F.greatest("distance_m", F.lit(MIN_DISTANCE_M)), 2)
    # Materialize because the optimizer cannot estimate the number of grid points per station.
    weights = materialize(
        grid_points_within(series.get_station_positions(stations), radius_m).select(
            "id", *grid_columns, weight.alias("weight")
        )
    )
    return (
        series.compute_monthly_means(observations)
        .join(weights, "id")
        .groupBy(*grid_columns, "month_start")
        .agg(
            F.count("*").alias("stations"),
            (F.sum(F.col("weight") * F.col("mean_tavg")) / F.sum("weight")).alias(
                "mean_tavg"
            ),
        )
    )
