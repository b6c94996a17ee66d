"""Temperature correlation between nearby stations, used to identify substitute stations.

Stations are grouped by spatial cell and year, and matrix products compute all pairwise sums at
once. This avoids a self-join on daily rows: the shuffles carry one input row per station-year and
one output row per pair and year. Dense cells are split into tiles to bound memory per task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import difference
from skyledger.operators import spatial
from skyledger.operators.spatial import POINTS_PER_TILE, POSITION_COLUMNS
from skyledger.plans import series
from skyledger.schemas import DOUBLE, STRING, record
from skyledger.scratch import materialize
from skyledger.sources.inputs import read_tables

NEIGHBOUR_RADIUS_M = 50_000
MIN_COMMON_DAYS = 30
DAYS_IN_LEAP_YEAR = 366
# A variance below this fraction of the mean square is floating-point error on a constant series.
ZERO_VARIANCE_TOLERANCE = 1e-13

SUM_COLUMNS = ["days", "sum_a", "sum_b", "squares_a", "squares_b", "products"]
PAIR_SUMS_SCHEMA = record(
    id_a=STRING, id_b=STRING, **dict.fromkeys(SUM_COLUMNS, DOUBLE)
)


def neighbour_correlation(
    spark: SparkSession,
    folder: str,
    radius_m: int = NEIGHBOUR_RADIUS_M,
    stations_per_tile: int = POINTS_PER_TILE,
) -> DataFrame:
    """Correlate day-over-day changes in mean temperature for each station pair within `radius_m`."""
    observations, stations = read_tables(spark, folder, "observations", "stations")
    positions = materialize(
        spatial.add_cartesian_coordinates(series.get_station_positions(stations))
    )
    diffs = materialize(
        _collect_daily_differences(observations).join(
            positions.drop(*POSITION_COLUMNS), "id"
        )
    )
    pair_sums = (
        spatial.compare_in_tiles(
            diffs,
            ["year"],
            radius_m,
            _compute_pair_sums,
            PAIR_SUMS_SCHEMA,
            stations_per_tile,
        )
        .groupBy("id_a", "id_b")
        .agg(*(F.sum(name).alias(name) for name in SUM_COLUMNS))
        .filter(F.col("days") >= MIN_COMMON_DAYS)
    )
    coordinates = positions.select("id", *POSITION_COLUMNS)
    return (
        pair_sums.join(coordinates.toDF("id_a", *POSITION_COLUMNS), "id_a")
        .join(coordinates.toDF("id_b", *spatial.OTHER_POSITION_COLUMNS), "id_b")
        .select(
            "id_a",
            "id_b",
            spatial.distance_to_other().alias("distance_m"),
            F.col("days").cast("int").alias("common_days"),
            _pearson_correlation().alias("correlation"),
        )
        .filter(F.col("distance_m") <= radius_m)
    )


def _collect_daily_differences(observations: DataFrame) -> DataFrame:
    """Collect day-over-day changes (`steps`) and zero-based days of year (`days`) per station-year."""
    date_window = Window.partitionBy("id").orderBy("date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_consecutive = F.datediff("date", F.lag("date").over(date_window)) == 1
    daily_diff = difference(F.col("tavg"), F.lag("tavg").over(date_window))
    entries = F.collect_list(F.struct((F.dayofyear("date") - 1).alias("day"), "step"))
    return (
        series.compute_daily_means(observations)
        .withColumn("step", F.when(is_consecutive, daily_diff))
        .withColumn("length", F.count("step").over(unbounded_window))
        .filter(F.isnotnull("step") & (F.col("length") >= MIN_COMMON_DAYS))
        .groupBy("id", F.year("date").alias("year"))
        .agg(entries["day"].alias("days"), entries["step"].alias("steps"))
    )


def _compute_pair_sums(members: pa.Table, due: np.ndarray) -> pa.Table:
    """Compute `SUM_COLUMNS` over the common days of each station pair selected by the `due` mask."""
    days, diffs = (members[name].combine_chunks() for name in ("days", "steps"))
    indices = days.value_parent_indices().to_numpy(), days.flatten().to_numpy()
    present, values = np.zeros((2, len(members), DAYS_IN_LEAP_YEAR))
    present[indices], values[indices] = 1, diffs.flatten().to_numpy()

    common_days = present @ present.T
    totals = values @ present.T
    squares = values**2 @ present.T
    a, b = np.nonzero(np.triu(due & (common_days > 0), 1))
    sums = (common_days, totals, totals.T, squares, squares.T, values @ values.T)
    ids = members["id"]
    return pa.table(
        [ids.take(a), ids.take(b), *(matrix[a, b] for matrix in sums)],
        PAIR_SUMS_SCHEMA.names,
    )


def _pearson_correlation() -> Column:
    days, sum_a, sum_b, squares_a, squares_b, products = map(F.col, SUM_COLUMNS)

    def scaled_variance(total: Column, sum_squares: Column) -> Column:
        scaled = days * sum_squares - total * total
        return F.when(scaled > ZERO_VARIANCE_TOLERANCE * days * sum_squares, scaled)

    denominator = F.sqrt(
        scaled_variance(sum_a, squares_a) * scaled_variance(sum_b, squares_b)
    )
    return (days * products - sum_a * sum_b) / denominator
