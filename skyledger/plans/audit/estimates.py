"""Approximate profiling of a large archive using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import floor_to
from skyledger.functions.text import country_code
from skyledger.operators.reshape import unpivot
from skyledger.plans.series import (
    TEMPERATURE_ELEMENTS,
    pivot_daily_readings,
    read_observations,
)
from skyledger.plans.warehouse.model import TableSpec, Warehouse
from skyledger.schemas import BINARY, INT, STRING, record
from skyledger.scratch import materialize

# 2**14 registers give a standard error of 0.8 percent in at most 16 KB.
HLL_LG_CONFIG_K = 14
QUANTILES = {"p01": 0.01, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
HEAVY_HITTER_SHARE = 0.005

DISTINCT_COUNT_KEYS = {"stations": ["id"], "station_days": ["id", "date"]}
YEARLY_SKETCHES = TableSpec(
    "mart",
    "yearly_station_sketches",
    record(element=STRING, file_year=INT, **dict.fromkeys(DISTINCT_COUNT_KEYS, BINARY)),
)


def write_yearly_sketches(
    warehouse: Warehouse, observations: DataFrame, years: Sequence[int] | None = None
) -> None:
    """Write HyperLogLog sketches of stations and station-days per element, for all or some years.

    Keys are hashed first because the sketch would otherwise ignore an empty id.
    """
    valid_observations = observations.dropna(subset=["id", "date", "element"])
    sketches = valid_observations.groupBy("element", "file_year").agg(
        *(
            F.hll_sketch_agg(F.xxhash64(*keys), HLL_LG_CONFIG_K).alias(name)
            for name, keys in DISTINCT_COUNT_KEYS.items()
        )
    )
    table = warehouse.table(YEARLY_SKETCHES)
    if years is None:
        table.replace(sketches)
    else:
        is_target_year = F.col("file_year").isin(*years)
        table.rewrite(
            table.read()
            .filter(~is_target_year)
            .unionByName(sketches.filter(is_target_year))
        )


def estimate_counts_from_sketches(warehouse: Warehouse) -> DataFrame:
    """Merge stored sketches into estimates per element and decade; a null decade means all years."""
    decades = F.explode(F.array(floor_to(F.col("file_year"), 10), F.lit(None)))
    return (
        warehouse.read(YEARLY_SKETCHES)
        .withColumn("decade", decades)
        .groupBy("element", "decade")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in DISTINCT_COUNT_KEYS
            )
        )
    )


def approx_station_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct stations and station-days of each element, by decade and overall."""
    warehouse = Warehouse.temporary(spark)
    write_yearly_sketches(warehouse, read_observations(spark, input_dir))
    return estimate_counts_from_sketches(warehouse)


def approx_temperature_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate five quantiles of each temperature element per country and calendar month."""
    station_days = pivot_daily_readings(read_observations(spark, input_dir))
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        unpivot(station_days, "element", "value", TEMPERATURE_ELEMENTS)
        .groupBy(
            country_code("id").alias("country_code"),
            "element",
            F.month("date").alias("month_actual"),
        )
        .agg(
            F.count("*").alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_heavy_stations(
    spark: SparkSession, input_dir: str, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """List the stations that account for at least `min_share` of the raw rows.

    The counts are exact: map-side aggregation shuffles only one row per station and input task,
    which costs no more than a frequent-items sketch plus a second scan to verify it.
    """
    observations = read_observations(spark, input_dir).dropna(subset=["id"])
    counts = materialize(
        observations.groupBy("id").agg(F.count("*").alias("estimated_rows"))
    )
    counts_with_total = counts.withColumn(
        "total_rows", counts.select(F.sum("estimated_rows")).scalar()
    )
    return counts_with_total.filter(
        F.col("estimated_rows") / F.col("total_rows") >= min_share
    )
