"""Detect non-climatic biases caused by observation times, data sources and overlapping files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import quotient
from skyledger.operators.reshape import filter_elements
from skyledger.plans import series
from skyledger.plans.series import (
    EXTREME_ELEMENTS,
    read_observations,
    filter_valid_observations,
)

TIME_OF_DAY_PATTERN = r"\A(([01][0-9]|2[0-3])[0-5][0-9]|2400)\z"


def refiled_days(spark: SparkSession, folder: str) -> DataFrame:
    """List station-days that appear in multiple yearly files and so produce multiple fact rows."""
    daily = series.pivot_daily_readings(
        read_observations(spark, folder), keys=("file_year", "id")
    )
    return (
        series.fill_temperatures(daily)
        .groupBy("id", "date")
        .agg(
            F.count("*").cast("int").alias("files"),
            F.min("file_year").alias("first_file_year"),
            F.max("file_year").alias("last_file_year"),
            F.min("tavg").alias("lowest_tavg"),
            F.max("tavg").alias("highest_tavg"),
        )
        .filter(F.col("files") > 1)
    )


def source_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each source's bias relative to other sources that report the same reading.

    The load keeps the maximum value, so it disproportionately selects sources with a positive bias.
    Each source is compared with the mean of the others, using sums instead of a self-join. A
    month's distinct readings are packed into one row for the only large shuffle, then compared
    within their partition.
    """
    month_keys = ["id", "element", "month"]
    reading_cols = ["date", "s_flag", "value"]
    observations = filter_valid_observations(read_observations(spark, folder)).dropna(
        subset=["element", "s_flag"]
    )
    reading_window = Window.partitionBy(*month_keys, "date")
    agg_exprs = {
        "sources": F.count("*"),
        "total": F.sum("value"),
        "top": F.max("value"),
    }
    deviation = F.col("value") - (F.col("total") - F.col("value")) / (
        F.col("sources") - 1
    )
    return (
        observations.withColumn("month", quotient(F.col("date"), 100))
        .groupBy(*month_keys)
        .agg(F.collect_set(F.struct(*reading_cols)).alias("claims"))
        .filter(F.size(F.array_distinct("claims.date")) < F.size("claims"))
        .select(*month_keys, F.inline("claims"))
        .groupBy(*month_keys, "date", "s_flag")
        .agg(F.max("value").alias("value"))
        .withColumns(
            {name: expr.over(reading_window) for name, expr in agg_exprs.items()}
        )
        .filter(F.col("sources") > 1)
        .groupBy("s_flag", "element")
        .agg(
            F.count("*").alias("shared_readings"),
            F.avg(deviation).alias("mean_excess"),
            F.avg(F.abs(deviation)).alias("mean_distance"),
            F.count_if((F.col("value") == F.col("top")) & (deviation > 0)).alias(
                "conflicts_won"
            ),
        )
    )


def observation_times(spark: SparkSession, folder: str) -> DataFrame:
    """List each station's initial time of observation and every subsequent change.

    Afternoon readings double-count hot days and morning readings cold nights, so a change shifts a
    station's means. Each month uses the time reported on the most days, the earliest on a tie.
    """
    observations = filter_elements(
        filter_valid_observations(read_observations(spark, folder)), EXTREME_ELEMENTS
    )
    with_valid_time = observations.filter(F.col("obs_time").rlike(TIME_OF_DAY_PATTERN))
    most_common_time = F.min(F.struct(-F.bit_count("day_bits"), "obs_time"))["obs_time"]
    window = Window.partitionBy("id").orderBy("month_start")
    return (
        series.build_day_bitmasks(with_valid_time, ["id", "obs_time"])
        .groupBy("id", "month_start")
        .agg(most_common_time.alias("obs_time"))
        .withColumn("previous_time", F.lag("obs_time").over(window))
        .withColumn("previous_month", F.lag("month_start").over(window))
        .filter(~F.col("obs_time").eqNullSafe(F.col("previous_time")))
    )
