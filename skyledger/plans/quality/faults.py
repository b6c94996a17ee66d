"""Detect conflicting, implausible, stuck and duplicated readings that the load does not reject."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.logic import any_of
from skyledger.functions.numbers import difference, floor_to
from skyledger.operators.reshape import filter_quality, unpivot
from skyledger.operators.runs import find_consecutive_runs
from skyledger.plans import series
from skyledger.plans.series import (
    EXTREME_ELEMENTS,
    MEASURES,
    PLAUSIBLE_TEMPERATURE_RANGE,
    TEMPERATURE_ELEMENTS,
    read_observations,
)
from skyledger.scratch import materialize

SPIKE_THRESHOLD = 250
MIN_STUCK_DAYS = 7
# Minimum days and distinct values in a month for a duplicate to be more than coincidence.
COPY_DAYS, COPY_VALUES = 20, 3


def conflicting_readings(spark: SparkSession, folder: str) -> DataFrame:
    """List readings with conflicting source values, which the load resolves by taking the maximum.

    A cheap aggregate finds the few conflicting keys, so distinct counts run only on their rows.
    """
    keys = ["id", "date", "element"]
    observations = filter_quality(read_observations(spark, folder)).dropna(
        subset=[*keys, "value"]
    )
    conflict_flags = observations.groupBy(*keys).agg(
        (F.min("value") < F.max("value")).alias("contested")
    )
    conflicting_keys = materialize(conflict_flags.filter("contested").select(*keys))
    # Grouping sets aggregate each key by value and by source in a single pass.
    counts = (
        observations.join(conflicting_keys, keys, "left_semi")
        .withColumn("level", F.col("value"))
        .groupingSets([[*keys, "level"], [*keys, "s_flag"]], *keys, "level", "s_flag")
        .agg(F.count("*").alias("rows"), F.max("value").alias("top"))
    )
    source_sort_key = F.struct(-F.col("top").cast("long"), F.isnull("s_flag"), "s_flag")
    return counts.groupBy(*keys).agg(
        F.sum(F.when(F.isnotnull("level"), F.col("rows"))).alias("row_count"),
        F.count("level").alias("distinct_values"),
        F.min("level").alias("lowest"),
        F.max("level").alias("highest"),
        F.count("s_flag").alias("sources"),
        F.min(source_sort_key)["s_flag"].alias("highest_source"),
    )


def quality_flag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed quality checks by decade, element and source, with the most frequent flag."""
    group_keys = ["decade", "element", "s_flag"]
    flag_counts = (
        read_observations(spark, folder)
        .withColumn("decade", floor_to(F.col("file_year"), 10))
        .groupBy(*group_keys, "q_flag")
        .agg(F.count("*").alias("rows"), F.count_if(F.isnull("value")).alias("nulls"))
    )
    has_flag = F.isnotnull("q_flag")
    flagged_count = F.sum(F.when(has_flag, F.col("rows")).otherwise(0))
    return flag_counts.groupBy(*group_keys).agg(
        F.sum("rows").alias("row_count"),
        F.sum("nulls").alias("null_values"),
        flagged_count.alias("flagged"),
        (flagged_count / F.sum("rows")).alias("flagged_share"),
        F.min(F.when(has_flag, F.struct(-F.col("rows"), "q_flag")))["q_flag"].alias(
            "top_flag"
        ),
    )


def temperature_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """List unflagged station-days that violate a consistency rule, with one row per violation."""
    return broken_rules(series.pivot_daily_readings(read_observations(spark, folder)))


def broken_rules(daily: DataFrame) -> DataFrame:
    """Return one row per station-day and violated `rule`, given `pivot_daily_readings` output."""
    window = Window.partitionBy("id").orderBy("date")
    has_adjacent_days = (
        F.datediff(F.lead("date").over(window), F.lag("date").over(window)) == 2
    )

    def is_spike(name: str) -> Column:
        prev_diff = difference(F.col(name), F.lag(name).over(window))
        next_diff = difference(F.col(name), F.lead(name).over(window))
        return ((prev_diff > SPIKE_THRESHOLD) & (next_diff > SPIKE_THRESHOLD)) | (
            (prev_diff < -SPIKE_THRESHOLD) & (next_diff < -SPIKE_THRESHOLD)
        )

    tmin, tmax, tavg = (F.col(name) for name in MEASURES)
    rules = {
        "inverted": tmin > tmax,
        "mean_outside": (tavg < tmin) | (tavg > tmax),
        "out_of_range": any_of(
            ~value.between(*PLAUSIBLE_TEMPERATURE_RANGE) for value in (tmin, tmax, tavg)
        ),
        "spike": has_adjacent_days & any_of(is_spike(name) for name in MEASURES),
    }
    violations = F.array_compact(
        F.array(*(F.when(F.col(rule), rule) for rule in rules))
    )
    return (
        daily.withColumns(rules)
        .filter(any_of(F.col(rule) for rule in rules))
        .select("id", "date", F.explode(violations).alias("rule"), *MEASURES)
    )


def stuck_sensor_runs(
    spark: SparkSession, folder: str, days: int = MIN_STUCK_DAYS
) -> DataFrame:
    """Find sensors that reported the same temperature for at least `days` consecutive days."""
    return find_stuck_runs(
        series.pivot_daily_readings(read_observations(spark, folder)), days
    )


def find_stuck_runs(daily: DataFrame, days: int = MIN_STUCK_DAYS) -> DataFrame:
    """Return runs of at least `days` identical temperatures in `pivot_daily_readings` output.

    Run detection is limited to the few readings that equal the previous or next one.
    """
    if days < 2:
        raise ValueError("a run of equal values has at least two days")
    window = Window.partitionBy("id").orderBy("date")

    def keep_if_repeated(name: str) -> Column:
        adjacent = F.lag(name).over(window), F.lead(name).over(window)
        return F.when(F.col(name).isin(*adjacent), F.col(name))

    repeats = daily.withColumns({name: keep_if_repeated(name) for name in MEASURES})
    readings = unpivot(repeats, "element", "value", TEMPERATURE_ELEMENTS)
    runs = find_consecutive_runs(readings, ["value", "id", "element"], "date", days)
    return runs.select("id", "element", "start_date", "end_date", "days", "value")


def copied_months(spark: SparkSession, folder: str) -> DataFrame:
    """Find months whose daily minima or maxima are duplicated in another month or station."""
    return twin_months(
        series.pivot_daily_readings(read_observations(spark, folder), EXTREME_ELEMENTS)
    )


def twin_months(days: DataFrame) -> DataFrame:
    """Return the duplicated months of minima or maxima in `pivot_daily_readings` output.

    Grouping months by their full content finds exact duplicates without pairwise comparison.
    """
    # Pack each value and its day of the month into one long for fast sorting and comparison.
    packed_readings = (
        F.sort_array(
            F.collect_list(F.col(name).cast("long") * 32 + F.day("date"))
        ).alias(name)
        for name in ("tmin", "tmax")
    )
    months = days.groupBy("id", series.month_start()).agg(*packed_readings)
    distinct_values = F.array_distinct(
        F.transform("content", lambda x: F.shiftright(x, 5))
    )
    eligible = materialize(
        unpivot(months, "element", "content", EXTREME_ELEMENTS)
        .withColumn("days", F.size("content"))
        .filter((F.col("days") >= COPY_DAYS) & (F.size(distinct_values) >= COPY_VALUES))
    )
    first_occurrence = F.min(F.struct("month_start", "id"))
    groups = eligible.groupBy("element", "content").agg(
        F.count("*").alias("copies"),
        first_occurrence["id"].alias("first_id"),
        first_occurrence["month_start"].alias("first_month"),
    )
    duplicates = eligible.join(
        materialize(groups.filter(F.col("copies") > 1)), ["element", "content"]
    )
    return duplicates.select(
        "id", "element", "month_start", "days", "copies", "first_id", "first_month"
    )
