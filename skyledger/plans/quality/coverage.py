"""Data completeness: reporting gaps, short-gap interpolation and network coverage over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.text import country_code
from skyledger.operators.reshape import filter_elements
from skyledger.operators.runs import find_gaps, interpolate_gaps
from skyledger.plans import series
from skyledger.plans.series import (
    EXTREME_ELEMENTS,
    TEMPERATURE_ELEMENTS,
    read_observations,
)
from skyledger.schemas import ARCHIVE_YEARS
from skyledger.sources.inputs import read_table

MAX_FILLED_GAP_DAYS = 3


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List every gap in each station's temperature series."""
    observations = filter_elements(
        series.filter_valid_observations(read_observations(spark, folder)),
        TEMPERATURE_ELEMENTS,
    )
    reported_dates = (
        series.build_day_bitmasks(observations, ["id"])
        .repartition("id")
        .withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(31))))
        .filter(F.getbit("day_bits", "day") == 1)
        .select("id", _date_in_month(F.col("day")).alias("date"))
    )
    return find_gaps(reported_dates, ["id"], "date")


def fill_short_gaps(
    spark: SparkSession, folder: str, max_gap_days: int = MAX_FILLED_GAP_DAYS
) -> DataFrame:
    """Return the daily minima and maxima with gaps of up to `max_gap_days` interpolated."""
    readings = series.build_element_series(
        read_observations(spark, folder), EXTREME_ELEMENTS
    )
    return interpolate_gaps(readings, ["id", "element"], "date", "value", max_gap_days)


def station_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute completeness metrics per station, element and calendar year."""
    observations = series.filter_valid_observations(
        read_observations(spark, folder)
    ).filter(F.isnotnull("element"))
    bits = F.col("day_bits")
    day_count = F.bit_count(bits)
    lowest_bit = F.bit_count(bits.bitwiseAND(-bits) - 1)
    highest_bit = F.length(F.bin(bits)) - 1
    days_in_year = F.dayofyear(F.make_date("year_actual", F.lit(12), F.lit(31)))
    return (
        series.build_day_bitmasks(observations, ["id", "element"])
        .withColumn("year_actual", F.year("month_start"))
        .groupBy("id", "element", "year_actual")
        .agg(
            F.sum(day_count).cast("int").alias("days"),
            (F.sum(day_count) / days_in_year).alias("completeness"),
            series.count_days(day_count == F.day(F.last_day("month_start"))).alias(
                "complete_months"
            ),
            F.min(_date_in_month(lowest_bit)).alias("first_date"),
            F.max(_date_in_month(highest_bit)).alias("last_date"),
        )
    )


def network_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count active, opened and closed stations per country, element and year.

    Each station's inventory ranges are merged into contiguous intervals, and identical intervals
    are pre-aggregated so that only distinct ones are exploded into years.
    """
    series_keys = ["id", "element"]
    first_year = F.col("first")
    last_year = F.col("last")
    year_ranges = (
        read_table(spark, folder, "inventory")
        .dropna(subset=[*series_keys, "firstyear", "lastyear"])
        .groupBy(
            *series_keys,
            F.greatest("firstyear", F.lit(min(ARCHIVE_YEARS))).alias("first")
        )
        .agg(F.least(F.max("lastyear"), F.lit(max(ARCHIVE_YEARS))).alias("last"))
        .filter(first_year <= last_year)
    )
    window = Window.partitionBy(*series_keys).orderBy(first_year)
    covered_until = F.max(last_year).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    interval_counts = (
        year_ranges.withColumn("after_pause", first_year > covered_until + 1)
        .withColumn("spell", F.count_if("after_pause").over(window))
        .groupBy(*series_keys, "spell")
        .agg(F.min(first_year).alias("first"), F.max(last_year).alias("last"))
        .groupBy(
            country_code("id").alias("country_code"), "element", first_year, last_year
        )
        .count()
    )

    def count_stations_at(boundary_year: Column) -> Column:
        return F.sum(
            F.when(boundary_year == F.col("year"), F.col("count")).otherwise(0)
        )

    return (
        interval_counts.withColumn("year", F.explode(F.sequence(first_year, last_year)))
        .groupBy("country_code", "element", "year")
        .agg(
            F.sum("count").alias("active"),
            count_stations_at(first_year).alias("opened"),
            count_stations_at(last_year).alias("closed"),
        )
    )


def _date_in_month(day_of_month: Column) -> Column:
    return F.date_add("month_start", day_of_month - 1)
