"""Daily and monthly station time series used by the warehouse loads and analyses.

A *reading* is the maximum unflagged value of an element that a station reported for a calendar
day. Raw rows are first reduced to readings, with partial aggregation before the shuffle.
After that, each station has at most one row per calendar day regardless of input skew, so
per-station windows and arrays are bounded in size.

All temperatures are in tenths of a degree Celsius.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import Calendar, key_to_date
from skyledger.functions.numbers import quotient
from skyledger.operators.reshape import (
    fill_bounds,
    fill_mean,
    filter_elements,
    filter_quality,
    pivot_max,
    unpivot,
)
from skyledger.sources.inputs import read_table

TEMPERATURE_ELEMENTS = ("TMIN", "TMAX", "TAVG")
EXTREME_ELEMENTS = ("TMIN", "TMAX")
MEASURES = ("tmin", "tmax", "tavg")

# Just beyond the coldest and hottest air temperatures ever measured.
PLAUSIBLE_TEMPERATURE_RANGE = (-900, 600)
VALID_ELEVATION_RANGE = (-500, 9000)
BASE_PERIOD = (1991, 2020)
MIN_DAYS_PER_MONTHLY_MEAN = 20


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw observations table from the input folder."""
    return read_table(spark, folder, "observations")


def filter_valid_dates(observations: DataFrame) -> DataFrame:
    """Keep rows whose `date` is a valid date key within the calendar range."""
    return observations.filter(Calendar.of(observations.sparkSession).holds("date"))


def filter_valid_observations(observations: DataFrame) -> DataFrame:
    """Keep unflagged rows with a non-null station id, a non-null value and a valid date."""
    return filter_valid_dates(
        filter_quality(observations).filter(F.isnotnull("id") & F.isnotnull("value"))
    )


def filter_year_range(
    observations: DataFrame, year_range: tuple[int, int]
) -> DataFrame:
    """Keep rows in an inclusive year range, using a filter that supports predicate pushdown."""
    first_year, last_year = year_range
    return observations.filter(
        F.col("date").between(first_year * 10_000, last_year * 10_000 + 9_999)
    )


def pivot_daily_readings(
    observations: DataFrame,
    elements: Sequence[str] = TEMPERATURE_ELEMENTS,
    keys: Sequence[str] = ("id",),
) -> DataFrame:
    """Pivot to one row per key and `date` and one column per element. Missing readings are null."""
    valid_rows = filter_elements(filter_valid_observations(observations), elements)
    daily_readings = pivot_max(
        valid_rows, [*keys, "date"], "element", "value", elements
    )
    return daily_readings.withColumn("date", key_to_date("date"))


def pivot_plausible_readings(observations: DataFrame) -> DataFrame:
    """Like `pivot_daily_readings`, but treat temperatures outside the plausible range as missing."""
    plausible = {
        name: F.when(F.col(name).between(*PLAUSIBLE_TEMPERATURE_RANGE), F.col(name))
        for name in MEASURES
    }
    return (
        pivot_daily_readings(observations)
        .withColumns(plausible)
        .dropna("all", subset=list(MEASURES))
    )


def build_element_series(observations: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Return `id`, `date`, `element` and `value`, partitioned by station to avoid later shuffles.

    Rows are shuffled in wide format, which is much smaller than long format.
    """
    daily_readings = pivot_daily_readings(observations, elements).repartition("id")
    return unpivot(daily_readings, "element", "value", elements)


def fill_temperatures(daily_readings: DataFrame) -> DataFrame:
    """Impute missing `tmin`, `tmax` and `tavg` values from those that were reported."""
    return fill_mean(
        fill_bounds(daily_readings, "tmin", "tavg", "tmax"), "tmin", "tavg", "tmax"
    )


def compute_daily_means(
    observations: DataFrame, plausible_only: bool = False
) -> DataFrame:
    """Return `id`, `date` and `tavg`, falling back to the min/max midpoint, then to either extreme."""
    daily_readings = (
        pivot_plausible_readings(observations)
        if plausible_only
        else pivot_daily_readings(observations)
    )
    return fill_temperatures(daily_readings).select("id", "date", "tavg")


def month_start(date_col: str = "date") -> Column:
    """Return the first day of the month, aliased as `month_start`."""
    return F.trunc(date_col, "month").alias("month_start")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since January of year 0."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def count_days(condition: Column | None = None) -> Column:
    """Count days, optionally filtered by a condition. The calendar range keeps this within 32 bits."""
    return (F.count("*") if condition is None else F.count_if(condition)).cast("int")


def compute_monthly_means(
    observations: DataFrame, plausible_only: bool = False
) -> DataFrame:
    """Return `id`, `month_start` and `mean_tavg` for months with enough daily means."""
    monthly_means = (
        compute_daily_means(observations, plausible_only)
        .groupBy("id", month_start())
        .agg(F.avg("tavg").alias("mean_tavg"), F.count("*").alias("days"))
    )
    return monthly_means.filter(F.col("days") >= MIN_DAYS_PER_MONTHLY_MEAN).drop("days")


def with_anomaly(
    monthly_means: DataFrame,
    base_period: tuple[int, int] | None = BASE_PERIOD,
    min_years: int = 1,
) -> DataFrame:
    """Add `anomaly`: the monthly mean minus the station's baseline for that calendar month.

    The baseline is the average over `base_period`, or over the full history if that is None. The
    anomaly is null if the baseline has fewer than `min_years` years of data.
    """
    base_value = F.col("mean_tavg")
    if base_period:
        base_value = F.when(F.year("month_start").between(*base_period), base_value)
    month_window = Window.partitionBy("id", "_month")
    baseline = F.when(
        F.count(base_value).over(month_window) >= min_years,
        F.avg(base_value).over(month_window),
    )
    by_station = monthly_means.repartition("id").withColumn(
        "_month", F.month("month_start")
    )
    return by_station.withColumn("anomaly", F.col("mean_tavg") - baseline).drop(
        "_month"
    )


def build_day_bitmasks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a `day_bits` bitmask per key and `month_start`, with bit n set if day n has a row.

    When only presence matters, this shuffles one row per month instead of one per day. The input
    must contain only valid date keys.
    """
    date_key = F.col("date")
    day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), date_key % 100)
    by_month = df.groupBy(
        *keys, (quotient(date_key, 100) * 100 + 1).alias("month_start")
    )
    masks = by_month.agg(F.bit_or(day_bit).alias("day_bits"))
    return masks.withColumn("month_start", key_to_date("month_start"))


def has_valid_coordinates() -> Column:
    """Return a predicate that checks that `latitude` and `longitude` are in range."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def get_station_positions(stations: DataFrame) -> DataFrame:
    """Return the minimum valid (`latitude`, `longitude`) per station, omitting stations with none."""
    return (
        stations.filter(F.isnotnull("id") & has_valid_coordinates())
        .groupBy("id")
        .agg(F.min(F.struct("latitude", "longitude")).alias("position"))
        .select("id", "position.*")
    )
