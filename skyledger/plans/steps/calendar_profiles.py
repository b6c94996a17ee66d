"""Data profiles of raw row counts by calendar attribute.

These reveal reporting patterns, such as weekend gaps or files truncated at month end.
Row counts are pre-aggregated by day, so each attribute is computed per day rather than per row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import dates
from skyledger.operators.calendar import date_spine
from skyledger.plans.series import filter_valid_dates, read_observations

DAY_COLUMN = "day"


def _count_rows_per_day(spark: SparkSession, folder: str) -> DataFrame:
    observations = filter_valid_dates(read_observations(spark, folder))
    counts = observations.groupBy("date").agg(F.count("*").alias("row_count"))
    return counts.select(dates.key_to_date("date").alias(DAY_COLUMN), "row_count")


def _count_rows_by(spark: SparkSession, folder: str, **attributes: Column) -> DataFrame:
    grouped = (
        _count_rows_per_day(spark, folder).withColumns(attributes).groupBy(*attributes)
    )
    return grouped.agg(
        F.count("*").alias("days"), F.sum("row_count").alias("row_count")
    )


def rows_on_every_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per calendar day, including days with no observations."""
    calendar = dates.Calendar.of(spark)
    spine = date_spine(spark, calendar.first, calendar.days)
    counts = _count_rows_per_day(spark, folder).withColumnRenamed(DAY_COLUMN, "date")
    return spine.join(counts, "date", "left").fillna({"row_count": 0})


def rows_by_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by date and its calendar dimension key."""
    return _count_rows_by(
        spark, folder, date=F.col(DAY_COLUMN), date_key=dates.date_key(DAY_COLUMN)
    )


def rows_by_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by date, expressed in Unix epoch seconds."""
    return _count_rows_by(spark, folder, epoch=dates.date_epoch(DAY_COLUMN))


def rows_by_day_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by ordinal day of month (1st to 31st)."""
    return _count_rows_by(spark, folder, day_suffix=dates.day_ordinal(DAY_COLUMN))


def rows_by_date_names(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by weekday name and month name."""
    return _count_rows_by(spark, folder, **dates.date_names(DAY_COLUMN))


def rows_by_iso_week(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by ISO weekday and week number."""
    return _count_rows_by(spark, folder, **dates.iso_week_parts(DAY_COLUMN))


def rows_by_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by day, month, quarter and year."""
    return _count_rows_by(spark, folder, **dates.date_parts(DAY_COLUMN))


def rows_by_day_of_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by day of quarter."""
    return _count_rows_by(
        spark, folder, day_of_quarter=dates.day_of_quarter(DAY_COLUMN)
    )


def rows_by_week_of_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by week of month."""
    return _count_rows_by(spark, folder, week_of_month=dates.week_of_month(DAY_COLUMN))


def rows_by_quarter_name(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by quarter name."""
    return _count_rows_by(spark, folder, quarter_name=dates.quarter_name(DAY_COLUMN))


def rows_per_week(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per week (Monday to Sunday)."""
    return _count_rows_by(spark, folder, **dates.week_bounds(DAY_COLUMN))


def rows_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per month."""
    return _count_rows_by(spark, folder, **dates.month_bounds(DAY_COLUMN))


def rows_per_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per quarter."""
    return _count_rows_by(spark, folder, **dates.quarter_bounds(DAY_COLUMN))


def rows_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per calendar year, regardless of source file."""
    return _count_rows_by(spark, folder, **dates.year_bounds(DAY_COLUMN))


def rows_by_date_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by date and month labels in month-first format."""
    return _count_rows_by(spark, folder, **dates.date_labels(DAY_COLUMN))


def rows_by_weekend(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows for weekends and weekdays."""
    return _count_rows_by(spark, folder, weekend=dates.weekend_flag(DAY_COLUMN))
