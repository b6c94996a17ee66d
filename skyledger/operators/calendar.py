"""Generate a date spine and build the date dimension from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import dates
from skyledger.schemas import BOOLEAN, DATE, INT, LONG, STRING, record

# The columns of the date dimension, in their stored order.
CALENDAR_SCHEMA = record(
    id=INT,
    date=DATE,
    epoch=LONG,
    day_suffix=STRING,
    day_name=STRING,
    day_of_week=INT,
    day_of_month=INT,
    day_of_quarter=INT,
    day_of_year=INT,
    week_of_month=INT,
    week_of_year=INT,
    month_actual=INT,
    month_name=STRING,
    month_name_short=STRING,
    quarter_actual=INT,
    quarter_name=STRING,
    year_actual=INT,
    first_day_of_week=DATE,
    last_day_of_week=DATE,
    first_day_of_month=DATE,
    last_day_of_month=DATE,
    first_day_of_quarter=DATE,
    last_day_of_quarter=DATE,
    first_day_of_year=DATE,
    last_day_of_year=DATE,
    mmyyyy=STRING,
    mmddyyyy=STRING,
    weekend=BOOLEAN,
)


def date_spine(spark: SparkSession, start: date, days: int) -> DataFrame:
    """Generate a `date` column of consecutive days from `start`, already distinct and sorted."""
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    )


def add_date_attributes(df: DataFrame) -> DataFrame:
    """Expand a `date` column into the 28 columns of the date dimension."""
    date_col = F.col("date")
    attributes = {
        "id": dates.date_key(date_col),
        "epoch": dates.date_epoch(date_col),
        "day_suffix": dates.day_ordinal(date_col),
        "day_of_quarter": dates.day_of_quarter(date_col),
        "week_of_month": dates.week_of_month(date_col),
        "quarter_name": dates.quarter_name(date_col),
        "weekend": dates.weekend_flag(date_col),
        **dates.date_names(date_col),
        **dates.iso_week_parts(date_col),
        **dates.date_parts(date_col),
        **dates.week_bounds(date_col),
        **dates.month_bounds(date_col),
        **dates.quarter_bounds(date_col),
        **dates.year_bounds(date_col),
        **dates.date_labels(date_col),
    }
    return df.withColumns(attributes).select(*CALENDAR_SCHEMA.names)
