"""Individual steps for transforming raw observations into fact rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import country_code
from skyledger.operators import reshape
from skyledger.operators.checks import accepted
from skyledger.operators.keys import assign_fact_row_ids, assign_ordered_ids
from skyledger.plans.series import (
    TEMPERATURE_ELEMENTS,
    filter_valid_dates,
    fill_temperatures,
    read_observations,
)
from skyledger.plans.warehouse.facts import aggregate_station_days
from skyledger.plans.warehouse.mart import mart_candidates
from skyledger.plans.warehouse.model import MART
from skyledger.plans.warehouse.view import read_flat_view
from skyledger.scratch import materialize
from skyledger.sources.csv_files import tag_source_year
from skyledger.sources.inputs import read_table

CORE_ELEMENTS = (*TEMPERATURE_ELEMENTS, "PRCP", "SNOW", "SNWD")
STATION_DAY_KEY = ["file_year", "date", "id"]


def lines_with_year(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each raw observation line with the year from its source file name."""
    return tag_source_year(read_table(spark, folder, "observation_lines"))


def unflagged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the observations that passed the source's quality checks."""
    return reshape.filter_quality(read_observations(spark, folder))


def temperature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum, maximum and mean temperature observations."""
    return reshape.filter_elements(
        read_observations(spark, folder), TEMPERATURE_ELEMENTS
    )


def rows_per_country_code(spark: SparkSession, folder: str) -> DataFrame:
    """Count observations by the country code prefix of the station id."""
    by_country = read_observations(spark, folder).groupBy(
        country_code("id").alias("country_code")
    )
    return by_country.agg(F.count("*").alias("row_count"))


def measured_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct combinations of station, element and file year."""
    return reshape.distinct_keys(
        read_observations(spark, folder), ["id", "element", "file_year"]
    )


def observed_days_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct valid date keys in the observations, in ascending order."""
    date_keys = reshape.distinct_keys(
        filter_valid_dates(read_observations(spark, folder)), ["date"]
    )
    return reshape.sort_by_key(date_keys, ["date"])


def reported_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station-day's reported temperatures, before imputation."""
    return aggregate_station_days(read_observations(spark, folder))


def pivot_daily_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Return one wide row per station-day, with temperatures, precipitation and snow."""
    return aggregate_station_days(read_observations(spark, folder), CORE_ELEMENTS)


def days_with_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return station-days with missing minimum and maximum temperatures imputed."""
    return reshape.fill_bounds(
        reported_temperatures(spark, folder), "tmin", "tavg", "tmax"
    )


def days_with_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return station-days with missing minimum, maximum and mean temperatures imputed."""
    return fill_temperatures(reported_temperatures(spark, folder))


def numbered_days(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive ids to imputed station-days in file year order, as in the fact load."""
    station_days = materialize(
        days_with_means(spark, folder).withColumnRenamed("id", "station_code")
    )
    return assign_fact_row_ids(
        station_days, "file_year", ["date", "station_code"], block=F.struct("date")
    )


def ordered_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign deterministic ids to distinct station-days, ordered by file year, date and station."""
    station_days = reshape.distinct_keys(
        read_observations(spark, folder), STATION_DAY_KEY
    )
    return assign_ordered_ids(station_days, STATION_DAY_KEY, "row_id")


def compact_view(spark: SparkSession, folder: str) -> DataFrame:
    """Cast flat view rows that pass mart validation to the mart schema, with defaults for nulls."""
    valid_rows = accepted(mart_candidates(read_flat_view(spark, folder)))
    return reshape.cast_to_schema(valid_rows, MART.schema, null_as_default=True)
