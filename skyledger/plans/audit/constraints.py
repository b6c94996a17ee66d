"""Warehouse constraint checks, run on the raw inputs before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import Calendar
from skyledger.functions.text import country_code, text_length
from skyledger.operators import checks
from skyledger.operators.reshape import distinct_keys, cast_to_schema, union_all
from skyledger.plans.series import MEASURES, fill_temperatures
from skyledger.plans.warehouse import model
from skyledger.plans.warehouse.facts import aggregate_station_days
from skyledger.schemas import LAYOUTS, LONG, STRING, record, get_column_widths
from skyledger.sources.inputs import read_table, read_tables

NATURAL_KEYS = {
    "observations": ["id", "element", "date"],
    "stations": ["id"],
    "inventory": ["id", "element"],
    "states": ["code"],
    "countries": ["code"],
}
MISSING_KEYS_SCHEMA = record(missing_key=STRING, row_count=LONG)


def check_not_null(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the stations and station-days that would violate a NOT NULL constraint."""
    observations, stations, countries = read_tables(
        spark, input_dir, "observations", "stations", "countries"
    )
    station_ids = distinct_keys(stations, ["id"])
    country_codes = distinct_keys(countries, ["code"])
    station_violations = station_ids.join(
        country_codes, country_code("id") == F.col("code"), "left_anti"
    ).select(
        F.lit(model.DIM_STATIONS.name).alias("table_name"),
        F.lit("country_id").alias("column_name"),
        F.col("id").alias("station_code"),
    )

    required_columns = ["date", *MEASURES]
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in required_columns))
    )
    incomplete_days = checks.check_not_null(
        fill_temperatures(aggregate_station_days(observations)), required_columns
    )
    fact_violations = incomplete_days.join(station_ids, "id", "left_semi").select(
        F.lit(model.FACTS.name).alias("table_name"),
        F.explode(null_columns).alias("column_name"),
        F.col("id").alias("station_code"),
        F.col("file_year").cast("string").alias("year"),
        "date",
    )
    return union_all([station_violations, fact_violations])


def find_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Count the total and distinct rows of each duplicate key, ignoring keys that contain nulls.

    Most keys are unique, so map-side aggregation saves little. One shuffle serves both counts.
    """
    distinct_rows = (
        df.dropna(subset=keys).repartition(*keys).groupBy(*df.columns).count()
    )
    key_counts = distinct_rows.groupBy(*keys).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    return key_counts.filter(F.col("row_count") > 1)


def check_unique(spark: SparkSession, input_dir: str) -> DataFrame:
    """List duplicate natural keys in all inputs, which would fan out facts or mask readings."""
    duplicates = {
        table: find_duplicate_keys(
            read_table(spark, input_dir, table), keys
        ).withColumnRenamed("id", "code")
        for table, keys in NATURAL_KEYS.items()
    }
    return _union_with_label(duplicates, "table_name")


def check_foreign_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the countries, states, stations and dates that are referenced but do not exist."""
    observations, stations, inventory, states, countries = read_tables(
        spark, input_dir, *LAYOUTS
    )
    station_countries = stations.select(country_code("id").alias("code"))
    invalid_dates = observations.filter(
        F.isnotnull("date") & ~Calendar.of(spark).holds("date")
    )
    station_ids = distinct_keys(stations, ["id"])
    orphans = {
        "station_country": checks.check_foreign_key(
            station_countries, "code", countries, "code"
        ),
        "station_state": checks.check_foreign_key(stations, "state", states, "code"),
        "inventory_station": checks.check_foreign_key(
            inventory, "id", station_ids, "id"
        ),
        "observation_station": checks.check_foreign_key(
            observations, "id", station_ids, "id"
        ),
        "observation_date": invalid_dates.groupBy("date").agg(
            F.count("*").alias("row_count")
        ),
    }
    violations = {
        rule: cast_to_schema(keys, MISSING_KEYS_SCHEMA)
        for rule, keys in orphans.items()
    }
    return _union_with_label(violations, "rule")


def find_length_violations(df: DataFrame, max_lengths: dict[str, int]) -> DataFrame:
    """Count the occurrences of each value that exceeds its column width, in a single scan."""
    stack_args = (
        arg
        for name, width in max_lengths.items()
        for arg in (F.lit(name), name, F.lit(width))
    )
    return (
        checks.check_length(df, max_lengths)
        .select(
            F.stack(F.lit(len(max_lengths)), *stack_args).alias(
                "column_name", "value", "width"
            )
        )
        .withColumn("text_length", text_length("value"))
        .filter(F.col("text_length") > F.col("width"))
        .groupBy("column_name", "value", "width", "text_length")
        .agg(F.count("*").alias("row_count"))
    )


def check_length(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the string values in all inputs that exceed their column's maximum length."""
    violations = {
        table: find_length_violations(
            read_table(spark, input_dir, table), get_column_widths(layout)
        )
        for table, layout in LAYOUTS.items()
    }
    return _union_with_label(violations, "table_name")


def _union_with_label(
    dfs_by_label: dict[str, DataFrame], label_column: str
) -> DataFrame:
    return union_all(
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
