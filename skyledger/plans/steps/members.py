"""Individual steps for building and joining the station dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import COUNTRY_CODE_WIDTH
from skyledger.operators import joins
from skyledger.operators.keys import assign_surrogate_keys
from skyledger.operators.reshape import project_rename
from skyledger.operators.versions import add_unknown_member, add_validity_columns
from skyledger.plans.series import read_observations
from skyledger.plans.warehouse import model
from skyledger.plans.warehouse.dimensions import load_fact_dimensions
from skyledger.plans.warehouse.facts import aggregate_station_days
from skyledger.schemas import STATION_ATTRIBUTES
from skyledger.sources.inputs import read_table, read_tables


def renamed_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Rename station columns to match the dimension, freeing `id` for the surrogate key."""
    column_mapping = {"id": "station_id", **{name: name for name in STATION_ATTRIBUTES}}
    return project_rename(read_table(spark, folder, "stations"), column_mapping)


def keyed_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Assign surrogate keys to stations, starting at 1 and ordered by their column values."""
    return assign_surrogate_keys(renamed_stations(spark, folder))


def versioned_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Mark each station row as an initial version with an unbounded validity period."""
    return add_validity_columns(renamed_stations(spark, folder))


def stations_with_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """Return stations with surrogate keys and validity columns, plus the unknown member row."""
    return add_unknown_member(add_validity_columns(keyed_stations(spark, folder)))


def stations_with_country(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each station's country name by its id prefix, or null if there is no match."""
    stations, countries = read_tables(spark, folder, "stations", "countries")
    country_lookup = countries.withColumnRenamed("name", "country")
    return joins.join_prefix_lookup(
        stations, country_lookup, "id", "code", COUNTRY_CODE_WIDTH
    )


def stations_with_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Left join stations to their element inventory, keeping stations with no inventory rows."""
    stations, inventory = read_tables(spark, folder, "stations", "inventory")
    station_elements = inventory.drop("latitude", "longitude")
    return joins.join_left_detail(stations.select("id", "name"), station_elements, "id")


def days_with_station_key(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the station surrogate key for each station-day, dropping unmatched rows."""
    station_days = aggregate_station_days(read_observations(spark, folder))
    stations = keyed_stations(spark, folder)
    return joins.join_key_lookup(
        station_days, "id", stations, "station_id", "station_key"
    )


def days_with_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Join station-days to the station, country and calendar dimensions."""
    warehouse = model.Warehouse.temporary(spark)
    load_fact_dimensions(
        warehouse, *read_tables(spark, folder, "stations", "countries")
    )
    stations = warehouse.read(model.DIM_STATIONS)
    station_days = aggregate_station_days(read_observations(spark, folder))
    dimension_joins = [
        joins.DimensionJoin(stations, "station", "fact.station_key"),
        joins.DimensionJoin(
            warehouse.read(model.DIM_COUNTRIES), "country", "station.country_id"
        ),
        joins.DimensionJoin(warehouse.read(model.DIM_CALENDAR), "day", "fact.date"),
    ]
    facts = joins.join_key_lookup(
        station_days, "id", stations, "station_id", "station_key"
    )
    return joins.join_snowflake(facts, dimension_joins).select(
        "file_year",
        "day.date",
        "day_name",
        "station_id",
        F.col("country.name").alias("country"),
        *model.TEMPERATURE_COLUMNS,
    )
