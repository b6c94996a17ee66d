"""Load the five dimensions: calendar, countries, states, stations and inventory.

Natural keys are not assumed to be unique: every source row becomes a member. The initial load
assigns surrogate keys in order. Keys are then stable and never reused: new members get keys above
the current maximum, and members missing from a new snapshot are expired rather than deleted.
Stored facts therefore reference the correct station throughout a reload.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import Calendar
from skyledger.functions.text import COUNTRY_CODE_WIDTH
from skyledger.operators.calendar import date_spine, add_date_attributes
from skyledger.operators.checks import (
    accepted,
    check_foreign_key,
    check_not_null,
    check_unique,
    raise_on_violations,
    refused,
)
from skyledger.operators.joins import (
    DimensionJoin,
    join_left_detail,
    join_prefix_lookup,
    join_snowflake,
)
from skyledger.operators.keys import assign_stable_keys, assign_surrogate_keys
from skyledger.operators.reshape import project_rename
from skyledger.operators.versions import (
    UNKNOWN_ID,
    VALIDITY_COLUMN_TYPES,
    add_unknown_member,
    filter_current_members,
    expire_members,
    add_validity_columns,
)
from skyledger.plans.series import filter_valid_dates
from skyledger.plans.warehouse import model
from skyledger.plans.warehouse.model import TableSpec, Warehouse
from skyledger.schemas import STATION_ATTRIBUTES
from skyledger.scratch import materialized
from skyledger.session import run_concurrently
from skyledger.sources.inputs import read_table, read_tables
from skyledger.sources.tables import Table

STATION_KEY = ["station_id", "country_id"]


def find_primary_key_violations(dimension: DataFrame) -> dict[str, DataFrame]:
    """Return the not-null and uniqueness violations of `id`, keyed by rule name."""
    ids = dimension.select("id")
    return {
        "missing id": check_not_null(ids, ["id"]),
        "repeated id": check_unique(ids, ["id"]),
    }


def load_calendar(warehouse: Warehouse) -> None:
    """Overwrite the date dimension. Its generated keys are always non-null, unique and ordered."""
    calendar = Calendar.of(warehouse.spark)
    days = add_date_attributes(
        date_spine(warehouse.spark, calendar.first, calendar.days)
    )
    warehouse.table(model.DIM_CALENDAR).replace(days)


def publish_members(table: Table, dimension: DataFrame, **parents: DataFrame) -> None:
    """Materialize a dimension once, validate its keys, and replace the stored table.

    `parents` maps each foreign key column to the dimension it references.
    """

    def validate_keys(written: DataFrame) -> None:
        orphans = {
            f"unknown {key}": written.join(
                parent.select(F.col("id").alias(key)), key, "left_anti"
            )
            for key, parent in parents.items()
        }
        raise_on_violations(find_primary_key_violations(written) | orphans)

    table.rewrite(dimension, check=validate_keys)


def _build_dimension_snapshot(
    table: Table,
    members: DataFrame,
    natural_key: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Add keys and validity columns to a full snapshot, and expire stored members it omits."""
    if not table.has_files():
        return add_validity_columns(assign_surrogate_keys(members, total=row_count))
    existing = table.read().filter(F.col("id") != UNKNOWN_ID)
    current = add_validity_columns(assign_stable_keys(members, existing, natural_key))
    return current.unionByName(
        expire_members(existing.join(current, "id", "left_anti"))
    )


def load_code_list(warehouse: Warehouse, spec: TableSpec, codes: DataFrame) -> None:
    """Load `code` and `name` rows as the current members of the country or state dimension."""
    table = warehouse.table(spec)
    members = _build_dimension_snapshot(table, codes.select("code", "name"), ["code"])
    publish_members(table, add_unknown_member(members))


def resolve_country_keys(stations: DataFrame, dim_countries: DataFrame) -> DataFrame:
    """Look up `country_id` by station id prefix, setting a rejection `reason` on unmatched rows.

    An unmatched country code is a data quality error in the delivery. Defaulting to the unknown
    country member would hide it.
    """
    country_keys = project_rename(dim_countries, {"code": "code", "id": "country_id"})
    return join_prefix_lookup(
        stations, country_keys, "id", "code", COUNTRY_CODE_WIDTH
    ).select(
        F.col("id").alias("station_id"),
        "country_id",
        *STATION_ATTRIBUTES,
        F.when(F.isnull("country_id"), "unknown_country").alias("reason"),
    )


def load_stations(
    warehouse: Warehouse, stations: DataFrame, strict: bool = False
) -> None:
    """Load a full snapshot into the station dimension. Countries must be loaded first."""
    table = warehouse.table(model.DIM_STATIONS)
    countries = warehouse.read(model.DIM_COUNTRIES)
    metrics = Observation()
    with_country = resolve_country_keys(stations, filter_current_members(countries))
    with materialized(
        with_country.observe(metrics, F.count("country_id").alias("total"))
    ) as resolved:
        if strict:
            raise_on_violations({"station without a country": refused(resolved)})
        members = _build_dimension_snapshot(
            table, accepted(resolved), STATION_KEY, metrics.get["total"]
        )
        dimension = add_unknown_member(members, country_id=UNKNOWN_ID)
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.table(model.REJECTED_STATIONS).replace, refused(resolved)
            ),
            partial(publish_members, table, dimension, country_id=countries),
        )


def load_inventory(warehouse: Warehouse, inventory: DataFrame) -> None:
    """Overwrite the inventory dimension, writing at least one row per current station."""
    stations = filter_current_members(warehouse.read(model.DIM_STATIONS)).select(
        "id", "station_id"
    )
    coverage = inventory.select(
        F.col("id").alias("station_id"), "element", "firstyear", "lastyear"
    )
    dimension = add_validity_columns(join_left_detail(stations, coverage, "station_id"))
    raise_on_violations(
        {"unknown station key": check_foreign_key(dimension, "id", stations, "id")}
    )
    warehouse.table(model.DIM_INVENTORY).replace(dimension)


def load_places(
    warehouse: Warehouse, stations: DataFrame, countries: DataFrame
) -> None:
    """Reload the country dimension, then the station dimension that references it."""
    load_code_list(warehouse, model.DIM_COUNTRIES, countries)
    load_stations(warehouse, stations)


def load_fact_dimensions(
    warehouse: Warehouse, stations: DataFrame, countries: DataFrame
) -> None:
    """Reload the country, station and date dimensions that the fact table depends on."""
    run_concurrently(
        warehouse.spark,
        partial(load_places, warehouse, stations, countries),
        partial(load_calendar, warehouse),
    )


def load_dimensions(warehouse: Warehouse) -> None:
    """Reload all five dimensions from the staging layer."""
    staged = {
        name: warehouse.read(spec) for name, spec in model.STAGED_METADATA.items()
    }
    run_concurrently(
        warehouse.spark,
        partial(
            load_fact_dimensions, warehouse, staged["stations"], staged["countries"]
        ),
        partial(load_code_list, warehouse, model.DIM_STATES, staged["states"]),
    )
    load_inventory(warehouse, staged["inventory"])


def dim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension and return every day with its observation count."""
    warehouse = Warehouse.temporary(spark)
    load_calendar(warehouse)
    observations = filter_valid_dates(read_table(spark, folder, "observations"))
    counts = observations.groupBy("date").count().toDF("id", "observations")
    return (
        warehouse.read(model.DIM_CALENDAR)
        .join(counts, "id", "left")
        .fillna(0, "observations")
    )


def dim_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the country dimension, with key 0 as the unknown member."""
    warehouse = Warehouse.temporary(spark)
    load_code_list(
        warehouse, model.DIM_COUNTRIES, read_table(spark, folder, "countries")
    )
    return warehouse.read(model.DIM_COUNTRIES)


def dim_states(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the state dimension, with key 0 as the unknown member."""
    warehouse = Warehouse.temporary(spark)
    load_code_list(warehouse, model.DIM_STATES, read_table(spark, folder, "states"))
    return warehouse.read(model.DIM_STATES)


def dim_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Build the station dimension and return it with each station's country name."""
    warehouse = Warehouse.temporary(spark)
    load_places(warehouse, *read_tables(spark, folder, "stations", "countries"))
    country_join = DimensionJoin(
        warehouse.read(model.DIM_COUNTRIES), "country", "fact.country_id"
    )
    return join_snowflake(warehouse.read(model.DIM_STATIONS), [country_join]).select(
        "fact.id",
        "station_id",
        "country_id",
        F.col("country.name").alias("country"),
        *(f"fact.{name}" for name in (*STATION_ATTRIBUTES, *VALIDITY_COLUMN_TYPES)),
    )


def dim_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Build the inventory dimension and return it with each station's source id."""
    warehouse = Warehouse.temporary(spark)
    load_places(warehouse, *read_tables(spark, folder, "stations", "countries"))
    load_inventory(warehouse, read_table(spark, folder, "inventory"))
    stations = warehouse.read(model.DIM_STATIONS)
    codes = project_rename(stations, {"id": "id", "station_id": "station_code"})
    return codes.join(warehouse.read(model.DIM_INVENTORY), "id")
