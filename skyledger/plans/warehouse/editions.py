"""Upsert station and country updates into an existing warehouse.

A refresh updates and inserts members but never deletes them or changes a surrogate key. Facts
therefore reference the correct station after every step, and a failed refresh is safe to rerun.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.checks import accepted, refused
from skyledger.operators.joins import DimensionJoin, join_snowflake
from skyledger.operators.keys import next_id, assign_surrogate_keys
from skyledger.operators.reshape import distinct_keys, latest_per_key
from skyledger.operators.versions import (
    UNKNOWN_ID,
    filter_current_members,
    add_validity_columns,
)
from skyledger.plans.series import read_observations
from skyledger.plans.warehouse import model
from skyledger.plans.warehouse.dimensions import resolve_country_keys, publish_members
from skyledger.plans.warehouse.facts import load_facts, build_temp_warehouse
from skyledger.plans.warehouse.model import Warehouse
from skyledger.schemas import LAYOUTS, STATION_ATTRIBUTES
from skyledger.scratch import materialized
from skyledger.sources.csv_lines import LineFormat
from skyledger.sources.inputs import read_tables
from skyledger.sources.tables import append_unseen

REJECTED_SNAPSHOT_LINES = model.REJECTED_METADATA._replace(name="edition_lines")


def refresh_countries(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert countries from raw CSV lines, deduplicating by code and keeping the minimum name."""
    table = warehouse.table(model.DIM_COUNTRIES)
    with materialized(LineFormat(LAYOUTS["countries"]).parse(lines)) as parsed:
        warehouse.table(REJECTED_SNAPSHOT_LINES).replace(refused(parsed))
        valid_rows = accepted(parsed).dropna(subset="code")
        updates = valid_rows.groupBy("code").agg(F.min("name").alias("name"))
        existing = table.read()
        inserts = updates.join(distinct_keys(existing, ["code"]), "code", "left_anti")
        publish_members(
            table, _upsert_members(existing, updates, "code", ["name"], inserts)
        )


def refresh_stations(warehouse: Warehouse, station_changes: DataFrame) -> None:
    """Upsert each station's latest change, quarantining new stations with no matching country."""
    table = warehouse.table(model.DIM_STATIONS)
    countries = warehouse.read(model.DIM_COUNTRIES)
    latest = latest_per_key(station_changes, ["id"], ["effective_date", "change_id"])
    with materialized(latest.dropna(subset="id")) as incoming:
        existing = table.read()
        new_stations = incoming.join(
            distinct_keys(existing, ["station_id"]).toDF("id"), "id", "left_anti"
        )
        resolved = resolve_country_keys(new_stations, filter_current_members(countries))
        append_unseen(refused(resolved), warehouse.table(model.REJECTED_STATIONS))
        updates = incoming.withColumnRenamed("id", "station_id")
        merged = _upsert_members(
            existing, updates, "station_id", STATION_ATTRIBUTES, accepted(resolved)
        )
        publish_members(table, merged, country_id=countries)


def refresh_warehouse(
    warehouse: Warehouse,
    observations: DataFrame,
    country_lines: DataFrame,
    station_changes: DataFrame,
) -> None:
    """Upsert countries and stations, then reload all facts against the refreshed dimensions."""
    refresh_countries(
        warehouse, country_lines.filter(F.col("file_name") == "countries.csv")
    )
    refresh_stations(warehouse, station_changes)
    load_facts(warehouse, observations)


def refresh_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the facts, refresh the dimensions, and return each station with its fact totals."""
    warehouse = build_temp_warehouse(spark, folder)
    first_new_key = next_id(warehouse.read(model.DIM_STATIONS))
    updates = read_tables(spark, folder, "code_lines", "station_changes")
    refresh_warehouse(warehouse, read_observations(spark, folder), *updates)

    stations = warehouse.read(model.DIM_STATIONS).filter(F.col("id") != UNKNOWN_ID)
    country_join = DimensionJoin(
        warehouse.read(model.DIM_COUNTRIES), "country", "fact.country_id"
    )
    members = join_snowflake(stations, [country_join]).select(
        "fact.id",
        "station_id",
        "country_id",
        F.col("country.name").alias("country"),
        *(f"fact.{name}" for name in STATION_ATTRIBUTES),
        (F.col("fact.id") >= first_new_key).alias("added"),
    )
    fact_totals = (
        warehouse.read(model.FACTS)
        .groupBy("station_id")
        .agg(F.count("*"), F.sum("tavg"))
    )
    agg_columns = ["facts", "tavg_sum"]
    return members.join(fact_totals.toDF("id", *agg_columns), "id", "left").fillna(
        0, agg_columns
    )


def _upsert_members(
    existing: DataFrame,
    updates: DataFrame,
    key: str,
    attributes: Sequence[str],
    inserts: DataFrame,
) -> DataFrame:
    """Overwrite matched members' attributes, even with nulls, and add `inserts` with new keys."""
    new_values = updates.select(key, F.struct(*attributes).alias("revision"))
    update_exprs = {
        name: F.when(F.isnull("revision"), F.col(name)).otherwise(
            F.col("revision")[name]
        )
        for name in attributes
    }
    members = (
        existing.join(new_values, key, "left")
        .withColumns(update_exprs)
        .drop("revision")
    )
    return members.unionByName(
        add_validity_columns(assign_surrogate_keys(inserts, next_id(existing)))
    )
