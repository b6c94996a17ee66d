"""Incremental warehouse updates for corrected readings and late-arriving stations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.checks import accepted, refused
from skyledger.operators.joins import avoid_broadcast_if_large
from skyledger.operators.keys import group_sizes, next_id, assign_surrogate_keys
from skyledger.operators.reshape import distinct_keys, filter_elements, latest_per_key
from skyledger.operators.versions import filter_current_members, add_validity_columns
from skyledger.plans.series import (
    MEASURES,
    TEMPERATURE_ELEMENTS,
    filter_valid_observations,
)
from skyledger.plans.warehouse import model
from skyledger.plans.warehouse.dimensions import resolve_country_keys, publish_members
from skyledger.plans.warehouse.facts import (
    validate_and_number_facts,
    fact_candidates,
    load_facts,
    build_temp_warehouse,
    read_stored_facts,
)
from skyledger.plans.warehouse.journal import (
    MERGED_CHANGES,
    READING_KEY,
    apply_changes,
    quarantine_keyless,
    winning_changes,
)
from skyledger.plans.warehouse.mart import mart_rows, publish_mart
from skyledger.plans.warehouse.model import TableSpec, Warehouse
from skyledger.plans.warehouse.staging import stage_columnar
from skyledger.plans.warehouse.view import flat_view, station_places, unkeyed_facts
from skyledger.schemas import INT, LONG, STRING, record
from skyledger.scratch import Workspace, materialize, materialized
from skyledger.session import run_concurrently
from skyledger.sources.inputs import read_tables
from skyledger.sources.tables import append_unseen, insert_select

ALL_READINGS = TableSpec(
    "stage",
    "all_readings",
    record(
        station_id=STRING,
        date=INT,
        element=STRING,
        value=LONG,
        m_flag=STRING,
        q_flag=STRING,
        s_flag=STRING,
        obs_time=STRING,
        year=STRING,
    ),
)


def merge_changes(warehouse: Warehouse, changes: DataFrame) -> list[int]:
    """Merge a change feed into the staged observations and return the affected years.

    Other staging partitions are neither read nor written. Merged changes are recorded in a journal
    and compared by key with later feeds, so feeds can arrive out of order: an older change never
    overwrites a newer one or restores a deleted reading.
    """
    staged = warehouse.table(model.STAGED_OBSERVATIONS)
    journal = warehouse.table(MERGED_CHANGES)
    incoming = changes.dropna(subset=READING_KEY).select(*journal.schema.names)
    years = sorted(group_sizes(incoming, "file_year"))
    journal_filter = F.col("file_year").isin(years) & F.lit(journal.has_files())
    recorded = journal.read().filter(journal_filter)
    matched = recorded.join(
        distinct_keys(avoid_broadcast_if_large(incoming), READING_KEY),
        READING_KEY,
        "left_semi",
    )
    with materialized(winning_changes(incoming.unionByName(matched))) as latest_changes:
        new_changes = latest_changes.join(
            avoid_broadcast_if_large(recorded), "change_id", "left_anti"
        )
        run_concurrently(
            warehouse.spark,
            partial(
                staged.rewrite, apply_changes(staged.read(years), latest_changes), years
            ),
            partial(journal.append, new_changes.sortWithinPartitions("file_year")),
            partial(quarantine_keyless, warehouse, changes),
        )
    return years


def apply_change_feed(warehouse: Warehouse, changes: DataFrame) -> list[int]:
    """Apply a change feed to staging, facts and the mart, reprocessing only the affected years."""
    years = merge_changes(warehouse, changes)
    load_facts(warehouse, warehouse.read(model.STAGED_OBSERVATIONS), years)
    publish_mart(warehouse, years)
    return years


def backfill_late_stations(
    warehouse: Warehouse,
    observations: DataFrame,
    stations: DataFrame,
    station_changes: DataFrame,
) -> DataFrame:
    """Insert stations that appear only in `station_changes` and return their backfilled facts.

    Existing keys and facts are unchanged. Only missing dimension members and facts are inserted,
    so the backfill is idempotent and an interrupted run can be retried.
    """
    latest = latest_per_key(station_changes, ["id"], ["effective_date", "change_id"])
    unmatched = latest.dropna(subset=["id"]).join(
        distinct_keys(stations, ["id"]), "id", "left_anti"
    )
    with materialized(unmatched) as late_stations:
        members = _ensure_current_members(warehouse, late_stations)

    fact_table = warehouse.table(model.FACTS)
    late_observations = observations.join(
        members.select(F.col("station_id").alias("id")), "id", "left_semi"
    )
    # Late-arriving members have the highest keys, so footer statistics let the scan skip older files.
    existing_facts = fact_table.read().filter(
        F.col("station_id") >= members.select(F.min("id")).first()[0]
    )
    candidates = fact_candidates(late_observations, members)
    with Workspace() as workspace:
        missing = workspace.store(
            candidates.join(existing_facts, ["station_id", "year", "date"], "left_anti")
        )
        start_id, _ = run_concurrently(
            warehouse.spark,
            partial(next_id, fact_table.read()),
            partial(
                append_unseen, refused(missing), warehouse.table(model.REJECTED_DAYS)
            ),
        )
        new_facts, _ = validate_and_number_facts(
            warehouse, accepted(missing).drop("station_code"), start_id, workspace
        )
        fact_table.append(new_facts)
    return read_stored_facts(warehouse).filter(F.col("id") >= start_id)


def _ensure_current_members(
    warehouse: Warehouse, late_stations: DataFrame
) -> DataFrame:
    """Ensure that the late-arriving stations are current dimension members and return their keys."""
    dimension = warehouse.table(model.DIM_STATIONS)
    countries = warehouse.read(model.DIM_COUNTRIES)
    resolved = accepted(
        resolve_country_keys(late_stations, filter_current_members(countries))
    )
    existing = dimension.read()
    current_ids = distinct_keys(filter_current_members(existing), ["station_id"])
    new_members = assign_surrogate_keys(
        resolved.join(current_ids, "station_id", "left_anti"), next_id(existing)
    )
    publish_members(
        dimension,
        existing.unionByName(add_validity_columns(new_members)),
        country_id=countries,
    )
    members = filter_current_members(dimension.read()).join(
        resolved.select("station_id"), "station_id", "left_semi"
    )
    return materialize(members.select("id", "station_id"))


def merge_observation_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the observations, merge the change feed into them, and return the result."""
    observations, changes = read_tables(
        spark, folder, "observations", "observation_changes"
    )
    warehouse = Warehouse.temporary(spark)
    stage_columnar(warehouse, observations)
    merge_changes(warehouse, changes)
    return warehouse.read(model.STAGED_OBSERVATIONS)


def reload_changed_years(spark: SparkSession, folder: str) -> DataFrame:
    """Load the facts, reload only the years affected by corrections, and return all facts."""
    observations, changes = read_tables(
        spark, folder, "observations", "observation_changes"
    )
    warehouse = build_temp_warehouse(spark, folder)
    with materialized(winning_changes(changes)) as latest_changes:
        years = sorted(group_sizes(latest_changes, "file_year"))
        load_facts(warehouse, apply_changes(observations, latest_changes), years)
    is_reloaded = F.col("year").isin([str(year) for year in years])
    return (
        read_stored_facts(warehouse)
        .drop("station_id")
        .withColumn("reloaded", is_reloaded)
    )


def corrected_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the mart, apply the change feed to every layer, and return the updated mart."""
    observations, changes = read_tables(
        spark, folder, "observations", "observation_changes"
    )
    warehouse = build_temp_warehouse(spark, folder)
    run_concurrently(
        spark,
        partial(stage_columnar, warehouse, observations),
        partial(publish_mart, warehouse),
    )
    years = apply_change_feed(warehouse, changes)
    return warehouse.read(model.MART).withColumn(
        "republished", F.col("year").isin(years)
    )


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the station-days added, removed or revised between two mart snapshots."""
    keys = ["year", "station_id", "date"]

    def pack_temperatures(snapshot: DataFrame, prefix: str) -> DataFrame:
        deduplicated = snapshot.groupBy(*keys).agg(
            *(F.max(name).alias(f"{prefix}_{name}") for name in MEASURES)
        )
        return deduplicated.select(
            *keys, F.struct(*deduplicated.drop(*keys).columns).alias(prefix)
        )

    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("revised")
    )
    joined = pack_temperatures(old, "old").join(
        pack_temperatures(new, "new"), keys, "full"
    )
    changed_rows = joined.filter(~F.col("old").eqNullSafe(F.col("new")))
    return changed_rows.select(*keys, change_type.alias("change"), "old.*", "new.*")


def mart_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mart station-days that the change feed adds, removes or revises.

    Only station-days with a temperature change record can differ, so both snapshots are limited
    to those. Other years and rows that cannot reach the mart are filtered out at the scan.
    """
    observations, changes = read_tables(
        spark, folder, "observations", "observation_changes"
    )
    locations = station_places(*read_tables(spark, folder, "stations", "countries"))
    latest_changes = materialize(
        winning_changes(filter_elements(changes, TEMPERATURE_ELEMENTS))
    )
    keys = ["file_year", "id", "date"]
    affected_rows = observations.filter(
        F.col("file_year").isin(list(group_sizes(latest_changes, "file_year")))
    )
    temperatures = filter_elements(
        filter_valid_observations(affected_rows), TEMPERATURE_ELEMENTS
    )
    before = materialize(
        temperatures.join(
            distinct_keys(avoid_broadcast_if_large(latest_changes), keys),
            keys,
            "left_semi",
        )
    )
    after = apply_changes(before, latest_changes)
    return diff_snapshots(
        *(
            mart_rows(flat_view(unkeyed_facts(readings), locations))
            for readings in (before, after)
        )
    )


def late_station_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Load the facts, insert late-arriving stations, and return the backfilled facts."""
    inputs = read_tables(spark, folder, "observations", "stations", "station_changes")
    backfilled = backfill_late_stations(build_temp_warehouse(spark, folder), *inputs)
    return backfilled.select("station_code", "year", "date", *MEASURES)


def append_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Append the raw observations and change feed inserts to one typed table, without merging."""
    observations, changes = read_tables(
        spark, folder, "observations", "observation_changes"
    )
    table = Warehouse.temporary(spark).table(ALL_READINGS)
    insert_select(observations, table)
    shared_columns = ["date", "element", "value", "q_flag"]
    inserts = changes.filter(F.col("change_type") == "insert")
    deduplicated = distinct_keys(
        inserts, ["change_id", "file_year", "id", *shared_columns]
    ).drop("change_id")
    insert_select(deduplicated, table, columns=["year", "station_id", *shared_columns])
    return table.read()
