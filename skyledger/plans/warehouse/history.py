"""Maintain the SCD Type 2 history of station locations and names.

The warehouse stores every reported state alongside the versions, including no-op updates. A
backdated change can turn a no-op into a real change, so merging needs more than the versions.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import distance_m
from skyledger.operators.joins import join_as_of
from skyledger.operators.reshape import distinct_keys, latest_per_key
from skyledger.operators.versions import (
    MIN_VALID_DATE,
    MAX_VALID_DATE,
    VALIDITY_COLUMN_TYPES,
    build_version_history,
)
from skyledger.plans import series
from skyledger.plans.series import MEASURES, read_observations
from skyledger.plans.warehouse.model import TableSpec, Warehouse
from skyledger.schemas import DATE, LONG, STATION_ATTRIBUTES, STRING, record
from skyledger.scratch import materialized
from skyledger.session import run_concurrently
from skyledger.sources.inputs import read_tables

ATTRIBUTES = list(STATION_ATTRIBUTES)
STATION_STATES = TableSpec(
    "stage",
    "station_states",
    record(station_id=STRING, start_ts=DATE, change_id=LONG, **STATION_ATTRIBUTES),
)
STATION_HISTORY = TableSpec(
    "dwh",
    "dim_stations_history",
    record(station_id=STRING, **STATION_ATTRIBUTES, **VALIDITY_COLUMN_TYPES),
)


def get_initial_states(stations: DataFrame) -> DataFrame:
    """Return each station's initial state: its first row in attribute order, with nulls last."""
    sort_keys = (
        key for name in ATTRIBUTES for key in (F.isnull(name).alias(f"no_{name}"), name)
    )
    valid_stations = stations.dropna(subset=["id"])
    deduplicated = valid_stations.groupBy("id").agg(
        F.min(F.struct(*sort_keys)).alias("row")
    )
    return deduplicated.select(
        F.col("id").alias("station_id"),
        F.lit(MIN_VALID_DATE).alias("start_ts"),
        F.lit(None).cast("long").alias("change_id"),
        *(f"row.{name}" for name in ATTRIBUTES),
    )


def get_changed_states(station_changes: DataFrame) -> DataFrame:
    """Return states for changes that have an id and a date in (MIN_VALID_DATE, MAX_VALID_DATE]."""
    day = F.col("effective_date")
    valid = station_changes.filter(
        F.isnotnull("id") & (day > MIN_VALID_DATE) & (day <= MAX_VALID_DATE)
    )
    return valid.select(
        F.col("id").alias("station_id"), day.alias("start_ts"), "change_id", *ATTRIBUTES
    )


def merge_states(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union states and deduplicate by station and date, keeping the highest `change_id`."""
    return latest_per_key(
        existing.unionByName(incoming), ["station_id", "start_ts"], ["change_id"]
    )


def build_station_versions(
    stations: DataFrame, station_changes: DataFrame
) -> DataFrame:
    """Build the full version history from the inputs without writing any tables."""
    states = merge_states(
        get_initial_states(stations), get_changed_states(station_changes)
    )
    return build_version_history(states, "station_id", ATTRIBUTES)


def initialize_history(warehouse: Warehouse, stations: DataFrame) -> None:
    """Overwrite the stored history with one open-ended version per station."""
    states = warehouse.table(STATION_STATES)
    history = warehouse.table(STATION_HISTORY)
    states.replace(get_initial_states(stations))
    history.replace(build_version_history(states.read(), "station_id", ATTRIBUTES))


def merge_station_changes(warehouse: Warehouse, station_changes: DataFrame) -> None:
    """Merge changes into the stored history idempotently, regardless of order or batching."""
    states = warehouse.table(STATION_STATES)
    history = warehouse.table(STATION_HISTORY)
    incoming = get_changed_states(station_changes)
    affected_keys = distinct_keys(incoming, ["station_id"])

    def filter_unaffected(df: DataFrame) -> DataFrame:
        return df.join(affected_keys, "station_id", "left_anti")

    existing = states.read().join(affected_keys, "station_id", "left_semi")
    with materialized(merge_states(existing, incoming)) as merged:
        versions = build_version_history(merged, "station_id", ATTRIBUTES)
        run_concurrently(
            warehouse.spark,
            partial(
                states.rewrite, filter_unaffected(states.read()).unionByName(merged)
            ),
            partial(
                history.rewrite, filter_unaffected(history.read()).unionByName(versions)
            ),
        )


def join_temperatures_as_of(observations: DataFrame, versions: DataFrame) -> DataFrame:
    """Join imputed daily temperatures to the station version valid on each date."""
    version_columns = ["version", "latitude", "longitude", "elevation", "name"]
    version_starts = versions.select(
        F.col("station_id").alias("id"),
        F.col("start_ts").alias("date"),
        *version_columns,
    )
    station_days = series.fill_temperatures(series.pivot_daily_readings(observations))
    return join_as_of(station_days, version_starts, "id", "date").select(
        "id", "date", *version_columns, *MEASURES
    )


def find_relocations(versions: DataFrame) -> DataFrame:
    """Return each station relocation with its distance and elevation change.

    Each version is compared with the last valid coordinates or elevation, so a placeholder value
    in between does not count as a move. A measure is null if either of its endpoints is unknown.
    """
    checks = {
        "latitude": series.has_valid_coordinates(),
        "longitude": series.has_valid_coordinates(),
        "elevation": F.col("elevation").between(*series.VALID_ELEVATION_RANGE),
    }
    station_window = Window.partitionBy("station_id").orderBy("start_ts")
    preceding_window = station_window.rowsBetween(Window.unboundedPreceding, -1)
    last_known = {
        f"old_{name}": F.last(name, ignorenulls=True).over(preceding_window)
        for name in checks
    }
    distance = distance_m("old_latitude", "old_longitude", "latitude", "longitude")
    return (
        versions.withColumns(
            {name: F.when(is_valid, F.col(name)) for name, is_valid in checks.items()}
        )
        .withColumns(last_known)
        .select(
            F.col("station_id").alias("id"),
            F.col("start_ts").alias("moved_on"),
            distance.alias("distance_m"),
            (F.col("elevation") - F.col("old_elevation")).alias("rise_m"),
        )
        .filter((F.col("distance_m") > 0) | (F.col("rise_m") != 0))
    )


def dim_stations_history(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize the station history, merge relocations and renames, and return every version."""
    stations, changes = read_tables(spark, folder, "stations", "station_changes")
    warehouse = Warehouse.temporary(spark)
    initialize_history(warehouse, stations)
    merge_station_changes(warehouse, changes)
    return warehouse.read(STATION_HISTORY)


def temperatures_station_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily temperatures with the station's name and location as of each date."""
    versions = build_station_versions(
        *read_tables(spark, folder, "stations", "station_changes")
    )
    return join_temperatures_as_of(read_observations(spark, folder), versions)


def station_moves(spark: SparkSession, folder: str) -> DataFrame:
    """List documented station relocations, the usual cause of discontinuities in a time series."""
    return find_relocations(
        build_station_versions(
            *read_tables(spark, folder, "stations", "station_changes")
        )
    )
