"""Load the fact table of daily minimum, maximum and mean temperatures per station.

A fact's `year` is the year of its source file, even for a December date that arrived in the next
year's file. Each file is therefore a unit of loading whose partition can be overwritten on its own.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import Calendar
from skyledger.functions.logic import any_null, any_of
from skyledger.functions.numbers import quotient
from skyledger.operators.checks import accepted, raise_on_violations, refused
from skyledger.operators.joins import DimensionJoin, join_key_lookup, join_snowflake
from skyledger.operators.keys import assign_fact_row_ids, next_id
from skyledger.operators.reshape import filter_elements, filter_quality, pivot_max
from skyledger.operators.versions import filter_current_members
from skyledger.plans.series import (
    MEASURES,
    TEMPERATURE_ELEMENTS,
    fill_temperatures,
    read_observations,
)
from skyledger.plans.warehouse import model
from skyledger.plans.warehouse.dimensions import load_fact_dimensions
from skyledger.plans.warehouse.model import Warehouse
from skyledger.scratch import Workspace
from skyledger.session import run_concurrently
from skyledger.sources.inputs import read_tables
from skyledger.sources.tables import write_partitioned

STATIONS_PER_BLOCK = 1_000_000


def aggregate_station_days(
    observations: DataFrame, elements: Sequence[str] = TEMPERATURE_ELEMENTS
) -> DataFrame:
    """Pivot unflagged rows to one per file year, station and date, without validating these keys."""
    filtered = filter_elements(filter_quality(observations), elements)
    return pivot_max(
        filtered, ["file_year", "id", "date"], "element", "value", elements
    )


def fact_candidates(observations: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """Return imputed daily temperatures for known stations, with a `reason` on rejected rows.

    Aggregating before the key lookup limits skew: a high-volume station joins only once per day.
    """
    station_days = fill_temperatures(aggregate_station_days(observations))
    is_invalid_date = ~Calendar.of(observations.sparkSession).holds("date")
    reason = F.when(is_invalid_date, "bad_date").when(F.isnull("tavg"), "null_value")
    keyed = join_key_lookup(
        station_days, "id", dim_stations, "station_id", name="station_id"
    )
    return keyed.withColumn("reason", reason).select(
        "station_id",
        F.col("file_year").cast("string").alias("year"),
        "date",
        *MEASURES,
        F.when(F.isnotnull("reason"), F.col("id")).alias("station_code"),
        "reason",
    )


def validate_and_number_facts(
    warehouse: Warehouse, facts: DataFrame, start_id: int, workspace: Workspace
) -> tuple[DataFrame, dict[str, int]]:
    """Validate materialized facts and return them with row ids, plus the row count per year.

    Facts must have no nulls and reference existing stations and dates. Ids are ordered by year,
    date and station. One aggregation serves both validation and id assignment: a station has one
    fact per date and year, so each date's range of station keys is a block of bounded size.
    """
    block_key = F.struct(
        "date", quotient(F.col("station_id"), STATIONS_PER_BLOCK).alias("stations")
    )
    station_keys = warehouse.read(model.DIM_STATIONS).select(
        F.col("id").alias("member")
    )
    date_keys = warehouse.read(model.DIM_CALENDAR).select(F.col("id").alias("day"))
    block_stats = workspace.store(
        facts.join(station_keys, F.col("station_id") == F.col("member"), "left")
        .groupBy("year", block_key.alias("block"))
        .agg(
            F.count("*").alias("count"),
            F.bool_or(any_null(facts.columns)).alias("incomplete"),
            F.bool_or(F.isnull("member")).alias("stationless"),
        )
        .join(F.broadcast(date_keys), F.col("block.date") == F.col("day"), "left")
    )
    violations = {
        "null in a fact": F.col("incomplete"),
        "unknown station key": F.col("stationless"),
        "day outside the calendar": F.isnull("day"),
    }
    # With only one row per date and million stations, coalesce to one partition to avoid a shuffle.
    by_year = block_stats.coalesce(1).groupBy("year")
    year_stats = by_year.agg(
        F.sum("count"), F.bool_or(any_of(violations.values()))
    ).collect()
    if any(has_violation for _, _, has_violation in year_stats):
        raise_on_violations(
            {
                rule: block_stats.filter(condition)
                for rule, condition in violations.items()
            }
        )
    counts = {year: count for year, count, _ in year_stats}
    return (
        assign_fact_row_ids(
            facts,
            "year",
            ["date", "station_id"],
            block_key,
            start_id,
            counts,
            block_stats,
        ),
        counts,
    )


def load_facts(
    warehouse: Warehouse,
    observations: DataFrame,
    years: Sequence[int] | None = None,
    strict: bool = False,
) -> dict[int, int]:
    """Overwrite all fact partitions, or only those in `years`, and return row counts per year.

    All years are computed in one plan and validated before any is overwritten. Other partitions
    keep their rows and ids, and new ids start above theirs. Readings of unknown stations are dropped.
    """
    table = warehouse.table(model.FACTS)
    quarantine = warehouse.table(model.REJECTED_DAYS)
    start_id = 1
    if years is not None:
        observations = observations.filter(F.col("file_year").isin(*years))
        if retained_partitions := table.partitions() - {str(year) for year in years}:
            start_id = next_id(table.read(retained_partitions))

    station_days = fact_candidates(
        observations, filter_current_members(warehouse.table(model.DIM_STATIONS).read())
    )
    with Workspace(compact=True) as workspace:
        candidates = workspace.store(station_days)
        if strict:
            raise_on_violations({"refused day": refused(candidates)})
        facts = accepted(candidates).drop("station_code")
        facts_with_ids, counts = validate_and_number_facts(
            warehouse, facts, start_id, workspace
        )
        run_concurrently(
            warehouse.spark,
            partial(table.replace, facts_with_ids, years),
            partial(write_partitioned, refused(candidates), quarantine, years),
        )
    return dict.fromkeys(years or (), 0) | {
        int(year): count for year, count in counts.items()
    }


def read_stored_facts(warehouse: Warehouse) -> DataFrame:
    """Return the fact table with each station's source id joined in as `station_code`."""
    station_join = DimensionJoin(
        warehouse.read(model.DIM_STATIONS), "station", "fact.station_id"
    )
    return join_snowflake(warehouse.read(model.FACTS), [station_join]).select(
        "fact.id",
        "fact.station_id",
        F.col("station.station_id").alias("station_code"),
        "year",
        "date",
        *MEASURES,
    )


def build_temp_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Return a temporary warehouse with facts loaded from the input tables in `folder`."""
    warehouse = Warehouse.temporary(spark)
    load_fact_dimensions(
        warehouse, *read_tables(spark, folder, "stations", "countries")
    )
    load_facts(warehouse, read_observations(spark, folder))
    return warehouse


def fact_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the daily temperature facts, with surrogate keys and partitioned by year."""
    return read_stored_facts(build_temp_warehouse(spark, folder))
