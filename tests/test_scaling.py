"""Tests for optimizations that limit memory and disk use on large inputs. All data is synthetic."""

import random
import re
from datetime import date

import pytest

from skyledger import scratch, session
from skyledger.operators import joins, spatial
from skyledger.plans.audit.constraints import find_duplicate_keys
from skyledger.plans.definitions import prepend_shared_relations
from skyledger.plans.series import get_station_positions
from skyledger.plans.warehouse import model
from skyledger.plans.warehouse.journal import apply_changes
from skyledger.plans.warehouse.staging import stage_columnar
from skyledger.reports import discover_reports
from skyledger.sources import tables
from skyledger.sources.inputs import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    change,
    date_range,
    make_source_df,
    make_reading,
    collect_sorted_rows,
    station,
)
from tests.test_infill import DAYS_WITH_PEERS_SQL
from tests.test_spatial import assert_equals_sql, make_station_cluster

REPORTS = discover_reports()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def stored_plans(monkeypatch, configure):
    """Capture the physical plan of each intermediate result materialized during a test."""
    configure("spark.sql.maxMetadataStringLength", "10000")
    plans, original_through = [], scratch._through

    def through_spy(folder, df, reader):
        plans.append(get_executed_plan(df))
        return original_through(folder, df, reader)

    monkeypatch.setattr(scratch, "_through", through_spy)
    return plans


def find_broadcast_operators(plans):
    """Return the names of the operators below any BroadcastExchange in the plans."""
    operators, broadcast_depth = set(), None
    for indent, operator in re.findall(
        r"^([ :+-]*)(\w+)", "\n".join(plans), re.MULTILINE
    ):
        if broadcast_depth is not None and len(indent) > broadcast_depth:
            operators.add(operator)
        else:
            broadcast_depth = len(indent) if operator == "BroadcastExchange" else None
    return operators


def test_stations_exploded_by_cell_are_not_broadcast(spark, inputs, stored_plans):
    input_dir = inputs(
        stations=make_station_cluster(random.Random(1), "S", 60, 30, 180, 0.02)
    )
    assert_equals_sql(spark, REPORTS["colocated_station_groups"], input_dir)
    assert "Generate" not in find_broadcast_operators(stored_plans)


def test_proximity_edges_are_deduplicated_per_cell_pair(spark):
    stations_df = make_source_df(
        spark,
        "stations",
        make_station_cluster(random.Random(4), "S", 1000, 30, 30, 0.002),
    )
    assert (
        spatial.find_proximity_edges(get_station_positions(stations_df), 1000).count()
        < 1300
    )


def test_heat_waves_are_not_broadcast(spark, awkward, stored_plans):
    assert_equals_sql(spark, REPORTS["regional_heat_events"], awkward)
    assert "Generate" not in find_broadcast_operators(stored_plans)
    assert not re.search(r"BroadcastHashJoin \[id#", "".join(stored_plans))


def test_screening_joins_by_day_instead_of_by_reading_pair(
    spark, awkward, stored_plans
):
    assert_equals_sql(spark, REPORTS["screened_temperatures"], awkward)
    assert not re.search(
        r"Join.*ASIN|Join \[id#\d+, date#\d+, element", "".join(stored_plans)
    )


@pytest.mark.parametrize("crowd", [2, 1000])
def test_outlier_detection_in_dense_clusters_avoids_pairwise_join(
    spark, inputs, stored_plans, crowd
):
    rng = random.Random(2)
    stations = [
        *make_station_cluster(rng, "line", 150, 0, 180, 0.12),
        *make_station_cluster(rng, "pole", 30, 90, 0, 0.3),
    ]
    values = [*range(-60, 60, 5), -130, 130, -(2**31), 2**31 - 1]
    observations = [
        make_reading(
            station_row["id"], day, rng.choice(["TMIN", "TMAX"]), rng.choice(values)
        )
        for day in date_range(date(2020, 12, 28), 8)
        for station_row in stations
    ]
    input_dir = inputs(stations=stations, observations=observations)
    assert assert_equals_sql(
        spark, REPORTS["neighbour_outliers"], input_dir, crowd=crowd
    ).num_rows
    assert not re.search("Join.*ASIN", "".join(stored_plans))


def test_multi_year_gaps_are_filled_without_pairwise_join(spark, inputs, stored_plans):
    days = date_range(date(1895, 12, 20), 1900)
    observations = [make_reading("A", day, "TMIN", day.day - 20) for day in days]
    observations += [
        make_reading(station_id, day, "TMIN", -3)
        for station_id in "BC"
        for day in (days[5], days[-5])
    ]
    stations = [station("A"), station("B"), station("C", 10.2)]
    input_dir = inputs(stations=stations, observations=observations)
    expected = run_sql(prepend_shared_relations(DAYS_WITH_PEERS_SQL), input_dir)
    filled_df = REPORTS["neighbour_infill"](spark, input_dir)
    assert_same_rows(filled_df.drop("predicted").toArrow(), expected)
    assert expected.num_rows == 2 * 1891 + 2
    assert not re.search("Join.*ASIN", "".join(stored_plans))


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Return a new session, with the large-archive threshold lowered so test inputs exceed it."""
    monkeypatch.setattr(session, "LARGE_ARCHIVE_BYTES", 1000)
    monkeypatch.setitem(
        session.LARGE_ARCHIVE_SETTINGS, "spark.sql.files.maxPartitionBytes", "16k"
    )
    return spark.newSession()


def test_tuning_scales_shuffle_partitions_and_preserves_user_settings(spark):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.maxPartitionBytes", "32m")
    initial_conf = isolated_spark.conf.getAll
    session.tune_partitioning(isolated_spark, 2**20)
    assert isolated_spark.conf.getAll == initial_conf
    for gigabytes, expected_partitions in [(1, "256"), (6, "1536"), (2, "1536")]:
        session.tune_partitioning(isolated_spark, gigabytes * 2**30)
        assert (
            isolated_spark.conf.get(session.INITIAL_PARTITIONS_KEY)
            == expected_partitions
        )
    assert isolated_spark.conf.get("spark.sql.files.maxPartitionBytes") == "32m"


def test_source_bias_avoids_joins_and_materialization(spark, awkward, stored_plans):
    plan = get_executed_plan(REPORTS["source_bias"](spark, awkward))
    assert not stored_plans and "Join" not in plan
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["s_flag", "id"]


def test_year_with_large_input_partitions_is_staged_without_shuffle(
    spark, warehouse, inputs, monkeypatch
):
    monkeypatch.setattr(tables, "ROWS_WORTH_A_FILE", 50)
    shuffled_years = []
    original_in_ranges = tables.in_ranges

    def in_ranges_spy(df, *sort_columns):
        shuffled_years.extend(collect_sorted_rows(df, "file_year"))
        return original_in_ranges(df, *sort_columns)

    monkeypatch.setattr(tables, "in_ranges", in_ranges_spy)
    rows = [
        make_reading(f"S{-i % 97}", date(2020, 1, 1), "TMIN", i) for i in range(100)
    ]
    input_dir = inputs(
        observations=[*rows, make_reading("S", date(1900, 1, 1), "TMIN", 1)]
    )
    observations_df = read_table(spark, input_dir, "observations")
    stage_columnar(warehouse, observations_df)
    staged_df = warehouse.read(model.STAGED_OBSERVATIONS)
    assert collect_sorted_rows(staged_df) == collect_sorted_rows(
        observations_df
    ) and shuffled_years == [(1900,)]
    ids = [row.id for row in staged_df.filter("file_year = 2020").collect()]
    assert ids == sorted(ids)


def assert_same_in_small_tasks(report_name, spark, small_task_session, input_dir):
    expected, actual = (
        REPORTS[report_name](spark_session, input_dir).toArrow()
        for spark_session in (spark, small_task_session)
    )
    assert_same_rows(actual, expected)
    assert small_task_session.conf.get("spark.sql.files.maxPartitionBytes") == "16k"


def test_flag_model_uses_small_partitions_for_large_archive(
    spark, small_tasks, awkward
):
    assert_same_in_small_tasks("quality_flag_model", spark, small_tasks, awkward)


@pytest.mark.parametrize(("changes", "broadcast"), [(5, True), (6, False)])
def test_changes_are_broadcast_only_within_row_limit(
    spark, monkeypatch, changes, broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    rows = [
        make_reading("S", day, "TMIN", 1) for day in date_range(date(2020, 1, 1), 10)
    ]
    deletes = [
        change(change_id, 0, "delete", row)
        for change_id, row in enumerate(rows[:changes])
    ]
    latest_changes_df = make_source_df(spark, "observation_changes", deletes)
    merged_df = apply_changes(
        make_source_df(spark, "observations", rows), latest_changes_df
    )
    assert ("Broadcast" in get_executed_plan(merged_df)) == broadcast
    assert merged_df.count() == 10 - changes


def test_find_duplicate_keys_uses_one_shuffle(spark):
    rows = [
        make_reading(station_id, 20200101, "TMIN", value)
        for station_id, value in zip("AAAB", [1, 1, None, 1])
    ]
    duplicates_df = find_duplicate_keys(
        make_source_df(spark, "observations", rows), ["id", "element", "date"]
    )
    assert get_executed_plan(duplicates_df).count("Exchange") == 1
    assert collect_sorted_rows(duplicates_df) == [("A", "TMIN", 20200101, 3, 2)]


def test_mart_uses_small_partitions_for_large_archive(spark, small_tasks, awkward):
    assert_same_in_small_tasks("mart_date_range", spark, small_tasks, awkward)


def test_gap_filling_uses_small_partitions_for_large_archive(
    spark, small_tasks, awkward
):
    assert_same_in_small_tasks("fill_short_gaps", spark, small_tasks, awkward)
