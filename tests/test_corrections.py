"""Tests for change feed merges, late-arriving stations and SCD Type 2 station history."""

import random
from datetime import date

import pytest

from skyledger.plans.warehouse import corrections, editions, history, model
from skyledger.plans.warehouse.corrections import (
    backfill_late_stations,
    apply_change_feed,
)
from skyledger.plans.warehouse.journal import REJECTED_CHANGES
from skyledger.plans.warehouse.loads import backfill, full_load
from skyledger.sources.inputs import read_tables
from skyledger.sources.tables import Table
from tests import golden
from tests.comparison import assert_same_rows
from tests.failures import list_data_files, stopping_at
from tests.samples import (
    change,
    make_source_df,
    make_reading,
    collect_sorted_rows,
    station,
)

HILL = "AA000000001"


def test_change_feed_rebuilds_only_affected_year_partitions(spark, loaded):
    day = date(2020, 1, 3)
    feed = [
        change(1, 5, "update", make_reading(HILL, day, "TMIN", 11)),
        change(2, 5, "update", make_reading(HILL, day, "TMIN", 2)),
        change(3, 1, "delete", make_reading(HILL, day, "TMIN", None)),
        change(4, 1, "insert", make_reading(HILL, date(2021, 1, 1), "TMAX", 9)),
        change(5, 1, "insert", make_reading(None, date(1763, 1, 1), "TMAX", 9)),
    ]
    unaffected_files = {
        file
        for file in list_data_files(loaded.root)
        if file.parent.name.endswith("=1763")
    }
    for _ in range(2):
        assert apply_change_feed(
            loaded, make_source_df(spark, "observation_changes", feed * 2)
        ) == [2020, 2021]
        assert collect_sorted_rows(loaded.read(model.FACTS)) == [
            *golden.EXPECTED_FACTS[:5],
            (6, 1, "2020", 20200103, 2, 2, 2),
            *golden.EXPECTED_FACTS[6:],
            (13, 1, "2021", 20210101, 9, 9, 9),
        ]
        assert loaded.read(model.MART).count() == 13
        assert collect_sorted_rows(loaded.read(REJECTED_CHANGES), "change_id") == [(5,)]
    assert len(unaffected_files) == 3 and unaffected_files <= list_data_files(
        loaded.root
    )


def test_refresh_upserts_dimensions_idempotently_and_preserves_surrogate_keys(
    spark, loaded
):
    # The last line is deliberately malformed.
    lines = ["AA,Zeta", "AA,Alpha", "AA,", "ZZ,Newland", ",Nowhere", "QQ"]
    changes = [
        station(station_id, name=name, change_id=i, effective_date=date(2000, 1, 1))
        for i, (station_id, name) in enumerate(
            [
                (HILL, "OLD"),
                (HILL, None),
                ("ZZ000000009", "NEW"),
                ("QQ1", "LOST"),
                (None, "X"),
            ]
        )
    ]
    inputs = (
        loaded.read(model.STAGED_OBSERVATIONS),
        make_source_df(
            spark,
            "code_lines",
            [{"file_name": "countries.csv", "line": line} for line in lines],
        ),
        make_source_df(spark, "station_changes", changes),
    )
    with stopping_at(editions, "load_facts"):
        editions.refresh_warehouse(loaded, *inputs)
    assert collect_sorted_rows(loaded.read(model.FACTS)) == golden.EXPECTED_FACTS
    editions.refresh_warehouse(loaded, *inputs)
    assert collect_sorted_rows(loaded.read(model.DIM_COUNTRIES), "id", "name")[
        1::3
    ] == [
        (1, "Alpha"),
        (4, "Newland"),
    ]
    assert collect_sorted_rows(
        loaded.read(model.DIM_STATIONS), "id", "country_id", "name"
    )[1:] == [
        (1, 1, None),
        (2, 1, 'BAY "EAST"'),
        (3, 2, "LAKE"),
        (4, 4, "NEW"),
    ]
    assert collect_sorted_rows(
        loaded.read(model.FACTS).filter("station_id = 4"), "tmax"
    ) == [(1,)]
    assert collect_sorted_rows(loaded.read(model.REJECTED_STATIONS), "station_id") == [
        ("QQ1",)
    ]
    assert collect_sorted_rows(
        loaded.read(editions.REJECTED_SNAPSHOT_LINES), "line"
    ) == [("QQ",)]


def test_stale_changes_do_not_override_newer_updates_or_deletes(spark, warehouse):
    def merge(*feed):
        corrections.merge_changes(
            warehouse, make_source_df(spark, "observation_changes", feed)
        )
        return collect_sorted_rows(
            warehouse.read(model.STAGED_OBSERVATIONS), "id", "value"
        )

    day = date(2021, 12, 1)
    newer_changes = [
        change(1, 10, "update", make_reading("A", day, "TMAX", 1)),
        change(2, 10, "delete", make_reading("B", day, "TMAX", None)),
        change(3, 10, "insert", make_reading("C", day, "TMAX", 3)),
    ]
    late_changes = [
        change(4, 5, "delete", make_reading("A", day, "TMAX", None)),
        change(5, 5, "insert", make_reading("B", day, "TMAX", 5)),
        change(6, 10, "update", make_reading("C", day, "TMAX", 6)),
    ]
    assert merge(*newer_changes) == [("A", 1), ("C", 3)]
    assert merge(*late_changes) == merge(*newer_changes) == [("A", 1), ("C", 6)]
    journal_df = warehouse.read(corrections.MERGED_CHANGES)
    assert collect_sorted_rows(journal_df, "change_id") == [(1,), (2,), (3,), (6,)]


def test_emptied_year_partition_is_cleared_on_retry(spark, loaded):
    rows = [
        make_reading(HILL, date(1763, 1, 1), element, None)
        for element in ("TMIN", "TMAX")
    ]
    feed_df = make_source_df(
        spark,
        "observation_changes",
        [change(i, 0, "delete", row) for i, row in enumerate(rows)],
    )
    with stopping_at(Table, "replace", after=True):
        apply_change_feed(loaded, feed_df)
    apply_change_feed(loaded, feed_df)
    assert collect_sorted_rows(loaded.read(model.FACTS)) == golden.EXPECTED_FACTS[1:]
    assert not [
        file
        for file in list_data_files(loaded.root)
        if file.parent.name.endswith("=1763")
    ]


@pytest.mark.parametrize("stopped_first", [False, True])
def test_late_station_is_inserted_once_with_new_surrogate_keys(
    spark, loaded, stopped_first
):
    station_changes = [
        station(station_id, name=name, change_id=i, effective_date=date(2000 + i, 1, 1))
        for i, (station_id, name) in enumerate(
            [("AA0", "OLD"), ("AA0", "NEW"), (HILL, "X"), ("ZZ1", "Y")]
        )
    ]
    observations = [
        make_reading(station_id, date(2020, 5, 1), "TMAX", 8)
        for station_id in ("AA0", HILL, "ZZ1")
    ]
    inputs = (
        make_source_df(
            spark, "observations", [*observations, make_reading("AA0", 0, "TMAX", 8)]
        ),
        loaded.read(model.STAGED_METADATA["stations"]),
        make_source_df(spark, "station_changes", station_changes),
    )
    stations_before = collect_sorted_rows(
        loaded.read(model.DIM_STATIONS), "id", "station_id", "name"
    )
    if stopped_first:
        with stopping_at(corrections, "fact_candidates"):
            backfill_late_stations(loaded, *inputs)

    assert collect_sorted_rows(backfill_late_stations(loaded, *inputs)) == [
        (13, 4, "AA0", "2020", 20200501, 8, 8, 8)
    ]
    assert backfill_late_stations(loaded, *inputs).isEmpty()
    assert collect_sorted_rows(loaded.read(model.FACTS)) == [
        *golden.EXPECTED_FACTS,
        (13, 4, "2020", 20200501, 8, 8, 8),
    ]
    stations_after = collect_sorted_rows(
        loaded.read(model.DIM_STATIONS), "id", "station_id", "name"
    )
    assert stations_after == [*stations_before, (4, "AA0", "NEW")]
    assert collect_sorted_rows(
        loaded.read(model.REJECTED_DAYS), "station_code", "reason"
    ) == [("AA0", "bad_date")]


def test_backdated_change_turns_noop_update_into_new_version(spark, warehouse):
    def merge(change_id, year, name):
        station_change = station(
            "AA1", name=name, change_id=change_id, effective_date=date(year, 1, 1)
        )
        history.merge_station_changes(
            warehouse, make_source_df(spark, "station_changes", [station_change])
        )
        return collect_sorted_rows(
            warehouse.read(history.STATION_HISTORY), "version", "name", "end_ts"
        )

    history.initialize_history(
        warehouse, make_source_df(spark, "stations", [station("AA1", name="A")])
    )
    assert merge(1, 2000, "A") == [(1, "A", date(2199, 12, 31))]
    assert merge(2, 1990, "B") == [
        (1, "A", date(1989, 12, 31)),
        (2, "B", date(1999, 12, 31)),
        (3, "A", date(2199, 12, 31)),
    ]


def test_history_is_independent_of_batching_and_replays(spark, warehouse, awkward):
    stations_df, changes_df = read_tables(spark, awkward, "stations", "station_changes")
    rows = changes_df.toArrow().to_pylist()
    random.Random(1).shuffle(rows)
    history.initialize_history(warehouse, stations_df)
    for batch in (rows[:40], rows[40:], rows[20:60]):
        history.merge_station_changes(
            warehouse, make_source_df(spark, "station_changes", batch)
        )
    expected_df = history.build_station_versions(stations_df, changes_df)
    assert_same_rows(
        warehouse.read(history.STATION_HISTORY).toArrow(), expected_df.toArrow()
    )
