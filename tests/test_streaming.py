"""Streaming job tests: late data, duplicates and recovery from mid-batch failures."""

import os
from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from skyledger.plans.warehouse.journal import REJECTED_CHANGES
from skyledger.sources.tables import Table
from skyledger.streaming import changes, files, monitoring, temperatures
from skyledger.streaming.landing import read_delivery_stream, read_table_stream
from skyledger.streaming.upserts import COMPACTION_SETTING
from tests.failures import list_data_files, stopping_at
from tests.samples import (
    FEED_START,
    make_arrow_table,
    change,
    make_source_df,
    make_reading,
    collect_sorted_rows,
    station,
    write_files,
)

DAY = date(2021, 12, 1)


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a factory for functions that land input rows, then resume a job to process them."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def make_ingest(table_name, job, *lookup_dfs, **options):
        def ingest(*rows):
            if rows:
                pq.write_table(
                    make_arrow_table(table_name, rows),
                    landing_dir / f"{uuid4().hex}.parquet",
                )
            stream_df = read_table_stream(spark, str(landing_dir), table_name)
            query = job(warehouse, stream_df, *lookup_dfs, **options)
            query.awaitTermination()
            return query

        return ingest

    return make_ingest


def hours_since_start_sql(column):
    return f"(unix_micros({column}) / 1e6 - {FEED_START.timestamp()}) / 3600"


def test_each_line_is_staged_once(spark, warehouse, tmp_path):
    def ingest(**file_contents):
        landing_dir = write_files(
            tmp_path / "landing",
            {f"{name[1:]}.csv": text for name, text in file_contents.items()},
        )
        files.start_staging_stream(
            warehouse, read_delivery_stream(spark, landing_dir)
        ).awaitTermination()

    # The malformed lines are synthetic test data.
    ingest(
        _1999='A,1,TMAX,5,,,,\nA,1,TMAX,5,,,,\nA,1,TMAX,,,"",,\n\n',
        _notes="A,1,TMAX,2,,,,\n",
    )
    with stopping_at(Table, "overwrite", call=2, after=True):
        ingest(_2000='A,1,TMAX,7,,X,,\n"A,1,TMAX,9,,,,\n')
    ingest()
    assert collect_sorted_rows(files.build_arrival_report(warehouse)) == [
        ("1999.csv", 3, 1, 2, 10),
        ("2000.csv", 1, 1, 0, 7),
        ("notes.csv", 1, 0, 1, 2),
    ]


def test_file_with_old_mtime_is_ingested_once_after_restart(spark, warehouse, tmp_path):
    for year, file_times in ((2020, None), (2019, (0, 0)), (2018, None)):
        csv_dir = write_files(tmp_path / "lines", {f"{year}.csv": "A,1,TMAX,5,,,,\n"})
        feed_dir = write_files(tmp_path / "feed", {})
        message = make_arrow_table("observation_changes", [make_insert_change(year, 0)])
        pq.write_table(message, f"{feed_dir}/{year}.parquet")
        for file in (f"{csv_dir}/{year}.csv", f"{feed_dir}/{year}.parquet"):
            os.utime(file, file_times)
        files.start_staging_stream(
            warehouse, read_delivery_stream(spark, csv_dir)
        ).awaitTermination()
        stream_df = read_table_stream(spark, feed_dir, "observation_changes")
        monitoring.keep_feed_windows(warehouse, stream_df).awaitTermination()
    assert (
        collect_sorted_rows(files.build_arrival_report(warehouse), "accepted")
        == [(1,)] * 3
    )
    assert collect_sorted_rows(monitoring.feed_windows(warehouse), "changes") == [(3,)]


def test_late_readings_replace_imputed_temperatures(spark, warehouse, feed):
    stations_df = make_source_df(spark, "stations", [station("AA1")] * 2)
    ingest = feed("observations", temperatures.keep_daily_temperatures, stations_df)
    ingest(
        *(
            make_reading(station_id, day, "TMAX", 50)
            for station_id in ("AA1", "AA2")
            for day in (DAY, date(2021, 1, 1))
        )
    )
    initial_files = list_data_files(
        f"{warehouse.table(temperatures.LIVE_TEMPERATURES.spec).folder}/year=2021"
    )
    with stopping_at(Table, "append", after=True):
        ingest(
            make_reading("AA1", DAY, "TMIN", -53), make_reading("AA1", DAY, "TMAX", 40)
        )
    ingest()
    assert collect_sorted_rows(temperatures.get_daily_temperatures(warehouse)) == [
        ("2021", "AA1", 20210101, 50, 50, 50),
        ("2021", "AA1", 20211201, -53, 50, -1),
    ]
    assert initial_files and initial_files <= list_data_files(
        warehouse.root
    ), "a late row replaces no file"


def test_country_minimum_can_increase_after_update(spark, warehouse, feed):
    stations_df = make_source_df(
        spark,
        "stations",
        [station(station_id) for station_id in ("AA1", "AA1", "AA2", "ZZ1")],
    )
    countries_df = make_source_df(spark, "countries", [{"code": "AA"}] * 2)
    ingest = feed(
        "observations", temperatures.keep_country_extremes, stations_df, countries_df
    )
    ingest(
        *(
            make_reading(station_id, DAY, "TMIN", tmin)
            for station_id, tmin in {"AA1": -30, "AA2": -5, "ZZ1": -99}.items()
        )
    )
    assert collect_sorted_rows(temperatures.country_extremes(warehouse)) == [
        ("AA", DAY, 2, None, -30)
    ]
    with stopping_at(Table, "append", call=2):
        ingest(make_reading("AA1", DAY, "TMIN", 0), make_reading("AA1", DAY, "TMAX", 9))
    ingest()
    assert collect_sorted_rows(temperatures.country_extremes(warehouse)) == [
        ("AA", DAY, 2, 9, -5)
    ]


def test_micro_batch_date_filter_is_pushed_down_to_sorted_files(
    spark, warehouse, feed, configure, capsys
):
    configure(COMPACTION_SETTING, "2")
    stations_df = make_source_df(spark, "stations", [station("AA1")])
    countries_df = make_source_df(spark, "countries", [{"code": "AA"}])
    ingest = feed(
        "observations", temperatures.keep_country_extremes, stations_df, countries_df
    )
    for day in (1, 2, 3):
        ingest(
            *(
                make_reading("AA1", date(2020, month, day), "TMAX", month)
                for month in range(1, 13)
            )
        )
    data_files = warehouse.read(temperatures.STATION_EXTREMES.spec).inputFiles()
    dates_per_file = [
        [row.date for row in spark.read.parquet(file).collect()] for file in data_files
    ]
    assert sorted(map(len, dates_per_file)) == [12, 24] and dates_per_file == list(
        map(sorted, dates_per_file)
    )

    filtered_df = temperatures.read_station_extremes_for_days(
        warehouse, spark.sql("SELECT 20200502 AS date")
    )
    filtered_df.explain("formatted")
    assert "EqualTo(date,20200502)" in capsys.readouterr().out
    assert collect_sorted_rows(filtered_df, "id", "tmax") == [("AA1", 5)]


def test_stale_changes_do_not_override_updates_or_deletes(warehouse, feed):
    ingest = feed("observation_changes", changes.keep_current_readings)
    null_key_change = change(9, 0, "insert", make_reading("C", None, "TMAX", 0))
    ingest(
        change(1, 10, "update", make_reading("A", DAY, "TMAX", 1)),
        change(2, 10, "delete", make_reading("B", DAY, "TMAX", None)),
        change(3, 10, "insert", make_reading("C", DAY, "TMAX", 3)),
        null_key_change,
    )
    with stopping_at(Table, "append"):
        ingest(
            change(4, 5, "insert", make_reading("A", DAY, "TMAX", 4)),
            change(5, 5, "insert", make_reading("B", DAY, "TMAX", 5)),
            change(6, 10, "update", make_reading("C", DAY, "TMAX", None)),
            null_key_change,
        )
    ingest()
    current = collect_sorted_rows(
        changes.get_current_readings(warehouse), "id", "value", "change_id"
    )
    assert current == [("A", 1, 1), ("C", None, 6)]
    assert collect_sorted_rows(warehouse.read(REJECTED_CHANGES), "change_id") == [(9,)]


def test_each_record_breaking_change_alerts_once(spark, warehouse, feed):
    history = [
        make_reading("A", date(1990, 12, 5), "TMAX", 100),
        make_reading("A", date(1990, 12, 5), "TMIN", -100),
    ]
    changes.write_monthly_records(
        warehouse, make_source_df(spark, "observations", history)
    )
    ingest = feed("observation_changes", changes.keep_alerting)
    record_high = change(1, 0, "insert", make_reading("A", DAY, "TMAX", 150))
    with stopping_at(Table, "append", after=True):
        ingest(
            record_high,
            record_high,
            change(2, 0, "insert", make_reading("A", DAY, "TMAX", 100)),
        )
    ingest(
        record_high,
        change(3, 0, "update", make_reading("A", DAY, "TMAX", 101)),
        change(4, 0, "insert", make_reading("A", DAY, "TMIN", -101)),
        change(5, 0, "delete", make_reading("A", DAY, "TMIN", -500)),
    )
    alerts = collect_sorted_rows(
        warehouse.read(changes.RECORD_ALERTS), "change_id", "record_value"
    )
    assert alerts == [(1, 100), (3, 100), (4, -100)]


def make_insert_change(change_id, offset_hours, day=DAY):
    return change(change_id, offset_hours, "insert", make_reading("A", day, "TMAX", 0))


def test_windows_include_late_changes_and_ignore_duplicates(warehouse, feed):
    ingest = feed("observation_changes", monitoring.keep_feed_windows)
    ingest(
        make_insert_change(1, 0, date(2021, 11, 28)),
        make_insert_change(2, 6),
        make_insert_change(3, 900),
    )
    with stopping_at(Table, "append", call=2, after=True):
        ingest(
            make_insert_change(2, 6), make_insert_change(4, 5.99, date(2021, 11, 27))
        )
    ingest()
    windows_df = monitoring.feed_windows(warehouse).selectExpr(
        hours_since_start_sql("window_start"), "changes", "delayed"
    )
    assert collect_sorted_rows(windows_df) == [(0, 2, 1), (6, 1, 0), (900, 1, 1)]


def test_heavily_duplicated_message_is_counted_and_stored_once(warehouse, feed):
    ingest = feed("observation_changes", monitoring.keep_feed_windows)
    ingest(
        *[make_insert_change(1, 0)] * 25_000,
        make_insert_change(2, 1),
        make_insert_change(3, 7),
    )
    windows_df = monitoring.feed_windows(warehouse).selectExpr(
        hours_since_start_sql("window_start"), "changes"
    )
    assert collect_sorted_rows(windows_df) == [(0, 2), (6, 1)]
    assert warehouse.read(monitoring.COUNTED_MESSAGES.spec).count() == 3


def collect_sessions(warehouse):
    bounds = hours_since_start_sql("session_start"), hours_since_start_sql(
        "session_end"
    )
    return collect_sorted_rows(
        monitoring.station_sessions(warehouse).selectExpr(*bounds, "changes", "days")
    )


def test_late_insert_merges_two_sessions(warehouse, feed):
    ingest = feed("observation_changes", monitoring.keep_station_sessions)
    ingest(
        make_insert_change(1, 0),
        make_insert_change(2, 48),
        make_insert_change(3, 96.5, None),
        make_insert_change(4, 500),
    )
    assert collect_sessions(warehouse) == [
        (0, 48, 2, 1),
        (96.5, 96.5, 1, 0),
        (500, 500, 1, 1),
    ]
    with stopping_at(Table, "append", call=2):
        ingest(make_insert_change(1, 0), make_insert_change(5, 70, date(2021, 12, 2)))
    ingest()
    assert collect_sessions(warehouse) == [(0, 96.5, 4, 2), (500, 500, 1, 1)]


def test_micro_batch_does_not_scan_old_data(warehouse, feed):
    ingest = feed("observation_changes", monitoring.keep_station_sessions)
    ingest(make_insert_change(1, 0))
    # Deliberately corrupt the old files so that any attempt to read them fails.
    original_contents = {
        file: file.read_bytes() for file in list_data_files(warehouse.root)
    }
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    ingest(make_insert_change(2, 900))
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert collect_sessions(warehouse) == [(0, 0, 1, 1), (900, 900, 1, 1)]


def test_compaction_tolerates_failures_and_replayed_batches(warehouse, feed, configure):
    configure(COMPACTION_SETTING, "2")
    ingest = feed("observation_changes", monitoring.keep_feed_windows)
    ingest(make_insert_change(1, 0))
    ingest(make_insert_change(2, 0))
    with stopping_at(Table, "replace", call=2):
        ingest(make_insert_change(1, 0), make_insert_change(3, 0))
    with stopping_at(Table, "append", call=2, after=True):
        ingest()
    ingest()
    assert collect_sorted_rows(monitoring.feed_windows(warehouse), "changes") == [(3,)]
    stored_rows = collect_sorted_rows(
        warehouse.read(monitoring.FEED_WINDOWS.spec), "batch", "changes"
    )
    assert stored_rows == [(1, 2), (2, 1), (2, 1)]
