"""End-to-end tests for the full load and backfill, from CSV files to the mart."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from skyledger.functions.dates import LAST_DAY_CONF_KEY
from skyledger.operators.checks import IntegrityError
from skyledger.plans.audit.accounting import load_report
from skyledger.plans.warehouse import loads, model
from skyledger.plans.warehouse.dimensions import load_calendar, load_places
from skyledger.plans.warehouse.facts import fact_temperatures, load_facts
from skyledger.plans.warehouse.integrity import verify_warehouse
from skyledger.plans.warehouse.loads import LOAD_LOG, backfill, full_load
from skyledger.plans.warehouse.staging import stage_years
from skyledger.scratch import Workspace
from skyledger.sources.inputs import read_tables
from tests import golden
from tests.failures import list_data_files, stopping_at
from tests.samples import make_source_df, make_reading, collect_sorted_rows

FIRST_VERSION = (date(1700, 1, 1), date(2199, 12, 31), True, 1)
UNKNOWN_VERSION = (None, None, None, 1)

# Synthetic invalid lines, as (file name, line, quarantine table, rejection reason).
INVALID_LINE_CASES = [
    ("countries.csv", "ABC,Toolong", model.REJECTED_METADATA, "width"),
    (
        "stations.csv",
        "QQ000000001,1,2,3,,NOWHERE,,,",
        model.REJECTED_STATIONS,
        "unknown_country",
    ),
    (
        "2020.csv",
        "AA000000001,20200601,TMAX,abc,,,S,",
        model.REJECTED_OBSERVATIONS,
        "number",
    ),
    (
        "2020.csv",
        "AA000000001,20200601,TMAX,1,,,S",
        model.REJECTED_OBSERVATIONS,
        "field_count",
    ),
    ("2020.csv", "AA000000001,20200230,TMAX,1,,,S,", model.REJECTED_DAYS, "bad_date"),
    ("2020.csv", "AA000000001,20231018,TMAX,1,,,S,", model.REJECTED_DAYS, "bad_date"),
    ("2020.csv", "AA000000001,20200601,TMAX,,,,S,", model.REJECTED_DAYS, "null_value"),
    (
        "2020.csv",
        "AA000000001,20200602,TMIN,32768,,,S,",
        model.REJECTED_MART_ROWS,
        "tmin",
    ),
]


def test_facts(original):
    assert collect_sorted_rows(original.read(model.FACTS)) == golden.EXPECTED_FACTS


def test_dimensions(original):
    assert collect_sorted_rows(original.read(model.DIM_COUNTRIES)) == [
        (0, None, None, *UNKNOWN_VERSION),
        (1, "AA", "Alphaland", *FIRST_VERSION),
        (2, "BB", "Beta, Republic of", *FIRST_VERSION),
        (3, "CC", "Gammaland", *FIRST_VERSION),
    ]
    assert collect_sorted_rows(original.read(model.DIM_STATES), "id", "code") == [
        (0, None),
        (1, "N1"),
        (2, "S1"),
    ]
    assert collect_sorted_rows(
        original.read(model.DIM_STATIONS), "id", "station_id", "country_id", "name"
    ) == [
        (0, None, 0, None),
        (1, "AA000000001", 1, "HILL TOP"),
        (2, "AA000000002", 1, 'BAY "EAST"'),
        (3, "BB000000001", 2, "LAKE"),
    ]
    inventory = collect_sorted_rows(original.read(model.DIM_INVENTORY))
    expected_elements = [(0, None), (1, "TMAX"), (1, "TMIN"), (2, None), (3, "PRCP")]
    assert [row[:2] for row in inventory] == expected_elements
    assert {row[4:] for row in inventory} == {FIRST_VERSION}
    assert original.read(model.DIM_CALENDAR).count() == 100_001


def test_layers_are_queryable_through_catalog(spark, original):
    earliest_row = spark.sql(
        "SELECT * FROM golden_dwh.view_temperatures ORDER BY date"
    ).first()
    date_values = ("1763", date(1763, 1, 1), -6_532_272_000, 1763, 1, 1, 1)
    station_values = ("AA000000001", 10.5, -20.25, 100.0, "HILL TOP", "Alphaland")
    assert tuple(earliest_row) == (*date_values, *station_values, -51, -36, -43)
    assert spark.table("golden_stage.observations").count() == 25
    assert spark.table("golden_mart.flat_temperatures").count() == 12


def test_reports_run_on_the_staging_namespace(spark, original):
    report_df = load_report(spark, f"catalog:{original.namespace('stage')}").filter(
        "staged_rows > 0"
    )
    assert collect_sorted_rows(report_df) == [
        ("1763", True, 2, 1, "loaded"),
        ("2020", True, 23, 11, "loaded"),
    ]


def test_mart_is_partitioned_compressed_and_sorted_by_date(original):
    files = list_data_files(original.table(model.MART).folder)
    assert {file.parent.name for file in files} == {"year=1763", "year=2020"}
    for file in map(pq.ParquetFile, files):
        dates = file.read()["date"].to_pylist()
        assert dates == sorted(dates)
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize("multiline", [False, True])
def test_files_with_rejected_lines_are_read_once(
    warehouse, deliver, monkeypatch, multiline
):
    delivery = deliver(
        golden.make_delivery_with_line("2020.csv", '"made up to be refused')
    )
    original_store = Workspace.store

    def store_and_delete_source_files(*args):
        stored_df = original_store(*args)
        for file in Path(delivery.folder).iterdir():
            file.unlink()
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_and_delete_source_files)
    staged_counts = stage_years(
        warehouse, replace(delivery, multiline=multiline), [1763, 2020]
    )
    assert staged_counts == {1763: 2, 2020: 23}
    quarantined_df = warehouse.read(model.REJECTED_OBSERVATIONS)
    assert collect_sorted_rows(quarantined_df, "file_year", "reason") == [
        (2020, "quote")
    ]


def test_dimension_load_is_idempotent_with_duplicates_and_nulls(
    spark, warehouse, awkward
):
    def load_and_snapshot_dimensions():
        load_places(warehouse, *read_tables(spark, awkward, "stations", "countries"))
        specs = (model.DIM_COUNTRIES, model.DIM_STATIONS)
        return repr([collect_sorted_rows(warehouse.read(spec)) for spec in specs])

    assert load_and_snapshot_dimensions() == load_and_snapshot_dimensions()


def test_fact_load_stays_within_spark_job_limit(spark, data_dir):
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    fact_temperatures(spark, f"{data_dir}/sf0.001").collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group)) <= 30


def test_load_log_records_row_counts_per_year(original):
    log_df = original.read(LOAD_LOG).filter("year IS NOT NULL")
    assert collect_sorted_rows(log_df, "step", "year", "row_count") == [
        ("loaded", 1763, 1),
        ("loaded", 2020, 11),
        ("staged", 1763, 2),
        ("staged", 2020, 23),
    ]


@pytest.mark.parametrize("fault", INVALID_LINE_CASES)
def test_strict_load_raises_on_invalid_line_and_writes_nothing(loaded, deliver, fault):
    file_name, line, _, reason = fault
    files_before = list_data_files(loaded.root)
    with pytest.raises(IntegrityError, match=reason):
        full_load(
            loaded,
            deliver(golden.make_delivery_with_line(file_name, line)),
            strict=True,
        )
    assert list_data_files(loaded.root) == files_before


def test_reload_quarantines_invalid_lines_and_drops_removed_year(
    original, loaded, deliver
):
    files = {
        name: text for name, text in golden.DELIVERY_FILES.items() if name != "1763.csv"
    }
    for file_name, line, _, _ in INVALID_LINE_CASES:
        files[file_name] += line + "\n"
    mart_df = full_load(loaded, deliver(files))
    assert collect_sorted_rows(mart_df) == collect_sorted_rows(
        original.read(model.MART).filter("year = 2020")
    )
    assert loaded.table(model.STAGED_OBSERVATIONS).partitions() == {"2020"}
    for quarantine in {
        table.name: table for _, _, table, _ in INVALID_LINE_CASES
    }.values():
        reasons = sorted(
            (reason,)
            for _, _, table, reason in INVALID_LINE_CASES
            if table is quarantine
        )
        assert collect_sorted_rows(loaded.read(quarantine), "reason") == reasons


def test_full_load_resumes_after_interruption_at_each_layer(
    original, warehouse, deliver
):
    delivery = deliver(golden.DELIVERY_FILES)
    staged_files = None
    for step in ("load_dimensions", "load_facts", "publish_mart"):
        with stopping_at(loads, step, after=True):
            full_load(warehouse, delivery, run_id="stopped")
        staged_files = staged_files or list_data_files(f"{warehouse.root}/stage")
        warehouse = replace(warehouse, prefix=f"restart_{uuid4().hex}_")
    mart_df = full_load(warehouse, delivery, run_id="stopped")
    assert collect_sorted_rows(mart_df) == collect_sorted_rows(
        original.read(model.MART)
    )
    assert collect_sorted_rows(warehouse.read(model.FACTS)) == golden.EXPECTED_FACTS
    assert list_data_files(f"{warehouse.root}/stage") == staged_files


def test_missing_year_file_raises(loaded, deliver):
    for job in (full_load, backfill, stage_years):
        with pytest.raises(FileNotFoundError, match="1999.csv"):
            job(loaded, deliver(golden.DELIVERY_FILES), [1763, 1999])


def test_backfill_overwrites_only_requested_years_with_new_ids(loaded, deliver):
    unaffected_files = list_data_files(f"{loaded.table(model.FACTS).folder}/year=2020")
    unaffected_files |= list_data_files(
        f"{loaded.table(model.STAGED_OBSERVATIONS).folder}/file_year=2020"
    )
    backfill(
        loaded,
        deliver(
            golden.make_delivery_with_line(
                "1763.csv", "BB000000001,17630102,TAVG,4,,,,"
            )
        ),
        [1763],
    )
    assert collect_sorted_rows(loaded.read(model.FACTS)) == [
        *golden.EXPECTED_FACTS[1:],
        (13, *golden.EXPECTED_FACTS[0][1:]),
        (14, 3, "1763", 17630102, 4, 4, 4),
    ]
    assert unaffected_files and unaffected_files <= list_data_files(loaded.root)


def test_interrupted_backfill_resumes_from_incomplete_year(loaded, deliver):
    delivery = deliver(golden.DELIVERY_FILES)
    with stopping_at(loads, "load_facts", call=2, after=True):
        backfill(loaded, delivery, run_id="again", years_per_step=1)
    completed_files = list_data_files(f"{loaded.table(model.FACTS).folder}/year=1763")
    backfill(loaded, delivery, run_id="again", years_per_step=1)
    facts = collect_sorted_rows(loaded.read(model.FACTS))
    assert sorted(fact[1:] for fact in facts) == sorted(
        fact[1:] for fact in golden.EXPECTED_FACTS
    )
    assert len({fact[0] for fact in facts}) == len(facts)
    assert completed_files <= list_data_files(loaded.root)
    assert loaded.read(LOAD_LOG).filter("run_id = 'again'").count() == 4


def test_facts_are_validated_against_stored_calendar(spark, loaded, configure):
    configure(LAST_DAY_CONF_KEY, "2030-01-01")
    out_of_range_df = make_source_df(
        spark,
        "observations",
        [make_reading("AA000000001", date(2025, 1, 1), "TMAX", 1)],
    )
    with pytest.raises(IntegrityError, match="outside the calendar"):
        load_facts(loaded, out_of_range_df, [2025])
    load_calendar(loaded)
    assert load_facts(loaded, out_of_range_df, [2025]) == {2025: 1}
