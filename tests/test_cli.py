"""End-to-end tests for the CLI, from loading source files to generating reports."""

import pyarrow.parquet as pq
import pytest

from skyledger.cli import STREAMS, main, parse_years
from skyledger.plans.warehouse import model
from tests import golden
from tests.failures import list_data_files
from tests.samples import write_files


@pytest.fixture
def run(spark, warehouse):
    return lambda *args: main(["--prefix", warehouse.prefix, *map(str, args)], spark)


def test_parse_years_supports_lists_and_ranges():
    assert parse_years("1750,1763-1765") == [1750, 1763, 1764, 1765]


def test_reports_are_listed_with_descriptions(capsys):
    assert main(["reports"]) == 0
    assert "heat_waves: Find runs" in capsys.readouterr().out


def test_load_then_export_and_report(run, warehouse, tmp_path):
    files = {
        name.replace("stations", "sites"): text
        for name, text in golden.DELIVERY_FILES.items()
    }
    delivery_dir = write_files(tmp_path / "delivery", files)
    assert run("load", delivery_dir, warehouse.root) == 1
    assert (
        run("load", delivery_dir, warehouse.root, "--file", "stations=sites.csv") == 0
    )

    assert run("export", warehouse.root, tmp_path / "csv") == 0
    assert (
        sum(file.read_text().count("\n") for file in list_data_files(tmp_path / "csv"))
        == 12
    )
    staging_dir = f"{warehouse.root}/stage"
    output_dir = tmp_path / "report"
    assert run("report", "load_report", staging_dir, "--output", output_dir) == 0
    assert sum(pq.read_table(output_dir)["fact_rows"].to_pylist()) == 12


def test_backfill_then_publish(run, loaded, tmp_path):
    delivery_dir = write_files(
        tmp_path / "delivery", {"1999.csv": "AA000000001,19990101,TMAX,1,,,,\n"}
    )
    assert (
        run("backfill", delivery_dir, loaded.root, "--years", "1999", "--strict") == 0
    )
    assert run("publish", loaded.root, "--years", "1999") == 0
    assert loaded.read(model.MART).count() == 13


def test_verify_detects_missing_station(run, loaded, caplog):
    assert run("verify", loaded.root) == 0
    stations = loaded.table(model.DIM_STATIONS)
    stations.rewrite(stations.read().filter("id <> 3"))
    assert run("verify", loaded.root) == 1
    assert "fact_temperatures.station_id is not in dim_stations" in caplog.text


@pytest.mark.parametrize("command", ["correct", "admit"])
def test_empty_feed_leaves_fact_files_unchanged(run, loaded, inputs, command):
    fact_files = list_data_files(loaded.table(model.FACTS).folder)
    assert run(command, inputs(), loaded.root) == 0
    assert list_data_files(loaded.table(model.FACTS).folder) == fact_files


@pytest.mark.parametrize("job", STREAMS)
def test_stream_terminates_on_empty_landing_directory(run, loaded, tmp_path, job):
    assert run("stream", job, write_files(tmp_path / "landing", {}), loaded.root) == 0
