"""Task count scales with archive size regardless of session settings. All data is synthetic."""

from datetime import date

import pytest

from skyledger import scratch, session
from skyledger.plans.models import flags
from skyledger.plans.warehouse.staging import stage_columnar
from skyledger.reports import discover_reports
from skyledger.sources import folders
from skyledger.sources.inputs import read_table
from tests.comparison import assert_same_rows
from tests.samples import date_range, make_reading, station

REPORTS = discover_reports()
NUM_TASKS = 24


@pytest.fixture
def archive(inputs):
    station_ids = [f"AA{index:09}" for index in range(100)]
    observations = [
        make_reading(station_id, day, "TMAX", (index + 1) * day.toordinal() % 401)
        for day in date_range(date(2020, 6, 1), 200)
        for index, station_id in enumerate(station_ids)
        if (index + day.day) % 9
    ]
    countries = [{"code": "AA", "name": "Alphaland"}]
    return inputs(
        observations=observations,
        stations=list(map(station, station_ids)),
        countries=countries,
    )


@pytest.fixture
def roomy(spark, archive, monkeypatch):
    """Return a session configured with large partition sizes.

    Size thresholds are patched so the archive counts as large enough for `NUM_TASKS` tasks.
    """
    bytes_per_task = folders.size(spark, f"{archive}/observations.parquet") // NUM_TASKS
    monkeypatch.setattr(session, "LARGE_ARCHIVE_BYTES", bytes_per_task)
    monkeypatch.setattr(session, "ARCHIVE_BYTES_PER_TASK", bytes_per_task)
    monkeypatch.setattr(session, "ARCHIVE_BYTES_PER_PARTITION", bytes_per_task // 2)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    isolated_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    isolated_spark.conf.set("spark.sql.files.openCostInBytes", "1")
    isolated_spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
    )
    return isolated_spark


def test_flag_model_scan_uses_more_tasks_than_cores(spark, roomy, archive, monkeypatch):
    expected = REPORTS["quality_flag_model"](spark, archive).toArrow()
    scan_dfs, original_through = [], scratch._through

    def spy_through(*args):
        scan_dfs.append(original_through(*args))
        return scan_dfs[-1]

    monkeypatch.setattr(scratch, "_through", spy_through)
    assert_same_rows(REPORTS["quality_flag_model"](roomy, archive).toArrow(), expected)
    scan_dfs.append(read_table(roomy, archive, "observations"))
    assert min(df.rdd.getNumPartitions() for df in scan_dfs) >= NUM_TASKS


def test_flag_scores_are_independent_of_date_bucket_size(spark, awkward, monkeypatch):
    def compute_scores(bucket_days):
        monkeypatch.setattr(flags, "STRETCH_DAYS", bucket_days)
        return flags.quality_flag_model(spark, awkward).toArrow()

    assert_same_rows(compute_scores(7), compute_scores(1_000_000))


def test_mart_sort_uses_more_tasks_than_cores(spark, roomy, archive):
    expected_df, actual_df = (
        REPORTS["mart_date_range"](s, archive) for s in (spark, roomy)
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())
    assert len(actual_df.inputFiles()) >= NUM_TASKS


def test_catalog_table_gap_fill_uses_more_tasks_than_cores(
    spark, roomy, archive, warehouse
):
    stage_columnar(warehouse, read_table(spark, archive, "observations"))
    filled_df = REPORTS["fill_short_gaps"](
        roomy, f"catalog:{warehouse.namespace('stage')}"
    )
    assert_same_rows(
        filled_df.toArrow(), REPORTS["fill_short_gaps"](spark, archive).toArrow()
    )
    assert filled_df.rdd.getNumPartitions() >= NUM_TASKS
