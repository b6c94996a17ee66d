"""Query plan tests: predicate pushdown, column pruning, shuffle counts and no quadratic joins."""

import re
from datetime import date

import pytest

from skyledger.plans.climate.regions import summarize_country_days
from skyledger.plans.definitions import load_report_sql
from skyledger.plans.warehouse import model
from skyledger.reports import discover_reports
from skyledger.schemas import LAYOUTS
from skyledger.sources.csv_lines import LineFormat
from skyledger.sources.inputs import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.samples import collect_sorted_rows

REPORTS = discover_reports()
# The JVM does not JIT-compile methods above this size, which makes a scan several times slower.
MAX_JIT_METHOD_BYTES = 8000

SHUFFLE_COUNTS = {
    "pivot_daily_elements": 1,
    "annual_climate_indices": 2,
    "daily_normals": 2,
    "fill_short_gaps": 2,
    "heat_waves": 2,
    "precipitation_summary": 2,
    "record_breaking_days": 2,
    "reporting_gaps": 2,
    "rolling_temperatures": 2,
    "station_completeness": 2,
    "station_monthly_summary": 2,
    "stuck_sensor_runs": 2,
    "temperature_consistency": 2,
    "latitude_band_climate": 2,
    "degree_days": 3,
    "monthly_anomalies": 3,
    "monthly_normals": 3,
}


@pytest.fixture
def explain(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "10000")

    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(("name", "shuffles"), SHUFFLE_COUNTS.items())
def test_report_runs_in_jvm_with_expected_shuffle_count(
    spark, awkward, explain, name, shuffles
):
    plan = explain(REPORTS[name](spark, awkward))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search(
        "Python|Pandas|SinglePartition|Cartesian|NestedLoop|SortAggregate", plan
    )
    (scan,) = [line for line in plan.splitlines() if "observations.parquet" in line]
    assert "IsNull(q_flag)" in scan and "obs_time" not in scan


def test_rank_limit_is_applied_before_country_shuffle(spark, awkward, explain):
    plan = explain(REPORTS["country_extremes"](spark, awkward))
    assert plan.count("Exchange hashpartitioning") == 2
    assert re.search("WindowGroupLimit.*Partial", plan)
    assert re.search("BroadcastHashJoin.*LeftAnti", plan)


def test_date_filter_is_pushed_down_to_mart_scan(original, explain):
    summary_df = summarize_country_days(
        original.read(model.MART), date(2019, 12, 31), date(2019, 12, 31)
    )
    assert "GreaterThanOrEqual(date,2019-12-31)" in explain(summary_df)
    assert collect_sorted_rows(summary_df) == [
        ("Beta, Republic of", date(2019, 12, 31), 1, 1, 7.0, 7, 7)
    ]


def test_codegen_methods_stay_below_jit_size_limit(spark, awkward, explain, configure):
    configure("spark.sql.adaptive.enabled", "false")
    lines_df = read_table(spark, awkward, "observation_lines")
    parsed_dfs = [LineFormat(layout).parse(lines_df) for layout in LAYOUTS.values()]
    for df in [*parsed_dfs, REPORTS["compact_view"](spark, awkward)]:
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize("name", ["nearest_stations", "copied_months"])
def test_results_match_sql_with_auto_broadcast_disabled(
    spark, awkward, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    expected = run_sql(load_report_sql(REPORTS[name]), awkward)
    assert_same_rows(REPORTS[name](spark, awkward).toArrow(), expected)
