"""Tests for report thresholds and boundary conditions against hand-computed results."""

from datetime import date

import pytest

from skyledger.reports import discover_reports
from tests.samples import change, date_range, make_reading, collect_sorted_rows, station

REPORTS = discover_reports()


@pytest.fixture
def report(spark, inputs):
    def run_report(name, observations, **tables):
        return collect_sorted_rows(
            REPORTS[name](spark, inputs(observations=observations, **tables))
        )

    return run_report


def daily(element, start_date, values, station_id="A", **overrides):
    dated_values = zip(date_range(start_date, len(values)), values)
    return [
        make_reading(station_id, day, element, value, **overrides)
        for day, value in dated_values
    ]


def make_summer_readings(station_id, start_date, hot_values):
    """Add `hot_values` to four baseline summers at 200, so warmer days exceed the 90th percentile."""
    years = range(2017, 2021)
    baseline = (
        daily("TMAX", date(year, 6, 1), [200] * 61, station_id) for year in years
    )
    return [row for summer in baseline for row in summer] + daily(
        "TMAX", start_date, hot_values, station_id
    )


def test_heat_wave_spans_months_and_requires_three_days_above_threshold(report):
    readings = make_summer_readings(
        "A", date(2020, 6, 29), [201, 230, 210, 200, 250, 250]
    )
    assert report("heat_waves", readings) == [
        ("A", date(2020, 6, 29), date(2020, 7, 1), 3, 230, 41)
    ]


def test_heat_event_merges_overlapping_waves_transitively(report):
    # At the equator, 1.7 degrees is 189 km. D's wave starts the day after C's ends.
    waves = {
        "A": (179.0, 1),
        "B": (-179.3, 3),
        "C": (-177.6, 5),
        "D": (-177.6, 8),
        "E": (None, 1),
    }
    stations = [
        station(station_id, 0.0, longitude)
        for station_id, (longitude, _) in waves.items()
    ]
    readings = [
        row
        for station_id, (_, day) in waves.items()
        for row in make_summer_readings(
            station_id, date(2020, 7, day), [210, 210, 200 + day]
        )
    ]
    assert report("regional_heat_events", readings, stations=stations) == [
        (
            date(2020, 7, 1),
            "A",
            date(2020, 7, 7),
            3,
            3,
            9,
            69,
            210,
            date(2020, 7, 3),
            2,
        ),
        (
            date(2020, 7, 1),
            "E",
            date(2020, 7, 3),
            1,
            1,
            3,
            21,
            210,
            date(2020, 7, 1),
            1,
        ),
        (
            date(2020, 7, 8),
            "D",
            date(2020, 7, 10),
            1,
            1,
            3,
            28,
            210,
            date(2020, 7, 8),
            1,
        ),
    ]


def test_degree_days_accumulate_beyond_base_and_reset_each_year(report):
    readings = daily("TAVG", date(2019, 12, 31), [90, 180, 100])
    readings += daily("TAVG", date(2020, 2, 1), [181])
    assert report("degree_days", readings) == [
        ("A", date(2019, 12, 1), 1, 90, 0, 0, 90, 0, 0),
        ("A", date(2020, 1, 1), 2, 80, 0, 80, 80, 0, 80),
        ("A", date(2020, 2, 1), 1, 0, 1, 81, 80, 1, 161),
    ]


def test_climate_index_thresholds_are_exclusive(report):
    readings = daily("TMIN", date(2020, 1, 1), [-1, 0, 200, 201])
    readings += daily("TMAX", date(2020, 1, 1), [-1, 0, 250, 251, 7])
    assert report("annual_climate_indices", readings) == [
        ("A", 2020, 4, 5, 1, 1, 1, 1, 25.0)
    ]


def test_frost_free_season_splits_at_midsummer_in_each_hemisphere(report):
    stations = [station("N", 0.0), station("S", -0.1)]
    readings = daily("TMIN", date(2020, 6, 30), [-1, 0, -1], "N")
    readings += daily("TMIN", date(2020, 12, 31), [-1, -1], "S")
    readings += daily("TMIN", date(2021, 7, 1), [-1], "S")
    assert report("frost_free_season", readings, stations=stations) == [
        ("N", 2020, 3, date(2020, 6, 30), date(2020, 7, 2), 1),
        ("S", 2020, 2, date(2020, 12, 31), date(2021, 1, 1), 0),
        ("S", 2021, 1, date(2021, 7, 1), None, None),
    ]


def test_record_breaking_days_exclude_ties(report):
    maxima = {2004: 10, 2008: 10, 2012: 9, 2016: 11}
    readings = [
        make_reading("A", date(year, 2, 29), "TMAX", value)
        for year, value in maxima.items()
    ]
    readings.append(make_reading("A", date(2005, 3, 1), "TMAX", 99))
    assert report("record_breaking_days", readings) == [
        ("A", "TMAX", date(2016, 2, 29), 11, 10, date(2004, 2, 29), 3)
    ]


def test_each_staged_row_has_exactly_one_outcome(report):
    valid_row = make_reading("AA1", date(2020, 1, 1), "TMAX", 5)
    overrides = [
        {"value": 4},
        {"q_flag": ""},
        {"element": "PRCP"},
        {"id": "AA2"},
        {"id": "ZZ1"},
    ]
    overrides += [{"date": 20200230}, {"date": 20200102, "value": None}]
    tables = {
        "stations": [station("AA1"), station("ZZ1")],
        "countries": [{"code": "AA"}],
    }
    outcomes = "bad_date flagged null_value other_element superseded unknown_country unknown_station"
    assert report(
        "load_attrition",
        [valid_row, *(valid_row | override for override in overrides)],
        **tables,
    ) == [(2020, outcome, 1, 0.125) for outcome in [*outcomes.split(), "used"]]


def test_missing_day_breaks_dry_spell_and_five_day_window(report):
    readings = daily("PRCP", date(2020, 1, 1), [10, 9, 0, 0, 0, None, 0, 50, -1])
    assert report("precipitation_summary", readings) == [
        ("A", 2020, 7, 69, 2, 50, 19, 4)
    ]


def test_drought_index_assigns_average_rank_to_tied_years(report):
    precipitation = zip(range(2001, 2006), [1, 2, 2, 3, 4])
    readings = [
        row
        for year, value in precipitation
        for row in daily("PRCP", date(year, 1, 1), [value] * 80)
    ]
    assert report("drought_index", readings) == [
        ("A", date(2001, 3, 1), 1.0, 5, 10.0, "severe"),
        ("A", date(2002, 3, 1), 2.0, 5, 40.0, None),
        ("A", date(2003, 3, 1), 2.0, 5, 40.0, None),
        ("A", date(2004, 3, 1), 3.0, 5, 70.0, None),
        ("A", date(2005, 3, 1), 4.0, 5, 90.0, None),
    ]


def test_northern_snow_season_ends_on_june_30(report):
    readings = daily("SNWD", date(2020, 6, 29), [0, 7, 3])
    readings += daily("SNOW", date(2020, 6, 30), [8, 0])
    assert report("snow_seasons", readings, stations=[station("A")]) == [
        ("A", 2019, 2, 8, 1, 7, 1, date(2020, 6, 30), date(2020, 6, 30)),
        ("A", 2020, 1, 0, 0, 3, 1, date(2020, 7, 1), date(2020, 7, 1)),
    ]


def test_refiled_days_ignore_duplicates_within_a_file(report):
    readings = daily("TAVG", date(2019, 12, 30), [1, 2]) * 2
    readings += daily("TAVG", date(2019, 12, 31), [5], file_year=2020)
    assert report("refiled_days", readings) == [
        ("A", date(2019, 12, 31), 2, 2019, 2020, 2, 5)
    ]


def test_source_bias_is_relative_to_mean_of_other_sources(report):
    values_by_source = {"X": [10, 7, 1], "Y": [4, 7], "Z": [4]}
    start_date = date(2020, 1, 1)
    readings = [
        row
        for source, values in values_by_source.items()
        for row in daily("TMAX", start_date, values, s_flag=source)
    ]
    assert report("source_bias", readings) == [
        ("X", "TMAX", 2, 3.0, 3.0, 1),
        ("Y", "TMAX", 2, -1.5, 1.5, 0),
        ("Z", "TMAX", 1, -3.0, 3.0, 0),
    ]


def test_observation_time_uses_monthly_mode_with_earliest_as_tiebreaker(report):
    times_by_month = {
        1: ["1700", "0700"],
        2: ["0700", "0760", "0760"],
        4: ["2400", "2400", "0700"],
    }
    readings = [
        make_reading("A", date(2020, month, day), "TMAX", 1, obs_time=obs_time)
        for month, obs_times in times_by_month.items()
        for day, obs_time in enumerate(obs_times, 1)
    ]
    assert report("observation_times", readings) == [
        ("A", date(2020, 1, 1), "0700", None, None),
        ("A", date(2020, 4, 1), "2400", "0700", date(2020, 2, 1)),
    ]


def test_station_moves_ignore_sentinel_elevation(report):
    changes = [
        station(
            "A", 0.0, elevation=-999.9, change_id=1, effective_date=date(2000, 1, 1)
        ),
        station("A", 1.0, elevation=30.0, change_id=2, effective_date=date(2001, 1, 1)),
    ]
    tables = {
        "stations": [station("A", 0.0, elevation=10.0)],
        "station_changes": changes,
    }
    assert report("station_moves", [], **tables) == [
        ("A", date(2001, 1, 1), 111_195, 20.0)
    ]


def test_screened_day_is_imputed_from_valid_readings(report):
    readings = daily("TMAX", date(2020, 1, 1), [50] * 7) + daily(
        "TMIN", date(2020, 1, 1), [10, 60]
    )
    screened = report("screened_temperatures", readings)
    assert [row[2:] for row in screened[:3]] == [
        (10, 10, 10, 1, False, True, False, False),
        (None, None, None, 2, True, True, False, False),
        (None, None, None, 1, False, True, False, False),
    ]


def test_revisions_include_only_changes_visible_in_mart(report):
    readings = daily("TMAX", date(2020, 1, 1), [1, 2, 3, 4], "AA1")
    updated_readings = daily("TMAX", date(2020, 1, 1), [1, 9, None, 40_000, 5], "AA1")
    changes = [
        change(change_id, 0, "update", row)
        for change_id, row in enumerate(updated_readings)
    ]
    tables = {"stations": [station("AA1")] * 2, "countries": [{"code": "AA"}]}
    assert report(
        "mart_revisions", readings, observation_changes=changes, **tables
    ) == [
        (2020, "AA1", "2020-01-02", "revised", 2, 2, 2, 9, 9, 9),
        (2020, "AA1", "2020-01-03", "removed", 3, 3, 3, None, None, None),
        (2020, "AA1", "2020-01-04", "removed", 4, 4, 4, None, None, None),
        (2020, "AA1", "2020-01-05", "added", None, None, None, 5, 5, 5),
    ]
