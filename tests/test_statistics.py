"""Check iterative and fitted statistics against brute force, and estimates against exact values."""

import math
import random
from collections import defaultdict
from datetime import date
from fractions import Fraction
from statistics import fmean, pvariance

import numpy as np
import pytest

from skyledger.plans.audit import estimates
from skyledger.plans.climate import normals, trends
from skyledger.plans.definitions import prepend_shared_relations
from skyledger.plans.models import geography
from tests.comparison import run_sql
from tests.samples import (
    date_range,
    make_source_df,
    make_month_of_daily_means,
    make_reading,
    collect_sorted_rows,
    station,
)


def run_sql_grouped(input_dir, sql, keys=1):
    """Run SQL and group by the first `keys` columns, collecting the other columns as tuples."""
    groups = defaultdict(list)
    for row in zip(
        *run_sql(prepend_shared_relations(sql), input_dir).to_pydict().values()
    ):
        groups[row[:keys]].append(row[keys:])
    return groups


def assert_close(result_df, expected):
    actual = collect_sorted_rows(result_df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sorted(expected)):
        assert expected_row == tuple(
            (
                pytest.approx(value, abs=1e-7, rel=1e-12)
                if isinstance(value, float)
                else value
            )
            for value in actual_row
        )


def reference_sigma_clip(values):
    retained, iterations = [Fraction(value) for value in values], 0
    while True:
        mean, variance = sum(retained) / len(retained), pvariance(retained)
        inliers = [
            value
            for value in retained
            if (value - mean) ** 2 <= Fraction(49, 4) * variance
        ]
        if len(inliers) == len(retained):
            return (
                len(retained),
                len(values) - len(retained),
                iterations,
                float(mean),
                math.sqrt(variance),
            )
        retained, iterations = inliers, iterations + 1


def test_clipped_climatology(spark, any_tables):
    sql = "SELECT id, element, month(date), value FROM readings WHERE element IN ('TMIN', 'TMAX')"
    groups = run_sql_grouped(any_tables, sql, keys=3)
    expected = [
        (*key, *reference_sigma_clip([value for value, in group]))
        for key, group in groups.items()
    ]
    assert_close(normals.clipped_climatology(spark, any_tables), expected)


def test_clipping_keeps_boundary_values_and_runs_to_convergence(spark, inputs):
    samples = {
        "limit": [7] * 49 + [18] * 4,
        "ladder": [0] * 40 + [5**power for power in range(13)],
    }
    january_days = date_range(date(2000, 1, 1), 31) + date_range(date(2001, 1, 1), 31)
    rows = [
        make_reading(station_id, day, "TMIN", v)
        for station_id in samples
        for day, v in zip(january_days, samples[station_id])
    ]
    result_df = normals.clipped_climatology(spark, inputs(observations=rows))
    assert collect_sorted_rows(result_df, "id", "kept", "rounds") == [
        ("ladder", 40, 13),
        ("limit", 53, 0),
    ]


def reference_segments(series):
    values = [value for _, value in series]

    def sum_of_squares(segment):
        return np.var(segment) * len(segment)

    splits = range(6, len(values) - 5)
    gains = {
        split: sum_of_squares(values)
        - sum_of_squares(values[:split])
        - sum_of_squares(values[split:])
        for split in splits
    }
    if gains:
        split = min(
            split for split in splits if gains[split] >= max(gains.values()) - 1e-6
        )
        if gains[split] > max(1, 10 * np.var(values)):
            return reference_segments(series[:split]) + reference_segments(
                series[split:]
            )
    return [(series[0][0], series[-1][0], len(series), fmean(values))]


def expected_segments(input_dir):
    sql = """SELECT id, month_start,
                    mean_tavg - avg(mean_tavg) OVER (PARTITION BY id, month(month_start))
             FROM monthly"""
    anomalies = run_sql_grouped(input_dir, sql)
    return [
        (*key, *segment)
        for key in anomalies
        for segment in reference_segments(sorted(anomalies[key]))
    ]


def test_series_breakpoints(spark, any_tables):
    assert_close(
        trends.series_breakpoints(spark, any_tables), expected_segments(any_tables)
    )


def test_breakpoint_detection_recurses_on_both_sides_of_split(spark, inputs):
    levels = [0] * 20 + [30] * 20 + [200] * 20 + [170] * 20
    rows = [
        row
        for n, level in enumerate(levels)
        for row in make_month_of_daily_means("A", 1900 + n, 1, level)
    ]
    input_dir = inputs(observations=rows)
    assert [segment[3] for segment in expected_segments(input_dir)] == [20] * 4
    assert_close(
        trends.series_breakpoints(spark, input_dir), expected_segments(input_dir)
    )


def expected_country_series(input_dir):
    sql = "SELECT left(id, 2), month(month_start), id, year(month_start), mean_tavg FROM monthly"
    expected = []
    for (country, month), means in run_sql_grouped(input_dir, sql, keys=2).items():
        ids, years = (sorted({mean[i] for mean in means}) for i in (0, 1))
        design = [
            [label in (station_id, year) for label in (*years, *ids)]
            for station_id, year, _ in means
        ]
        year_effects = dict(
            zip(
                years,
                np.linalg.lstsq(np.array(design, float), [m[2] for m in means])[0],
            )
        )
        for year in years:
            connected_years = {year}
            for _ in ids:
                connected_ids = {
                    station_id
                    for station_id, other_year, _ in means
                    if other_year in connected_years
                }
                connected_years = {
                    other_year
                    for station_id, other_year, _ in means
                    if station_id in connected_ids
                }
            anomaly = year_effects[year] - fmean(
                year_effects[other_year] for other_year in connected_years
            )
            station_count = sum(other_year == year for _, other_year, _ in means)
            expected.append(
                (
                    country,
                    date(year, month, 1),
                    station_count,
                    len(connected_years),
                    anomaly,
                )
            )
    return expected


def test_country_series_fit(spark, any_tables):
    assert_close(
        trends.country_series_fit(spark, any_tables),
        expected_country_series(any_tables),
    )


def test_country_series_fits_long_overlap_chain_across_arrow_batches(
    spark, inputs, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(8)
    rows = [
        row
        for start_year in (*range(1900, 1960, 2), 1980, 1981)
        for year in range(start_year, start_year + 3)
        for row in make_month_of_daily_means(
            f"AA{start_year}", year, 7, rng.gauss(start_year % 97, 10)
        )
    ]
    input_dir = inputs(
        observations=rows + make_month_of_daily_means("AA0", 2000, 7, 55)
    )
    expected = expected_country_series(input_dir)
    assert {row[3] for row in expected} == {61, 4, 1}
    assert_close(trends.country_series_fit(spark, input_dir), expected)


def reference_least_squares(design, target):
    coefficients = np.linalg.lstsq(design, target)[0]
    return coefficients, np.sqrt(np.mean((design @ coefficients - target) ** 2))


def test_seasonal_cycle_fit(spark, any_tables):
    sql = "SELECT id, month(date), dayofyear(date), tavg FROM plausible_means"
    expected = []
    for key, daily_rows in run_sql_grouped(any_tables, sql).items():
        months, days_of_year, means = np.array(daily_rows).T
        if len(set(months)) == 12:
            angle = 2 * np.pi * days_of_year / 365.25
            coefficients, rmse = reference_least_squares(
                np.column_stack([angle**0, np.cos(angle), np.sin(angle)]), means
            )
            expected.append(
                (
                    *key,
                    len(daily_rows),
                    *coefficients,
                    np.hypot(*coefficients[1:]),
                    rmse,
                )
            )
    assert_close(normals.seasonal_cycle_fit(spark, any_tables), expected)


def test_constant_series_has_zero_amplitude_and_rmse(spark, inputs):
    rows = [
        make_reading("A", date(2000, month, 9), "TAVG", 577) for month in range(1, 13)
    ]
    assert_close(
        normals.seasonal_cycle_fit(spark, inputs(observations=rows)),
        [("A", 12, 577, 0, 0, 0, 0)],
    )


def test_lapse_rate_model(spark, any_tables):
    sql = """SELECT month(date), latitude, elevation / 1000, avg(tavg)
             FROM plausible_means
             JOIN (SELECT * FROM stations
                   WHERE latitude BETWEEN -90 AND 90 AND elevation BETWEEN -500 AND 9000
                   QUALIFY row_number() OVER (PARTITION BY id ORDER BY latitude, elevation) = 1
                  ) USING (id)
             GROUP BY id, month(date), latitude, elevation"""
    expected = []
    for key, points in run_sql_grouped(any_tables, sql).items():
        latitude, elevation_km, means = np.array(points).T
        design = np.column_stack([elevation_km**0, elevation_km, latitude, latitude**2])
        coefficients, rmse = reference_least_squares(design, means)
        if len(points) >= 5:
            fit = (
                (*coefficients, rmse)
                if np.linalg.matrix_rank(design) == 4
                else [None] * 5
            )
            expected.append((*key, len(points), *fit))
    assert_close(geography.lapse_rate_model(spark, any_tables), expected)


def test_lapse_rate_is_exact_in_narrow_latitude_band_and_null_if_rank_deficient(
    spark, inputs
):
    elevations = [0, 500, 2000, 250, 1000, 750]
    sites_by_month = {
        1: [
            (60 + n / 8, elevation, 100 - 0.06 * elevation + n + n * n)
            for n, elevation in enumerate(elevations)
        ],
        2: [(60.1 + n % 2, elevation, n) for n, elevation in enumerate(elevations)],
        3: [(60.1 + n, 333.3, n) for n in range(6)],
        4: [(60.1 + n, elevations[n], n) for n in range(4)],
    }
    points = [
        (f"S{month}{n}", month, *site)
        for month in sites_by_month
        for n, site in enumerate(sites_by_month[month])
    ]
    input_dir = inputs(
        stations=[
            station(station_id, latitude, elevation=elevation)
            for station_id, _, latitude, elevation, _ in points
        ],
        observations=[
            make_reading(station_id, date(2000, month, 1), "TAVG", round(tavg))
            for station_id, month, *_, tavg in points
        ],
    )
    exact_fit = (1, 6, 100 - 480 + 64 * 3600, -60, 8 - 64 * 120, 64, 0)
    rank_deficient_fits = [(month, 6, *[None] * 5) for month in (2, 3)]
    assert_close(
        geography.lapse_rate_model(spark, input_dir), [exact_fit, *rank_deficient_fits]
    )


def test_approx_station_counts_are_within_five_percent(spark, any_tables):
    sql = """SELECT element, file_year // 10 * 10 AS decade, count(DISTINCT id),
                    count(DISTINCT (id, date))
             FROM observations
             WHERE id IS NOT NULL AND date IS NOT NULL AND element IS NOT NULL
             GROUP BY element, ROLLUP (decade)"""
    exact = run_sql_grouped(any_tables, sql, keys=2)
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            estimates.approx_station_counts(spark, any_tables)
        )
    }
    assert estimated.keys() == exact.keys()
    for key, (counts,) in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05, abs=2)


def test_sketches_can_be_rebuilt_for_single_year(spark, warehouse):
    def make_observations_df(*station_days):
        return make_source_df(
            spark,
            "observations",
            [
                make_reading(station_id, day, "TMAX", 1)
                for station_id, day in station_days
            ],
        )

    estimates.write_yearly_sketches(
        warehouse, make_observations_df(("", date(1999, 1, 1)), ("B", date(2000, 1, 1)))
    )
    estimates.write_yearly_sketches(
        warehouse,
        make_observations_df(("", date(2000, 1, 1)), ("", date(2000, 1, 2))),
        [2000],
    )
    counts = collect_sorted_rows(estimates.estimate_counts_from_sketches(warehouse))
    assert counts == [("TMAX", None, 1, 3), ("TMAX", 1990, 1, 1), ("TMAX", 2000, 1, 2)]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, any_tables):
    sql = """SELECT left(id, 2), element, month(date), value
             FROM readings WHERE element IN ('TMIN', 'TMAX', 'TAVG')"""
    groups = run_sql_grouped(any_tables, sql, keys=3)
    result = collect_sorted_rows(
        estimates.approx_temperature_quantiles(spark, any_tables)
    )
    assert [row[:4] for row in result] == sorted(
        (*key, len(group)) for key, group in groups.items()
    )
    for row in result:
        values = np.sort(groups[row[:3]], axis=None)
        for quantile, estimate in zip(estimates.QUANTILES.values(), row[4:]):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.002 * len(values) + 1
            )
        assert list(row[4:]) == sorted(row[4:])
