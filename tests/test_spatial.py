"""Tests comparing proximity searches and connected components with brute-force results."""

import random
from datetime import date

import pytest

from skyledger.operators import spatial
from skyledger.operators.components import connected_components
from skyledger.plans.definitions import load_report_sql
from skyledger.plans.series import get_station_positions
from skyledger.plans.spatial import correlation, outliers, sites
from skyledger.schemas import INT, record
from skyledger.sources.inputs import create_literal_df
from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    date_range,
    make_source_df,
    make_reading,
    collect_sorted_rows,
    station,
)


def make_station_cluster(rng, prefix, count, latitude, longitude, stddev_degrees):
    """Generate synthetic stations around a point, clamping latitude and wrapping longitude."""
    return [
        station(
            f"{prefix}{i}",
            max(-90.0, min(90.0, latitude + rng.gauss(0, stddev_degrees))),
            (longitude + rng.gauss(0, stddev_degrees) + 180) % 360 - 180,
        )
        for i in range(count)
    ]


def assert_equals_sql(spark, report, input_dir, **options):
    expected = run_sql(load_report_sql(report), input_dir)
    assert_same_rows(report(spark, input_dir, **options).toArrow(), expected)
    return expected


@pytest.mark.parametrize(
    "report", [sites.nearest_stations, sites.colocated_station_groups]
)
def test_report_matches_sql_in_dense_and_sparse_regions(
    spark, inputs, monkeypatch, report
):
    monkeypatch.setattr(spatial, "PROBES_PER_TILE", 5)
    rng = random.Random(3)
    stations = [
        *make_station_cluster(rng, "same", 150, 0, 0, 0),
        *make_station_cluster(rng, "metres", 60, 0, 0, 0.00001),
        *make_station_cluster(rng, "line", 150, -20, 180, 0.04),
        *make_station_cluster(rng, "pole", 40, 90, 0, 0.02),
        *make_station_cluster(rng, "region", 100, 45, 90, 3),
        *make_station_cluster(rng, "world", 30, 0, 0, 70),
    ]
    assert_equals_sql(spark, report, inputs(stations=stations))


@pytest.mark.parametrize("count", [1, 2, 6, 7])
def test_nearest_stations_finds_distant_neighbours_in_sparse_network(
    spark, inputs, count
):
    positions = [(0, 0), (0, 180), (90, 0), (-90, 0), (0, 90), (0, -90), (1, 1)][:count]
    stations = [station(f"S{i}", *position) for i, position in enumerate(positions)]
    result = assert_equals_sql(spark, sites.nearest_stations, inputs(stations=stations))
    assert result.num_rows == count * min(count - 1, 5)


def test_proximity_edge_count_is_not_quadratic(spark):
    stations_df = make_source_df(
        spark,
        "stations",
        make_station_cluster(random.Random(4), "S", 1000, 30, 30, 0.002),
    )
    assert (
        spatial.find_proximity_edges(get_station_positions(stations_df), 1000).count()
        < 20_000
    )


def test_salting_splits_skewed_cell_and_joins_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(spatial, "PROBES_PER_TILE", 10)
    positions_df = get_station_positions(
        make_source_df(
            spark,
            "stations",
            make_station_cluster(random.Random(8), "S", 100, 30, 30, 0.01),
        )
    )
    probes_df, candidates_df = spatial.salt_skewed_keys(
        *[positions_df.selectExpr("*", "0 AS cell")] * 2, ["cell"]
    )
    pairs_per_tile = dict(
        probes_df.join(candidates_df, ["cell", "tile"])
        .groupBy("tile")
        .count()
        .collect()
    )
    assert len(pairs_per_tile) == 10 and sum(pairs_per_tile.values()) == 100 * 100


@pytest.mark.parametrize("probes_per_tile", [20, 1000])
def test_dense_cluster_prefilter_retains_outliers(
    spark, inputs, monkeypatch, probes_per_tile
):
    monkeypatch.setattr(spatial, "PROBES_PER_TILE", probes_per_tile)
    rng = random.Random(5)
    stations = [
        *make_station_cluster(rng, "same", 30, 0, 180, 0),
        *make_station_cluster(rng, "valley", 120, 0, 180, 0.1),
        *make_station_cluster(rng, "peak", 90, 0.4, 180, 0.1),
    ]
    observations = [
        make_reading(
            station_row["id"],
            day,
            "TMAX",
            rng.choice([0, 1, 10, 50, 100, 101, 10 * day.day]) - peak_offset,
        )
        for day in date_range(date(2020, 1, 15), 8)
        for station_row in stations
        for peak_offset in [100 * (day.day % 3) * station_row["id"].startswith("peak")]
    ]
    input_dir = inputs(stations=stations, observations=observations)
    assert (
        assert_equals_sql(
            spark, outliers.neighbour_outliers, input_dir, crowd=2
        ).num_rows
        > 50
    )


def test_correlation_of_a_constant_series_is_null(spark, inputs):
    observations = [
        make_reading(station_id, day, "TAVG", value)
        for i, day in enumerate(date_range(date(2020, 1, 1), 31))
        for station_id, value in {"A": i * 3, "B": i**2, "C": -(i**2)}.items()
    ]
    input_dir = inputs(
        stations=[station(station_id) for station_id in "ABC"],
        observations=observations,
    )
    result = collect_sorted_rows(correlation.neighbour_correlation(spark, input_dir))
    anticorrelation = pytest.approx(-1)
    assert result == [
        ("A", "B", 0, 30, None),
        ("A", "C", 0, 30, None),
        ("B", "C", 0, 30, anticorrelation),
    ]


@pytest.mark.parametrize("stations_per_tile", [7, 1000])
def test_each_pair_in_dense_cluster_is_correlated_once(
    spark, inputs, stations_per_tile
):
    rng = random.Random(7)
    stations = [
        *make_station_cluster(rng, "same", 20, 0, 180, 0),
        *make_station_cluster(rng, "région", 40, 0, 180, 0.4),
    ]
    observations = [
        make_reading(
            station_row["id"],
            day,
            "TAVG",
            rng.choice([*range(-50, 50), -(2**31), 2**31 - 1]),
        )
        for day in date_range(date(2020, 11, 25), 70)
        for station_row in stations
        if rng.random() < 0.85
    ]
    input_dir = inputs(stations=stations, observations=observations)
    report = correlation.neighbour_correlation
    result = assert_equals_sql(
        spark, report, input_dir, stations_per_tile=stations_per_tile
    )
    assert result.num_rows > 300


def test_correlation_of_large_constant_differences_is_null(spark, inputs):
    observations = [
        make_reading(station_id, day, "TAVG", value)
        for i, day in enumerate(date_range(date(2020, 10, 1), 141))
        for station_id, value in {"A": (i % 3 - 1) * 2_147_483_629, "B": i**2}.items()
        if i % 3
    ]
    input_dir = inputs(
        stations=[station(station_id) for station_id in "AB"], observations=observations
    )
    assert collect_sorted_rows(correlation.neighbour_correlation(spark, input_dir)) == [
        ("A", "B", 0, 47, None)
    ]


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((399, leaf) for leaf in range(300, 400))]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(150)]
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    components_df = connected_components(
        create_literal_df(spark, edges, record(a=INT, b=INT))
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
