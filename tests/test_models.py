"""Tests for trained models, using held-out rows and synthetic series with known ground truth."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.functions.geo import grid_cell
from skyledger.operators.reshape import union_all
from skyledger.plans.models import fields, geography, homogenization, kriging
from skyledger.plans.models.daily_mean import train_daily_mean
from skyledger.plans.models.flags import train_flag_model
from skyledger.plans.models.forecast import train_forecast
from skyledger.plans.models.homogenization import homogenized_series
from skyledger.plans.models.modes import TOLERANCE, factorize, extract_leading_modes
from skyledger.plans.series import get_station_positions, read_observations
from skyledger.plans.spatial.grids import CELL_DEGREES
from skyledger.schemas import DATE, DOUBLE, STRING, record
from skyledger.scratch import materialize
from skyledger.sources.inputs import create_literal_df
from tests.samples import (
    make_source_df,
    make_month_of_daily_means,
    make_reading,
    collect_sorted_rows,
    station,
)

MONTHS = [date(year, month, 1) for year in range(2000, 2010) for month in range(1, 13)]


@pytest.fixture(scope="module")
def observations(spark, data_dir):
    return read_observations(spark, f"{data_dir}/sf0.01")


def update_where(df, condition, column, value):
    return df.withColumn(
        column, F.when(F.expr(condition), value).otherwise(F.col(column))
    )


def test_daily_mean_outperforms_midpoint_without_data_leakage(observations):
    trained = train_daily_mean(observations)
    test_pdf = trained.predictions.where("split = 'test'").toArrow().to_pandas()
    assert trained.scores["model_mae"] == pytest.approx(
        (test_pdf.predicted - test_pdf.tavg).abs().mean()
    )
    assert trained.scores["model_mae"] < 0.85 * trained.scores["midpoint_mae"]
    perturbed_df = update_where(
        observations, "element = 'TAVG' AND date % 5 = 0", "value", 0
    )
    assert train_daily_mean(perturbed_df).model.weights == pytest.approx(
        trained.model.weights
    )


def test_forecast_outperforms_persistence_without_lookahead(observations):
    trained = train_forecast(observations)
    assert trained.scores["model_rmse"] < 0.95 * trained.scores["persistence_rmse"]
    retrained = train_forecast(
        update_where(observations, "date >= 20210601", "value", 0)
    )
    before, after = (
        dict(
            result.predictions.where("date = '2021-06-01'")
            .select("id", "predicted")
            .collect()
        )
        for result in (trained, retrained)
    )
    assert before and before == pytest.approx(
        {station_id: after[station_id] for station_id in before}
    )


def test_flag_model_has_high_auc_without_label_leakage(observations):
    trained = train_flag_model(observations)
    test_pdf = trained.predictions.where("split = 'test'").toArrow().to_pandas()
    n_flagged = test_pdf.flagged.sum()
    n_unflagged = (~test_pdf.flagged).sum()
    auc = (
        test_pdf.score.rank()[test_pdf.flagged].sum() - n_flagged * (n_flagged + 1) / 2
    ) / (n_flagged * n_unflagged)
    assert trained.scores["area_under_roc"] == pytest.approx(auc) and auc > 0.9
    assert test_pdf.score.between(0, 1).all()
    perturbed_df = update_where(observations, "date % 5 = 0", "q_flag", "X")
    assert train_flag_model(perturbed_df).model == trained.model


def test_models_fall_back_without_training_data(spark):
    extremes = {date(2021, 3, 4): (-8, 5), date(2021, 3, 5): (10, 20)}
    rows = [
        make_reading("A", day, *pair)
        for day in extremes
        for pair in zip(("TMIN", "TMAX"), extremes[day])
    ]
    observations = make_source_df(spark, "observations", rows)
    assert collect_sorted_rows(
        train_daily_mean(observations).predictions, "predicted"
    ) == [(-1.5,), (15.0,)]
    assert collect_sorted_rows(
        train_forecast(observations).predictions, "previous", "predicted"
    ) == [(-1, -1.0)]
    untrained = train_flag_model(observations.where("date % 5 = 0"))
    assert collect_sorted_rows(untrained.predictions, "score") == [(0.5,), (0.5,)]


def make_profiles_df(spark, vectors):
    rows = [
        (f"S{index:03}", list(map(float, vector)))
        for index, vector in enumerate(vectors)
    ]
    return create_literal_df(spark, rows, record(id=STRING, profile=ArrayType(DOUBLE)))


@pytest.mark.parametrize("distinct", [1, 3, 60])
def test_zone_clustering_converges_to_local_optimum(spark, warehouse, distinct):
    vectors = np.tile(np.random.default_rng(1).normal(0, 50, (distinct, 12)), (2, 1))
    result = collect_sorted_rows(
        geography.cluster_profiles(warehouse, make_profiles_df(spark, vectors))
    )
    _, annual_means, zones, distances = map(np.array, zip(*result))
    centroids = np.array(
        [
            centroid
            for _, centroid in collect_sorted_rows(
                warehouse.read(geography.ZONE_CENTRES)
            )
        ]
    )
    assert set(zones) == set(range(min(distinct, 8)))
    assert centroids == pytest.approx(
        np.array([vectors[zones == zone].mean(0) for zone in sorted(set(zones))])
    )
    distance_matrix = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert (distance_matrix.argmin(axis=1) == zones).all()
    assert distances == pytest.approx(distance_matrix.min(axis=1))
    assert annual_means == pytest.approx(vectors.mean(1))


def test_empty_cluster_is_reseeded(spark):
    profiles_df = make_profiles_df(spark, [[level] * 12 for level in (0, 1, 10, 30)])
    centroids = geography.refine_centres(
        profiles_df, [[0.0] * 12, [0.0] * 12, [900.0] * 12], zones=3
    )
    assert [centroid[0] for centroid in centroids] == [0.5, 10, 30]


def test_homogenization_corrects_breakpoints_and_preserves_climate_signal(
    spark, inputs
):
    rng = np.random.default_rng(2)
    time = np.arange(len(MONTHS))
    climate = rng.normal(0, 15, len(time)) + 0.2 * time + 25 * (time >= 60)
    truth = {
        f"AA{n}": climate
        + (80 + 4 * n) * np.cos(time * np.pi / 6)
        + rng.normal(9 * n, 2, len(time))
        for n in range(6)
    }
    truth["FAR"] = climate
    biases = {"AA0": -18 * (time < 40) + 12 * (time < 85), "AA1": 7 * (time < 72)}
    stations = [station(f"AA{n}", 50 + n / 10, elevation=5.0) for n in range(6)]
    move = stations[1] | {
        "elevation": 90.0,
        "change_id": 1,
        "effective_date": date(2005, 12, 27),
    }
    observations = [
        row
        for station_id, means in truth.items()
        for month, mean in zip(MONTHS, means + biases.get(station_id, 0))
        for row in make_month_of_daily_means(station_id, month.year, month.month, mean)
    ]
    result_df = homogenized_series(
        spark,
        inputs(observations=observations, stations=stations, station_changes=[move]),
    )

    breakpoints = collect_sorted_rows(
        result_df.where("shift <> 0"), "id", "month_start", "documented"
    )
    assert breakpoints == [
        ("AA0", MONTHS[40], False),
        ("AA0", MONTHS[85], False),
        ("AA1", MONTHS[72], True),
    ]
    adjusted = [
        row[2]
        for row in collect_sorted_rows(result_df, "id", "month_start", "adjusted_tavg")
    ]
    assert adjusted == pytest.approx(np.concatenate(list(truth.values())), abs=1.5)


def make_monthly_df(spark, series_by_id, months=MONTHS):
    rows = [
        (station_id, *pair)
        for station_id, means in series_by_id.items()
        for pair in zip(months, means)
    ]
    return create_literal_df(
        spark, rows, record(id=STRING, month_start=DATE, mean_tavg=DOUBLE)
    )


def make_empty_moves_df(spark):
    return create_literal_df(spark, [], record(id=STRING, moved_on=DATE))


def test_best_correlated_partner_is_selected_despite_many_closer_stations(spark):
    rng = np.random.default_rng(5)
    signal = rng.normal(0, 20, len(MONTHS))
    means = {f"near{n}": signal + rng.normal(0, 15, len(MONTHS)) for n in range(300)}
    stations = [
        station(station_id, 50 + n / 1000) for n, station_id in enumerate(means)
    ]
    stations += [station("own", 50.0), station("twin", 58.0), station("beyond", 59.5)]
    means |= dict.fromkeys(["own", "twin", "beyond"], signal)
    records_df = homogenization.build_station_records(
        make_monthly_df(spark, means), make_empty_moves_df(spark)
    )
    positions_df = get_station_positions(make_source_df(spark, "stations", stations))
    partners_df = homogenization.choose_partners(
        records_df, positions_df, 1_000_000
    ).where("id = 'own'")
    partner_ids = {row.neighbour_id for row in partners_df.collect()}
    assert len(partner_ids) == homogenization.MAX_PARTNERS
    assert "twin" in partner_ids and "beyond" not in partner_ids


def test_homogenization_converges_to_fixed_point(spark, data_dir, monkeypatch):
    original_revise = homogenization.revise
    extra_pass_revision_counts = []

    def revise_with_extra_pass(state_df, partners_df):
        result_df = materialize(original_revise(state_df, partners_df))
        if result_df.where("revised").isEmpty():
            extra_pass_df = original_revise(
                result_df.withColumn("revised", F.lit(True)), partners_df
            )
            extra_pass_revision_counts.append(extra_pass_df.where("revised").count())
        return result_df

    monkeypatch.setattr(homogenization, "revise", revise_with_extra_pass)
    assert (
        not homogenized_series(spark, f"{data_dir}/sf0.01")
        .where("shift <> 0")
        .isEmpty()
    )
    assert extra_pass_revision_counts == [0]


def test_short_and_old_series_contribute_and_fields_cover_every_month(spark):
    months = [date(year, month, 1) for year in (1900, 1901) for month in range(1, 13)]
    signal = np.random.default_rng(6).normal(0, 10, 12)
    truth = np.concatenate([signal, -signal])
    climate = truth + 80 * np.cos(np.arange(24) * np.pi / 6)
    # No station covers the same calendar month twice, but each series overlaps the next.
    station_dfs = [
        make_monthly_df(
            spark,
            {f"S{start}": climate[start : start + 10] + 9 * start},
            months[start:],
        )
        for start in (0, 7, 14)
    ]
    station_dfs.append(make_monthly_df(spark, {"alone": [5.0]}, [date(1800, 1, 1)]))
    stations = [station("S0"), station("S7"), station("S14"), station("alone", -40.0)]
    anomalies_df = fields.fit_joint_anomalies(
        union_all(station_dfs), make_source_df(spark, "stations", stations)
    )
    isolated, *connected = (
        row[1] for row in collect_sorted_rows(anomalies_df, "month_start", "anomaly")
    )
    assert isolated is None and connected == pytest.approx(truth)

    kriged_df = kriging.krige(
        fields.build_monthly_fields(anomalies_df), kriging.Covariance(9, 12, 1e6, 4), 30
    )
    assert kriged_df.count() == 25 * 6 * 12
    unobserved_df = kriged_df.where("year(month_start) = 1800").select(
        "anomaly", "standard_error"
    )
    assert collect_sorted_rows(unobserved_df.distinct()) == [(0, 5)]


def fields_of(spark, coords, anomalies, observed_mask):
    rows = [
        (*coords[n], date(2000 + month // 12, month % 12 + 1, 1), anomalies[month, n])
        for month, n in zip(*np.nonzero(observed_mask))
    ]
    schema = record(latitude=DOUBLE, longitude=DOUBLE, month_start=DATE, anomaly=DOUBLE)
    cell = grid_cell("latitude", "longitude", CELL_DEGREES)
    return fields.build_monthly_fields(
        create_literal_df(spark, rows, schema).withColumn("cell", cell)
    )


def test_modes_are_recovered_when_most_cell_pairs_never_overlap(spark):
    rng = np.random.default_rng(7)
    coords = np.array(
        [(lat, lon + 2.5) for lat in (-2.5, 2.5) for lon in range(-180, 180, 10)]
    )
    patterns = np.array(
        [30 * np.sign(coords[:, 0]), 25 * np.cos(np.radians(coords[:, 1]))]
    )
    truth = rng.normal(size=(3000, 2)) @ patterns
    months_since_start = (
        np.arange(3000)[:, None] - rng.permutation(72) * 3000 // 72
    ) % 3000
    observed_df = fields_of(
        spark, coords, truth + rng.normal(0, 3, truth.shape), months_since_start < 600
    )
    products_pdf = fields.compute_cell_products(observed_df).toArrow().to_pandas()
    assert len(products_pdf) < 0.45 * 72 * 73 / 2
    loadings = factorize(products_pdf, 2).loadings
    assert all(
        abs(np.corrcoef(loadings[:, mode], patterns[mode])[0, 1]) > 0.95
        for mode in range(2)
    )


def test_factorization_converges_or_raises(spark, data_dir, monkeypatch):
    observed_df = fields.read_fields(spark, f"{data_dir}/sf0.01")
    products_pdf = fields.compute_cell_products(observed_df).toArrow().to_pandas()
    default_fit, strict_fit = (
        factorize(products_pdf, 4, TOLERANCE / factor) for factor in (1, 100)
    )
    assert default_fit.loadings == pytest.approx(strict_fit.loadings, abs=0.01)
    monkeypatch.setattr("skyledger.plans.models.modes.MOST_STEPS", 2)
    with pytest.raises(ArithmeticError, match="did not settle"):
        factorize(products_pdf, 4)


def test_modes_recover_synthetic_patterns_with_missing_data(spark):
    rng = np.random.default_rng(3)
    coords = np.array(
        [
            (lat + 2.5, lon + 2.5)
            for lat in (-50, -20, 15, 45)
            for lon in range(-180, 180, 30)
        ]
    )
    patterns = np.array(
        [30 * np.sign(coords[:, 0]), 20 * np.cos(np.radians(coords[:, 1]))]
    )
    amplitudes = rng.normal(size=(len(MONTHS), 2))
    truth = amplitudes @ patterns
    observed_mask = rng.random(truth.shape) < 0.6
    observed_mask[:60, :6] = observed_mask[60:, -6:] = False
    modes_df = extract_leading_modes(
        fields_of(spark, coords, truth + rng.normal(0, 3, truth.shape), observed_mask),
        2,
    )

    def collect_part(name, *sort_columns):
        rows = collect_sorted_rows(
            modes_df.where(F.col("part") == name), "mode", *sort_columns, "value"
        )
        return np.array([row[-1] for row in rows]).reshape(2, -1)

    loadings = collect_part("pattern", "latitude", "longitude")
    series = collect_part("series", "month_start")
    for mode in range(2):
        assert abs(np.corrcoef(loadings[mode], patterns[mode])[0, 1]) > 0.97
        assert abs(np.corrcoef(series[mode], amplitudes[:, mode])[0, 1]) > 0.97
    assert np.std((series.T @ loadings - truth)[~observed_mask]) < 0.2 * truth.std()
    first_share, second_share = (
        row[1]
        for row in collect_sorted_rows(
            modes_df.select("mode", "variance_share").distinct()
        )
    )
    assert first_share > second_share > 0 and 0.9 < first_share + second_share <= 1


def test_kriging_recovers_range_and_has_calibrated_standard_errors(spark):
    rng = np.random.default_rng(4)
    longitudes = [*range(140, 180, 5), *range(-180, -140, 5)]
    coords = np.array(
        [(lat + 2.5, lon + 2.5) for lat in range(0, 40, 5) for lon in longitudes]
    )
    lat_rad, lon_rad = np.radians(coords).T
    cosines = np.outer(np.cos(lat_rad), np.cos(lat_rad)) * np.cos(
        lon_rad - lon_rad[:, None]
    )
    distances_km = 6371 * np.arccos(
        np.clip(cosines + np.outer(np.sin(lat_rad), np.sin(lat_rad)), -1, 1)
    )
    covariance = 400 * np.exp(-distances_km / 1500) + 40 * np.eye(len(coords))
    truth = rng.multivariate_normal(np.zeros(len(coords)), covariance, len(MONTHS))
    observed_mask = rng.random(truth.shape) < 0.5
    observed_df = fields_of(spark, coords, truth, observed_mask)
    model = kriging.fit_covariance(observed_df)
    assert model.range_m == pytest.approx(1_500_000, rel=0.3)

    kriged_pdf = kriging.krige(observed_df, model, degrees=5).toArrow().to_pandas()
    assert len(kriged_pdf) == len(MONTHS) * 36 * 72
    cells_pdf = kriged_pdf.set_index(["month_start", "latitude", "longitude"])
    held_out_pdf = cells_pdf.loc[
        [(MONTHS[month], *coords[n]) for month, n in zip(*np.nonzero(~observed_mask))]
    ]
    residuals = held_out_pdf.anomaly - truth[~observed_mask]
    assert residuals.std() < 0.7 * truth.std()
    assert (residuals / held_out_pdf.standard_error).std() == pytest.approx(1, abs=0.1)
    assert (
        kriged_pdf.standard_error[kriged_pdf.latitude < -60].min()
        > held_out_pdf.standard_error.max()
    )
