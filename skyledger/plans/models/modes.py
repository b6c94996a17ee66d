"""Compute the leading modes (empirical orthogonal functions) of incomplete monthly anomaly fields.

The spatial patterns come from the covariance matrix of grid cells, whose size is fixed by the grid.
Their time series are then estimated from the cells observed in each month.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.reshape import union_all
from skyledger.plans.models.fields import (
    get_cell_centres,
    compute_cell_products,
    read_fields,
)
from skyledger.plans.spatial.grids import CELL_DEGREES
from skyledger.schemas import DATE, DOUBLE, INT, STRING, record
from skyledger.sources.inputs import create_literal_df

NUM_MODES = 4
# Number of overlapping months at which the covariance of two cells gets a weight of 0.5.
HALF_WEIGHT_MONTHS = 12
# Regularization: the trace penalty, as a fraction of the sampling noise, and the ridge weight.
SHRINKAGE = 0.5
RIDGE = 0.003
TOLERANCE = 1e-4
# The error decays geometrically and reaches machine precision well before this iteration limit.
MOST_STEPS = 5_000
MIN_NOISE_SHARE = 0.01

CELL_CENTRES = get_cell_centres(CELL_DEGREES)
SQRT_AREA_WEIGHTS = np.sqrt(np.cos(np.radians(CELL_CENTRES[:, 0])))

MODE_COLUMNS = {"mode": INT, "variance_share": DOUBLE, "part": STRING}
PATTERN_SCHEMA = record(**MODE_COLUMNS, latitude=DOUBLE, longitude=DOUBLE, value=DOUBLE)
SERIES_SCHEMA = record(**MODE_COLUMNS, month_start=DATE, value=DOUBLE)


class Factors(NamedTuple):
    """Area-weighted `loadings` by cell and mode, variance `shares` by mode and per-cell `noise`."""

    cells: np.ndarray
    loadings: np.ndarray
    shares: np.ndarray
    noise: float


def extract_leading_modes(
    fields: DataFrame, num_modes: int = NUM_MODES, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the patterns (`part` is pattern) and time series (`part` is series) of the modes.

    A month's anomaly in a cell is approximated by the sum over modes of series times pattern.
    Patterns are in tenths of a degree and orthogonal under area weighting; series have
    approximately unit variance.
    """
    products = compute_cell_products(fields).toArrow().to_pandas()
    cells, loadings, shares, noise = factorize(products, num_modes, tolerance)

    def fit_amplitudes(observed_cells: np.ndarray, anomalies: np.ndarray) -> np.ndarray:
        """Fit one month's mode amplitudes, shrinking toward zero when few cells are observed."""
        basis = loadings[np.searchsorted(cells, observed_cells)]
        gram = basis.T @ basis + noise * np.eye(len(shares))
        return np.linalg.solve(
            gram, basis.T @ (anomalies * SQRT_AREA_WEIGHTS[observed_cells])
        )

    def project_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (mode + 1, shares[mode], "series", month, amplitude)
                for month, observed_cells, anomalies in batch.itertuples(index=False)
                for mode, amplitude in enumerate(
                    fit_amplitudes(observed_cells, anomalies)
                )
            ]
            yield pd.DataFrame(rows, columns=SERIES_SCHEMA.names)

    pattern_rows = (
        (
            mode + 1,
            share,
            "pattern",
            *CELL_CENTRES[cell],
            loading / SQRT_AREA_WEIGHTS[cell],
        )
        for mode, share in enumerate(shares)
        for cell, loading in zip(cells, loadings[:, mode])
    )
    patterns = create_literal_df(fields.sparkSession, pattern_rows, PATTERN_SCHEMA)
    modes = union_all([patterns, fields.mapInPandas(project_batches, SERIES_SCHEMA)])
    return modes.select(*MODE_COLUMNS, "latitude", "longitude", "month_start", "value")


def anomaly_modes(
    spark: SparkSession, folder: str, num_modes: int = NUM_MODES
) -> DataFrame:
    """Extract the leading spatial patterns of monthly anomalies, with their time series."""
    return extract_leading_modes(read_fields(spark, folder), num_modes)


def factorize(
    products: pd.DataFrame, num_modes: int, tolerance: float = TOLERANCE
) -> Factors:
    """Find the leading modes of the incomplete covariance matrix from `compute_cell_products`."""
    cells, rows = np.unique(products["first"], return_inverse=True)
    cols = np.searchsorted(cells, products["second"])
    sample_cov, months = np.zeros((2, len(cells), len(cells)))
    months[rows, cols] = months[cols, rows] = products["months"]
    sample_cov[rows, cols] = sample_cov[cols, rows] = (
        products["product"] / products["months"]
    )
    sample_cov *= np.outer(SQRT_AREA_WEIGHTS[cells], SQRT_AREA_WEIGHTS[cells])
    weights = months / (months + HALF_WEIGHT_MONTHS)

    # Estimate the size of the weighted matrix's eigenvalues due to sampling noise alone.
    sampling_var = (
        weights**2
        * np.outer(sample_cov.diagonal(), sample_cov.diagonal())
        / months.clip(min=1)
    )
    noise_level = np.sqrt(sampling_var.sum() / max(len(cells), 1))
    completed_cov = _complete_covariance_matrix(
        sample_cov, weights, SHRINKAGE * noise_level, tolerance
    )
    eigvals, eigvecs = (
        arr[..., ::-1][..., :num_modes] for arr in np.linalg.eigh(completed_cov)
    )

    total_var = max(np.trace(sample_cov), eigvals.sum()) or 1.0
    is_significant = eigvals > tolerance * total_var
    eigvals = eigvals[is_significant]
    eigvecs = eigvecs[:, is_significant]
    loadings = eigvecs * np.where(eigvecs.sum(axis=0) < 0, -1, 1) * np.sqrt(eigvals)
    noise = max(total_var - eigvals.sum(), MIN_NOISE_SHARE * total_var) / max(
        len(cells), 1
    )
    return Factors(cells, loadings, eigvals / total_var, noise)


def _complete_covariance_matrix(
    sample_cov: np.ndarray, weights: np.ndarray, penalty: float, tolerance: float
) -> np.ndarray:
    """Impute the covariances of cells that were rarely or never observed together.

    The result is the covariance matrix that minimizes the weighted squared error, plus `penalty`
    times its trace (favouring low rank), plus a ridge term. The problem is strictly convex, so the
    solution is unique regardless of initialization, and the last step bounds the distance to it.
    It is solved by accelerated projected gradient descent, to within `tolerance` relative to the
    norm of `sample_cov`.
    """
    estimate = lookahead = np.zeros_like(sample_cov)
    step_size = 1 / (1 + RIDGE)
    momentum = (1 - np.sqrt(step_size * RIDGE)) / (1 + np.sqrt(step_size * RIDGE))
    convergence_threshold = (
        tolerance * np.linalg.norm(sample_cov) * step_size * RIDGE / 2
    )
    for _ in range(MOST_STEPS):
        eigvals, eigvecs = np.linalg.eigh(
            step_size * (lookahead + weights * (sample_cov - lookahead))
        )
        updated = (eigvecs * (eigvals - step_size * penalty).clip(min=0)) @ eigvecs.T
        if np.linalg.norm(updated - lookahead) <= convergence_threshold:
            return updated
        restart_momentum = np.vdot(lookahead - updated, updated - estimate) > 0
        lookahead = (
            updated if restart_momentum else updated + momentum * (updated - estimate)
        )
        estimate = updated
    raise ArithmeticError(
        f"the covariance did not settle to {tolerance} in {MOST_STEPS} steps"
    )
