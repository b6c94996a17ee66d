"""Interpolate monthly anomalies onto a global grid by kriging with a fitted covariance model."""

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import EARTH_RADIUS_M, cell_centre, distance_m
from skyledger.plans.models.fields import (
    get_cell_centres,
    compute_cell_products,
    read_fields,
)
from skyledger.plans.spatial.grids import CELL_DEGREES
from skyledger.schemas import DATE, DOUBLE, record

logger = logging.getLogger(__name__)

FIELD_DEGREES = 10
DISTANCE_BIN_M = 250_000
RANGES_M = np.geomspace(100_000, 5_000_000, 60)
MIN_NUGGET_SHARE = 0.05

FIELD_SCHEMA = record(
    month_start=DATE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    anomaly=DOUBLE,
    standard_error=DOUBLE,
)


class Covariance(NamedTuple):
    """Exponential covariance model with a global (`shared`) variance and a per-cell `nugget`."""

    shared: float
    sill: float
    range_m: float
    nugget: float

    def at(self, distance: np.ndarray) -> np.ndarray:
        """Return the covariance of the underlying field between points `distance` metres apart."""
        return self.shared + self.sill * np.exp(-distance / self.range_m)


def fit_covariance(fields: DataFrame) -> Covariance:
    """Fit an exponential model to the empirical covariance of cell pairs, binned by distance."""
    coord_cols = ["latitude", "longitude", "other_latitude", "other_longitude"]
    centres = [
        *cell_centre("first", CELL_DEGREES),
        *cell_centre("second", CELL_DEGREES),
    ]
    bins = (
        compute_cell_products(fields)
        .withColumns(dict(zip(coord_cols, centres)))
        .withColumn("distance", distance_m(*coord_cols))
        .groupBy(F.ceil(F.col("distance") / DISTANCE_BIN_M))
        .agg(
            F.sum(F.col("distance") * F.col("months")) / F.sum("months"),
            F.sum("product") / F.sum("months"),
            F.sum("months"),
        )
    )
    _, distance, covariance, months = (
        np.array(sorted(bins.collect()), dtype=float).reshape(-1, 4).T
    )
    variance = max(covariance[0], 1e-6) if len(covariance) else 1.0
    # Weight by inverse distance: short-distance bins have few pairs but dominate the interpolation.
    distance, covariance, weight = (
        distance[1:],
        covariance[1:],
        np.sqrt(months[1:]) / distance[1:],
    )

    def fit_for_range(range_m: float) -> Covariance:
        design = np.column_stack([np.ones(len(distance)), np.exp(-distance / range_m)])
        coeffs = np.linalg.lstsq(design * weight[:, None], covariance * weight)[0].clip(
            min=0
        )
        coeffs *= min(1, (1 - MIN_NUGGET_SHARE) * variance / max(coeffs.sum(), 1e-12))
        return Covariance(
            *coeffs.tolist(), float(range_m), float(variance - coeffs.sum())
        )

    def compute_loss(model: Covariance) -> float:
        return np.linalg.norm((model.at(distance) - covariance) * weight)

    return min(map(fit_for_range, RANGES_M), key=compute_loss)


def krige(
    fields: DataFrame, covariance: Covariance, degrees: int = FIELD_DEGREES
) -> DataFrame:
    """Estimate the anomaly and its `standard_error` for every global grid cell and month.

    Far from any observation, the estimate reverts to the month's global level and the error grows
    to a cell's full variability. A month with no anomalies is zero everywhere, with that error.
    """
    sources = get_cell_centres(CELL_DEGREES)
    targets = get_cell_centres(degrees)
    variance = covariance.shared + covariance.sill + covariance.nugget

    def krige_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = np.unique(np.concatenate(batch["cells"].to_list()))
            source_cov = covariance.at(
                _compute_pairwise_distances(sources[cells], sources[cells])
            )
            source_cov += covariance.nugget * np.eye(len(cells))
            cross_cov = covariance.at(
                _compute_pairwise_distances(sources[cells], targets)
            )
            estimates, explained_variance = [], []
            for observed_cells, anomalies in zip(batch["cells"], batch["anomalies"]):
                rows = np.searchsorted(cells, observed_cells)
                weights = np.linalg.solve(
                    source_cov[np.ix_(rows, rows)], cross_cov[rows]
                )
                estimates.append(anomalies @ weights)
                explained_variance.append((weights * cross_cov[rows]).sum(axis=0))
            yield pd.DataFrame(
                {
                    "month_start": batch["month_start"].repeat(len(targets)),
                    "latitude": np.tile(targets[:, 0], len(batch)),
                    "longitude": np.tile(targets[:, 1], len(batch)),
                    "anomaly": np.concatenate(estimates),
                    "standard_error": np.sqrt(
                        variance - np.concatenate(explained_variance)
                    ),
                }
            )

    return fields.mapInPandas(krige_batches, FIELD_SCHEMA)


def kriged_anomaly_field(
    spark: SparkSession, folder: str, degrees: int = FIELD_DEGREES
) -> DataFrame:
    """Fit a spatial covariance model and interpolate each month's global anomaly field."""
    fields = read_fields(spark, folder)
    covariance = fit_covariance(fields)
    logger.info("kriging with %s", covariance)
    return krige(fields, covariance, degrees)


def _to_unit_vectors(coords: np.ndarray) -> np.ndarray:
    latitude, longitude = np.radians(coords).T
    cos_lat = np.cos(latitude)
    return np.column_stack(
        [cos_lat * np.cos(longitude), cos_lat * np.sin(longitude), np.sin(latitude)]
    )


def _compute_pairwise_distances(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return EARTH_RADIUS_M * np.arccos(
        np.clip(_to_unit_vectors(sources) @ _to_unit_vectors(targets).T, -1, 1)
    )
