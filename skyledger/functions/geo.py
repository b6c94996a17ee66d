"""Geospatial distance and grid functions using a spherical Earth model."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def distance_m(
    lat_col: str, lon_col: str, other_lat_col: str, other_lon_col: str
) -> Column:
    """Return the haversine distance between two points, rounded to the nearest metre."""
    lat_term = F.sin(F.radians(F.col(other_lat_col) - F.col(lat_col)) / 2)
    lon_term = F.sin(F.radians(F.col(other_lon_col) - F.col(lon_col)) / 2)
    cos_lats = F.cos(F.radians(lat_col)) * F.cos(F.radians(other_lat_col))
    # For antipodal points, floating-point error can push the asin argument above 1.
    half_angle = F.nanvl(
        F.asin(F.sqrt(lat_term * lat_term + cos_lats * lon_term * lon_term)),
        F.lit(math.pi / 2),
    )
    return F.floor(2 * EARTH_RADIUS_M * half_angle + 0.5)


def distances_m(origin: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute `distance_m` in NumPy, from a (latitude, longitude) pair to each row of `points`."""
    lat_term, lon_term = np.sin(np.radians(points - origin) / 2).T
    cos_lats = np.cos(np.radians(origin[0])) * np.cos(np.radians(points[:, 0]))
    half_angle = np.arcsin(
        np.sqrt(np.minimum(lat_term * lat_term + cos_lats * lon_term * lon_term, 1))
    )
    return np.floor(2 * EARTH_RADIUS_M * half_angle + 0.5)


def to_cartesian(lat_col: str, lon_col: str) -> dict[str, Column]:
    """Return Earth-centred Cartesian coordinates `x`, `y` and `z` in metres."""
    xy_radius = EARTH_RADIUS_M * F.cos(F.radians(lat_col))
    return {
        "x": xy_radius * F.cos(F.radians(lon_col)),
        "y": xy_radius * F.sin(F.radians(lon_col)),
        "z": EARTH_RADIUS_M * F.sin(F.radians(lat_col)),
    }


def chord_length_m(arc_m: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def grid_cell(lat_col: str, lon_col: str, cell_size_deg: int) -> Column:
    """Return the latitude-longitude grid cell id, in row-major order from the south-west.

    Lower bounds are inclusive. The north pole maps to the top row, and longitude 180 wraps to -180.
    """
    n_rows = 180 // cell_size_deg
    n_columns = 360 // cell_size_deg
    row = F.least(F.floor((F.col(lat_col) + 90) / cell_size_deg), F.lit(n_rows - 1))
    column = F.floor((F.col(lon_col) + 180) / cell_size_deg) % n_columns
    return (row * n_columns + column).cast("int")


def cell_centre(cell_col: str, cell_size_deg: int) -> tuple[Column, Column]:
    """Return the latitude and longitude of the centre of a `grid_cell`."""
    n_columns = 360 // cell_size_deg
    row = F.floor(F.col(cell_col) / n_columns)
    column = F.col(cell_col) % n_columns
    return (row + 0.5) * cell_size_deg - 90, (column + 0.5) * cell_size_deg - 180
