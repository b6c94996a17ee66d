"""Iterative statistics on per-station time series, implemented as pandas UDFs on array columns.

Spark handles the grouping and shuffle. Each array has at most one value per calendar day or month.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.schemas import DOUBLE, INT, record

GAIN_TOLERANCE = 1e-6


def sigma_clip(sample: Column, n_sigmas: float) -> Column:
    """Remove integers more than `n_sigmas` standard deviations from the mean until convergence.

    Returns a struct of `kept`, `removed`, `rounds`, `mean` and the population `stddev`.
    """

    @F.pandas_udf(record(kept=INT, removed=INT, rounds=INT, mean=DOUBLE, stddev=DOUBLE))
    def clip(samples: pd.Series) -> pd.DataFrame:
        sizes = samples.map(len).to_numpy()
        values = np.concatenate(samples.to_list()).astype(np.longdouble)
        n_inliers = sizes.copy()
        iterations = np.zeros_like(sizes)
        mean = np.zeros(len(sizes))
        stddev = np.zeros(len(sizes))
        active = np.arange(len(sizes))
        while len(active):
            count = n_inliers[active]
            offsets = np.cumsum(count) - count
            group_ids = np.repeat(np.arange(len(active)), count)
            total = np.add.reduceat(values, offsets)
            # Scale by count to keep deviations integral, so rounding cannot clip a boundary value.
            squared_devs = (values * count[group_ids] - total[group_ids]) ** 2
            sum_squares = np.add.reduceat(squared_devs, offsets)
            is_outlier = (
                squared_devs * count[group_ids] > n_sigmas**2 * sum_squares[group_ids]
            )
            mean[active], stddev[active] = (
                total / count,
                np.sqrt(sum_squares / count) / count,
            )
            n_outliers = np.bincount(group_ids[is_outlier], minlength=len(active))
            n_inliers[active] -= n_outliers
            values = values[~is_outlier & (n_outliers > 0)[group_ids]]
            active = active[n_outliers > 0]
            iterations[active] += 1
        return pd.DataFrame(
            {
                "kept": n_inliers,
                "removed": sizes - n_inliers,
                "rounds": iterations,
                "mean": mean,
                "stddev": stddev,
            }
        )

    return clip(sample)


def segment_by_level_shifts(
    series: Column, min_size: int, min_gain: float, variance_factor: float
) -> Column:
    """Split a series at change points in its mean using binary segmentation.

    A split must leave at least `min_size` values on each side and reduce the sum of squared
    deviations by more than both `min_gain` and `variance_factor` times the segment's variance.
    Returns an array of structs of `start` (0-based), `length` and `mean`.
    """

    def find_best_split(values: np.ndarray) -> int | None:
        size = len(values)
        if size < 2 * min_size:
            return None
        n_left = np.arange(min_size, size - min_size + 1)
        gain = (
            np.cumsum(values - values.mean())[n_left - 1] ** 2
            * size
            / (n_left * (size - n_left))
        )
        best_idx = np.argmax(gain >= gain.max() - GAIN_TOLERANCE)
        exceeds_threshold = gain[best_idx] > max(
            min_gain, variance_factor * values.var()
        )
        return n_left[best_idx] if exceeds_threshold else None

    def find_segments(values: np.ndarray) -> list[dict]:
        segments, stack = [], [(0, len(values))]
        while stack:
            start, end = stack.pop()
            subseries = values[start:end]
            if split := find_best_split(subseries):
                stack += [(start + split, end), (start, start + split)]
            else:
                segments.append(
                    {"start": start, "length": len(subseries), "mean": subseries.mean()}
                )
        return segments

    @F.pandas_udf(ArrayType(record(start=INT, length=INT, mean=DOUBLE)))
    def segment(batch: pd.Series) -> pd.Series:
        return batch.map(find_segments)

    return segment(series)


def seasonal_median_slope(seasons: Column, times: Column, values: Column) -> Column:
    """Return the median of all within-season pairwise slopes (seasonal Theil-Sen estimator).

    Pairwise slopes are held in a NumPy array within the task and never materialized as rows.
    """

    def compute_median_slope(
        season: np.ndarray, time: np.ndarray, value: np.ndarray
    ) -> float:
        slopes = []
        for season_id in np.unique(season):
            indices = np.flatnonzero(season == season_id)
            time_diffs = np.subtract.outer(time[indices], time[indices])
            value_diffs = np.subtract.outer(value[indices], value[indices])
            slopes.append(value_diffs[time_diffs > 0] / time_diffs[time_diffs > 0])
        all_slopes = np.concatenate(slopes)
        return np.median(all_slopes) if len(all_slopes) else np.nan

    @F.pandas_udf(DOUBLE)
    def slope(season: pd.Series, time: pd.Series, value: pd.Series) -> pd.Series:
        return pd.Series(map(compute_median_slope, season, time, value), dtype=float)

    return slope(seasons, times, values)
