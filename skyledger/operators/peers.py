"""Exact medians of a station's peers: other stations within a radius that report on the same day.

Each station-year is packed into one row and replicated to the few grid cells within the radius.
Peers are matched inside each cell's task, so station or reading pairs are never shuffled or stored.

Within a task, co-located stations share one set of readings. When only outliers are requested,
bounds on the median prune most readings in a dense patch (a small spatial bucket) in bulk.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import EARTH_RADIUS_M, distances_m
from skyledger.operators import spatial
from skyledger.operators.joins import force_sort_merge_join
from skyledger.operators.reshape import union_all, unpivot
from skyledger.operators.spatial import (
    CELL_COLUMNS,
    POSITION_COLUMNS,
    DISTANCE_TOLERANCE_M,
)

SERIES_KEYS = ["id", "element"]
PEER_JOIN_KEYS = ["element", "year", *CELL_COLUMNS]
# A value and its day of year are bit-packed into one integer, with the day in the low bits.
DAY_BITS = 9
DAY_MASK = 2**DAY_BITS - 1
MAX_DAY_OF_YEAR = 366
RADII_PER_CELL = 4
PATCHES_PER_RADIUS = 3
# With at least this many stations in a patch, bulk pruning is faster than checking each one.
DENSITY_THRESHOLD = 32

DAILY_COLUMN_TYPES = {
    "day": pa.int32(),
    "value": pa.int32(),
    "peers": pa.int32(),
    "peer_median": pa.float64(),
}
COMPARISON_SCHEMA = (
    "id string, element string, year int,"
    " day array<int>, value array<int>, peers array<int>, peer_median array<double>"
)


def pack_station_years(
    daily_df: DataFrame, positions_df: DataFrame, elements: Sequence[str]
) -> DataFrame:
    """Pack daily values into `readings` per `id`, `element` and `year`, and join their positions."""
    day = F.dayofyear("date")
    agg_exprs = (
        F.collect_list(F.col(name).cast("long") * 2**DAY_BITS + day).alias(name)
        for name in map(str.lower, elements)
    )
    yearly_df = (
        daily_df.repartition("id")
        .groupBy("id", F.year("date").alias("year"))
        .agg(*agg_exprs)
    )
    joined_df = force_sort_merge_join(yearly_df).join(positions_df, "id")
    return unpivot(joined_df, "element", "readings", elements).filter(
        F.size("readings") > 0
    )


def fill_missing_years(yearly_df: DataFrame) -> DataFrame:
    """Add rows for missing years within each series, and each year's `first_day` and `last_day`."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy("year")
    days = F.transform("readings", lambda packed: packed.bitwiseAND(DAY_MASK))
    is_reported = F.col("each") == F.col("year")
    end_year = F.coalesce(F.col("next") - 1, "year")
    first_day = F.when(is_reported & F.isnull("previous"), F.array_min(days)).otherwise(
        1
    )
    last_day = F.when(F.isnull("next"), F.array_max(days)).otherwise(MAX_DAY_OF_YEAR)
    adjacent_years = {
        "previous": F.lag("year").over(window),
        "next": F.lead("year").over(window),
    }
    return (
        yearly_df.withColumns(adjacent_years)
        .withColumn("each", F.explode(F.sequence("year", end_year)))
        .select(
            *SERIES_KEYS,
            *POSITION_COLUMNS,
            F.col("each").alias("year"),
            F.when(is_reported, F.col("readings"))
            .otherwise(F.array())
            .alias("readings"),
            first_day.alias("first_day"),
            last_day.alias("last_day"),
        )
    )


def compute_peer_medians(
    yearly_df: DataFrame,
    radius_m: int,
    max_deviation: int | None = None,
    density_threshold: int = DENSITY_THRESHOLD,
) -> DataFrame:
    """Return `value`, `peers` and `peer_median` for each day of a series with at least one peer.

    `yearly_df` is the materialized output of `fill_missing_years`. If `max_deviation` is set, only
    readings that differ from their peer median by more than that are returned. The output is
    partitioned by series.
    """
    cell_size = RADII_PER_CELL * (radius_m + DISTANCE_TOLERANCE_M)
    points_df = spatial.add_cartesian_coordinates(yearly_df)
    common_cols = [*PEER_JOIN_KEYS, "id", *POSITION_COLUMNS]
    probes_df = spatial.assign_cell(points_df, cell_size).select(
        *common_cols, "first_day", "last_day"
    )
    candidates_df = spatial.explode_nearby_cells(points_df, cell_size, radius_m).select(
        *common_cols, "readings"
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, radius_m, max_deviation, density_threshold)

    date = F.date_add(F.make_date("year", F.lit(1), F.lit(1)), F.col("day") - 1)
    return (
        union_all(spatial.salt_skewed_keys(probes_df, candidates_df, PEER_JOIN_KEYS))
        .groupBy(*PEER_JOIN_KEYS, "tile")
        .applyInArrow(compare, COMPARISON_SCHEMA)
        .repartition(*SERIES_KEYS)
        .select(*SERIES_KEYS, "year", F.inline(F.arrays_zip(*DAILY_COLUMN_TYPES)))
        .select(
            *SERIES_KEYS,
            date.alias("date"),
            "value",
            F.col("peers").cast("long"),
            "peer_median",
        )
    )


def _compare_tile(
    tile: pa.Table, radius_m: int, max_deviation: int | None, density_threshold: int
) -> pa.Table:
    """Compare a tile's probe stations with its candidate peers, which include every probe."""
    probes = tile.filter(pc.is_null(tile["readings"]))
    candidates = tile.filter(pc.is_valid(tile["readings"]))
    values = _unpack_daily_values(candidates["readings"])
    positions = np.column_stack(
        [candidates[name].to_numpy() for name in POSITION_COLUMNS]
    )
    self_idx = pc.index_in(probes["id"], candidates["id"]).to_numpy()
    first_day, last_day = (
        probes[name].to_numpy()[:, None] for name in ("first_day", "last_day")
    )
    all_days = np.arange(MAX_DAY_OF_YEAR + 1)
    needs_median = (
        (first_day <= all_days) & (all_days <= last_day)
        if max_deviation is None
        else values[self_idx] < np.inf
    )

    results = []
    patch_degrees = (
        math.degrees((radius_m + DISTANCE_TOLERANCE_M) / EARTH_RADIUS_M)
        / PATCHES_PER_RADIUS
    )
    for patch in _group_indices_by_key(positions[self_idx] // patch_degrees):
        anchor_distances = distances_m(positions[self_idx[patch[0]]], positions)
        patch_radius = anchor_distances[self_idx[patch]].max() + DISTANCE_TOLERANCE_M
        outer_idx = np.flatnonzero(anchor_distances <= radius_m + patch_radius)
        if max_deviation is not None and len(patch) >= density_threshold:
            lower, upper = _median_bounds(
                values[anchor_distances <= radius_m - patch_radius], values[outer_idx]
            )
            patch_values = values[self_idx[patch]]
            needs_median[patch] &= (patch_values > lower + max_deviation) | (
                patch_values < upper - max_deviation
            )
        for site in (
            patch[indices]
            for indices in _group_indices_by_key(positions[self_idx[patch]])
        ):
            neighbor_idx = outer_idx[
                distances_m(positions[self_idx[site[0]]], positions[outer_idx])
                <= radius_m
            ]
            days = np.flatnonzero(needs_median[site].any(axis=0))
            row, day = np.nonzero(needs_median[site][:, days])
            value = values[self_idx[site[row]], days[day]]
            peer_counts, median = _leave_one_out_medians(
                values[neighbor_idx].T[days], day, value
            )
            results.append((site[row], days[day], value, peer_counts, median))

    probe_idx, day, value, peer_counts, median = map(np.concatenate, zip(*results))
    output_idx = np.flatnonzero(peer_counts > 0)
    if max_deviation is not None:
        output_idx = output_idx[
            np.abs(value[output_idx] - median[output_idx]) > max_deviation
        ]
    output_idx = output_idx[np.argsort(probe_idx[output_idx], kind="stable")]
    return _collect_per_probe(
        probes,
        probe_idx[output_idx],
        [column[output_idx] for column in (day, value, peer_counts, median)],
    )


def _unpack_daily_values(readings: pa.ChunkedArray) -> np.ndarray:
    """Unpack readings into a matrix with a column per day. Missing values are `inf` to sort last."""
    packed = pc.list_flatten(readings).to_numpy()
    row_idx = np.repeat(
        np.arange(len(readings)), pc.list_value_length(readings).to_numpy()
    )
    values = np.full((len(readings), MAX_DAY_OF_YEAR + 1), np.inf)
    values[row_idx, packed & DAY_MASK] = packed >> DAY_BITS
    return values


def _group_indices_by_key(keys: np.ndarray) -> Iterator[np.ndarray]:
    groups = defaultdict(list)
    for row_idx, key in enumerate(keys.tolist()):
        groups[tuple(key)].append(row_idx)
    return map(np.array, groups.values())


def _leave_one_out_medians(
    daily_values: np.ndarray, day: np.ndarray, own_value: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the count and median of the readings for each `day`, leaving out `own_value`."""
    sorted_values = np.sort(daily_values, axis=1)
    peer_counts = (sorted_values < np.inf).sum(axis=1)[day] - (own_value < np.inf)

    def get_value_at_rank(rank: np.ndarray) -> np.ndarray:
        value = sorted_values[day, rank]
        next_value = sorted_values[day, np.minimum(rank + 1, daily_values.shape[1] - 1)]
        return np.where(value < own_value, value, next_value)

    return (
        peer_counts,
        (
            get_value_at_rank((peer_counts - 1) // 2)
            + get_value_at_rank(peer_counts // 2)
        )
        / 2,
    )


def _median_bounds(
    inner_values: np.ndarray, outer_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each day's peer median.

    The peers are a subset of `outer_values` and include all but one of `inner_values`, so each
    side of the median has at least about half as many readings as `inner_values`.
    """
    sorted_values = np.sort(outer_values, axis=0)
    day = np.arange(outer_values.shape[1])
    rank_offset = np.maximum((inner_values < np.inf).sum(axis=0) - 2, 0) // 2
    return (
        sorted_values[rank_offset, day],
        sorted_values[(outer_values < np.inf).sum(axis=0) - 1 - rank_offset, day],
    )


def _collect_per_probe(
    probes: pa.Table, probe_idx: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.Table:
    """Collect the `DAILY_COLUMN_TYPES` columns, presorted by `probe_idx`, into one row per probe."""
    unique_idx, starts = np.unique(probe_idx, return_index=True)
    offsets = pa.array(np.append(starts, len(probe_idx)), pa.int32())
    result = probes.select([*SERIES_KEYS, "year"]).take(unique_idx)
    for (name, dtype), column in zip(DAILY_COLUMN_TYPES.items(), columns, strict=True):
        values = pa.array(column, mask=np.isinf(column)).cast(dtype)
        result = result.append_column(name, pa.ListArray.from_arrays(offsets, values))
    return result
