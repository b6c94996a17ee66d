"""Exact proximity searches on the globe, implemented as equi-joins on grid cells.

Points have `latitude` and `longitude`. Cells are cubes in Earth-centred Cartesian coordinates,
so the antimeridian and the poles need no special handling. A chord is never longer than its arc,
so the cells overlapping a search sphere contain every point within that great-circle distance.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.geo import (
    EARTH_RADIUS_M,
    to_cartesian,
    chord_length_m,
    distance_m,
)
from skyledger.operators.joins import (
    avoid_broadcast_if_large,
    add_stage_boundary,
    force_sort_merge_join,
)
from skyledger.scratch import materialize

POSITION_COLUMNS = ["latitude", "longitude"]
OTHER_POSITION_COLUMNS = ["other_latitude", "other_longitude"]
AXES = ["x", "y", "z"]
CELL_COLUMNS = ["cell_x", "cell_y", "cell_z"]
BBOX_COLUMNS = [f"{side}_{axis}" for side in ("low", "high") for axis in AXES]

# Distances are rounded to metres, so the search radius needs a small margin.
DISTANCE_TOLERANCE_M = 2
# Nested grids with cell edges of 2**level metres. One cell at the coarsest level covers the Earth.
FINEST_LEVEL, COARSEST_LEVEL = 4, 24
POINTS_PER_TILE = 256
PROBES_PER_TILE = 1024


def cell_edge_for_radius(radius_m: float) -> float:
    """Return the edge length of a cell whose points all lie within `radius_m` of each other."""
    return chord_length_m(radius_m) / math.sqrt(3)


def add_cartesian_coordinates(points: DataFrame) -> DataFrame:
    """Add the Earth-centred `x`, `y` and `z` coordinates used to assign cells."""
    return points.withColumns(to_cartesian(*POSITION_COLUMNS))


def assign_cell(points: DataFrame, edge_m: float | Column) -> DataFrame:
    """Add the indices of the cell that contains each point."""
    return points.withColumns(
        {
            cell: _cell_index(F.col(axis), edge_m)
            for axis, cell in zip(AXES, CELL_COLUMNS)
        }
    )


def explode_nearby_cells(
    points: DataFrame, edge_m: float | Column, radius_m: float | Column
) -> DataFrame:
    """Explode each point into one row per cell that could contain a point within `radius_m`."""
    return _explode_cells_around_box(points, AXES, AXES, edge_m, radius_m)


def salt_skewed_keys(
    probes: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a `tile` salt column to both sides of a join on `keys`, as an extra join key.

    The probes of a skewed key are salted by a hash of their position, and its candidates are
    replicated for each salt value, which spreads the comparisons across tasks.
    """
    tile_counts = probes.groupBy(*keys).agg(
        F.ceil(F.count("*") / PROBES_PER_TILE).alias("tiles")
    )
    probe_salt = F.pmod(F.xxhash64(*POSITION_COLUMNS), "tiles")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    return tuple(
        force_sort_merge_join(df)
        .join(add_stage_boundary(tile_counts), keys)
        .withColumn("tile", salt)
        .drop("tiles")
        for df, salt in ((probes, probe_salt), (candidates, all_salts))
    )


def add_other_prefix(df: DataFrame, *columns: str) -> DataFrame:
    """Prefix columns with `other_`, for the right side of a join."""
    return df.withColumnsRenamed({name: f"other_{name}" for name in columns})


def distance_to_other() -> Column:
    """Return the distance in metres between the two sides of a join."""
    return distance_m(*POSITION_COLUMNS, *OTHER_POSITION_COLUMNS)


def might_be_within(radius_m: float | Column) -> Column:
    """Return a cheap chord-distance prefilter for joined points, with no false negatives."""
    chord = _euclidean_norm([F.col(axis) - F.col(f"other_{axis}") for axis in AXES])
    return chord <= radius_m + DISTANCE_TOLERANCE_M


def find_nearest_neighbours(
    points: DataFrame, count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each `id`'s `count` nearest neighbours in its `by` group, breaking ties by lowest id.

    For each position, the smallest enclosing cell with enough points gives an upper bound on the
    search radius. The search then uses cells of about that size, so dense and sparse regions both
    yield few candidates, in a fixed number of steps. Ids at the same position share one search,
    and only the lowest `count + 1` of them are candidate neighbours.
    """
    position_keys = [*by, *POSITION_COLUMNS]
    at_pole = F.abs("latitude") == 90
    points = points.withColumn(
        "longitude", F.when(at_pole, 0.0).otherwise(F.col("longitude"))
    )
    rank_at_position = F.row_number().over(
        Window.partitionBy(*position_keys).orderBy("id")
    )
    eligible_points = points.withColumn("seat", rank_at_position).filter(
        F.col("seat") <= count + 1
    )
    cartesian_points = materialize(add_cartesian_coordinates(eligible_points))

    levels = F.explode(F.sequence(F.lit(FINEST_LEVEL), F.lit(COARSEST_LEVEL)))
    indexed_points = assign_cell(
        cartesian_points.withColumn("level", levels), _level_edge()
    )
    probes = _compute_search_radii(indexed_points, count, by)
    candidates = add_other_prefix(
        indexed_points.drop("seat"), "id", *POSITION_COLUMNS, *AXES
    )
    distance_window = Window.partitionBy(*position_keys).orderBy(
        "distance_m", "other_id"
    )
    nearest_by_position = (
        explode_nearby_cells(probes, _level_edge(), F.col("radius"))
        .join(force_sort_merge_join(candidates), [*by, "level", *CELL_COLUMNS])
        .filter(might_be_within(F.col("radius")))
        .withColumn("distance_m", distance_to_other())
        .withColumn("place", F.row_number().over(distance_window))
        .filter(F.col("place") <= count + 1)
        .groupBy(*position_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_m", "other_id"))).alias(
                "nearest"
            )
        )
    )
    without_self = F.filter(
        "nearest", lambda neighbour: neighbour["other_id"] != F.col("id")
    )
    return (
        points.join(add_stage_boundary(nearest_by_position), position_keys)
        .select(
            *by,
            "id",
            F.posexplode(F.slice(without_self, 1, count)).alias("place", "other"),
        )
        .select(
            *by,
            "id",
            (F.col("place") + 1).alias("neighbour_rank"),
            F.col("other.other_id").alias("neighbour_id"),
            "other.distance_m",
        )
    )


def find_proximity_edges(
    points: DataFrame, radius_m: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return a sparse edge list (`id`, `hub`) with the connectivity of all pairs within `radius_m`.

    Cells are small enough that all their points are in range, so each point is linked to the
    cell's hub, its lowest id. Two hubs are linked if any two points of their cells are in range.
    The search joins cells first, and compares points only where the hubs and bounding boxes are
    inconclusive, stopping at the first match. Only points in the same `by` group are linked.
    """
    edge_m = cell_edge_for_radius(radius_m)
    cell_keys = [*by, *CELL_COLUMNS]
    indexed_points = materialize(assign_cell(add_cartesian_coordinates(points), edge_m))
    hub = F.min(F.struct("id", *POSITION_COLUMNS))
    hub_columns = hub["id"].alias("hub"), *(
        hub[name].alias(name) for name in POSITION_COLUMNS
    )
    cells = materialize(
        indexed_points.groupBy(*cell_keys).agg(*hub_columns, *_bounding_box())
    )
    cell_pairs = materialize(_find_neighbour_cell_pairs(cells, by, edge_m, radius_m))

    positions = indexed_points.select(*POSITION_COLUMNS, *AXES, *cell_keys).distinct()
    probes = (
        force_sort_merge_join(cell_pairs.filter(~F.col("linked")))
        .join(
            positions.withColumn("home", F.struct(*CELL_COLUMNS)).drop(*CELL_COLUMNS),
            [*by, "home"],
        )
        .filter(_min_distance_to_box() <= radius_m + DISTANCE_TOLERANCE_M)
        .select("id", "hub", *positions.columns)
    )
    probes, candidates = salt_skewed_keys(materialize(probes), positions, cell_keys)
    candidates = force_sort_merge_join(
        add_other_prefix(candidates, *candidates.columns)
    )
    same_cell = [F.col(name) == F.col(f"other_{name}") for name in (*cell_keys, "tile")]
    in_range = [might_be_within(radius_m), distance_to_other() <= radius_m]
    inter_cell_edges = probes.join(
        candidates, [*same_cell, *in_range], "left_semi"
    ).select("id", "hub")
    intra_cell_edges = (
        avoid_broadcast_if_large(indexed_points)
        .join(cells, cell_keys)
        .select("id", "hub")
    )
    return intra_cell_edges.union(
        cell_pairs.filter("linked").select("id", "hub")
    ).union(inter_cell_edges.distinct())


def compare_in_tiles(
    points: DataFrame,
    by: Sequence[str],
    radius_m: int,
    compare: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType,
    points_per_tile: int = POINTS_PER_TILE,
) -> DataFrame:
    """Compare exactly once each pair of points in a `by` group that might be within `radius_m`.

    `points` must be materialized and have an `id` and the columns from `add_cartesian_coordinates`.
    `compare` receives a batch of points sorted by id and a symmetric mask of the pairs to compare.
    Each point is `resident` in its own cell and replicated only to nearby cells with a higher
    index, so every compared pair includes a resident. Dense cells are split into tiles, and each
    batch contains at most two tiles.
    """
    edge_m = 2 * radius_m
    current_cell = F.array(*CELL_COLUMNS)
    cell_keys = [*by, *CELL_COLUMNS]
    replicated_points = (
        explode_nearby_cells(
            assign_cell(points, edge_m).withColumn("home", current_cell),
            edge_m,
            radius_m,
        )
        .filter(current_cell >= F.col("home"))
        .select(
            *points.columns,
            *CELL_COLUMNS,
            (current_cell == F.col("home")).alias("resident"),
        )
    )
    tile_counts = (
        replicated_points.groupBy(*cell_keys)
        .agg(F.count("*").alias("points"), F.bool_or("resident").alias("hosted"))
        .filter(F.col("hosted") & (F.col("points") > 1))
        .select(*cell_keys, F.ceil(F.col("points") / points_per_tile).alias("tiles"))
    )

    def compare_tile_pair(key: tuple[pa.Scalar, ...], batch: pa.Table) -> pa.Table:
        batch, is_cross_tile = batch.sort_by("id"), key[-2] != key[-1]
        is_resident, tile, *axes = (
            batch[name].to_numpy() for name in ("resident", "tile", *AXES)
        )
        pair_mask = (
            sum(np.subtract.outer(axis, axis) ** 2 for axis in axes)
            <= (radius_m + DISTANCE_TOLERANCE_M) ** 2
        )
        pair_mask &= np.logical_or.outer(is_resident, is_resident)
        pair_mask &= np.not_equal.outer(tile, tile) == is_cross_tile
        np.fill_diagonal(pair_mask, False)
        return compare(batch, pair_mask)

    tile_columns = ["tile", "other_tile"]
    return (
        replicated_points.join(add_stage_boundary(tile_counts), cell_keys)
        .withColumn("tile", F.pmod(F.xxhash64("id"), "tiles"))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns(
            {"low_tile": F.least(*tile_columns), "high_tile": F.greatest(*tile_columns)}
        )
        .drop("tiles", "other_tile")
        .groupBy(*cell_keys, "low_tile", "high_tile")
        .applyInArrow(compare_tile_pair, schema)
    )


def grid_points_within(points: DataFrame, radius_m: int) -> DataFrame:
    """Explode each point into one row per whole-degree grid point in range, excluding the poles.

    The full grid is never built: only the grid points in each point's bounding box are generated.
    """
    latitude, longitude = (F.col(name) for name in POSITION_COLUMNS)
    radius_rad = (radius_m + DISTANCE_TOLERANCE_M) / EARTH_RADIUS_M
    radius_deg = math.degrees(radius_rad)
    grid_latitudes = F.sequence(
        F.floor(latitude - radius_deg), F.ceil(latitude + radius_deg)
    )
    half_width = F.when(F.abs(latitude) + radius_deg >= 90, 180.0).otherwise(
        F.degrees(
            F.asin(
                F.least(math.sin(radius_rad) / F.cos(F.radians(latitude)), F.lit(1.0))
            )
        )
    )
    west = F.floor(longitude - half_width)
    grid_longitudes = F.sequence(
        west, F.least(F.ceil(longitude + half_width), west + 359)
    )
    return (
        points.withColumn("grid_latitude", F.explode(grid_latitudes.cast("array<int>")))
        .filter(F.abs("grid_latitude") < 90)
        .withColumn("grid_longitude", F.explode(grid_longitudes.cast("array<int>")))
        .withColumn("grid_longitude", F.pmod(F.col("grid_longitude") + 180, 360) - 180)
        .withColumn(
            "distance_m",
            distance_m(*POSITION_COLUMNS, "grid_latitude", "grid_longitude"),
        )
        .filter(F.col("distance_m") <= radius_m)
    )


def _explode_cells_around_box(
    df: DataFrame,
    low_columns: Sequence[str],
    high_columns: Sequence[str],
    edge_m: float | Column,
    radius_m: float | Column,
) -> DataFrame:
    buffer_m = radius_m + DISTANCE_TOLERANCE_M
    for low, high, cell in zip(low_columns, high_columns, CELL_COLUMNS):
        indices = F.sequence(
            _cell_index(F.col(low) - buffer_m, edge_m),
            _cell_index(F.col(high) + buffer_m, edge_m),
        )
        df = df.withColumn(cell, F.explode(indices))
    return df


def _find_neighbour_cell_pairs(
    cells: DataFrame, by: Sequence[str], edge_m: float, radius_m: int
) -> DataFrame:
    """Pair each `home` cell with the higher-indexed cells whose bounding box is in range.

    `id` is the hub of the `home` cell, and `linked` is true if the two hubs are in range.
    """
    current_cell = F.struct(*CELL_COLUMNS)
    centre_distance = _euclidean_norm(
        [(F.col(cell) + 0.5) * edge_m - EARTH_RADIUS_M for cell in CELL_COLUMNS]
    )
    on_surface = (
        F.abs(centre_distance - EARTH_RADIUS_M)
        <= edge_m * math.sqrt(3) / 2 + DISTANCE_TOLERANCE_M
    )
    low_columns = BBOX_COLUMNS[: len(AXES)]
    high_columns = BBOX_COLUMNS[len(AXES) :]
    probes = _explode_cells_around_box(
        cells.withColumn("home", current_cell),
        low_columns,
        high_columns,
        edge_m,
        radius_m,
    )
    gaps = [
        F.greatest(
            F.col(low) - F.col(f"other_{high}"), F.col(f"other_{low}") - F.col(high)
        )
        for low, high in zip(low_columns, high_columns)
    ]
    return (
        force_sort_merge_join(
            probes.filter((current_cell > F.col("home")) & on_surface)
        )
        .join(
            add_other_prefix(cells, "hub", *POSITION_COLUMNS, *BBOX_COLUMNS),
            [*by, *CELL_COLUMNS],
        )
        .filter(
            _euclidean_norm([F.greatest(gap, F.lit(0.0)) for gap in gaps])
            <= radius_m + DISTANCE_TOLERANCE_M
        )
        .select(
            *by,
            *CELL_COLUMNS,
            "home",
            F.col("hub").alias("id"),
            F.col("other_hub").alias("hub"),
            *(F.col(f"other_{name}").alias(name) for name in BBOX_COLUMNS),
            (distance_to_other() <= radius_m).alias("linked"),
        )
    )


def _compute_search_radii(
    indexed_points: DataFrame, count: int, by: Sequence[str]
) -> DataFrame:
    """Compute per position a `radius` covering `count` neighbours and the grid `level` to use."""
    cell_keys = [*by, "level", *CELL_COLUMNS]
    boxes = indexed_points.groupBy(*cell_keys).agg(
        F.count("*").alias("points"), *_bounding_box()
    )
    eligible_boxes = boxes.filter(
        (F.col("points") > count) | (F.col("level") == COARSEST_LEVEL)
    )
    level = F.ceil(F.log2(F.greatest("radius", F.lit(2.0**FINEST_LEVEL))))
    return (
        force_sort_merge_join(indexed_points.filter(F.col("seat") == 1))
        .join(add_stage_boundary(eligible_boxes), cell_keys)
        .groupBy(*by, *POSITION_COLUMNS, *AXES)
        .agg(F.min(_max_distance_to_box()).alias("radius"))
        .withColumn("level", F.least(level, F.lit(COARSEST_LEVEL)).cast("int"))
    )


def _level_edge() -> Column:
    return F.pow(2.0, "level")


def _cell_index(coordinate: Column, edge_m: float | Column) -> Column:
    return F.floor((coordinate + EARTH_RADIUS_M) / edge_m)


def _bounding_box() -> list[Column]:
    return [
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
    ]


def _box_offsets() -> list[tuple[Column, Column]]:
    return [
        (F.col(axis) - F.col(f"low_{axis}"), F.col(f"high_{axis}") - F.col(axis))
        for axis in AXES
    ]


def _max_distance_to_box() -> Column:
    return _euclidean_norm([F.greatest(*offsets) for offsets in _box_offsets()])


def _min_distance_to_box() -> Column:
    return _euclidean_norm(
        [F.least(*offsets, F.lit(0.0)) for offsets in _box_offsets()]
    )


def _euclidean_norm(components: Sequence[Column]) -> Column:
    x, y, z = components
    return F.sqrt(x * x + y * y + z * z)
