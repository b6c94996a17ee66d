"""Remove artificial shifts from monthly series by pairwise homogenization.

Follows the approach of Menne and Williams, "Homogenization of Temperature Series via Pairwise
Comparisons" (2009). Neighbouring stations have the same weather, so a step change in the difference
of two series is artificial. It is attributed to the station that shows it against most partners.

A station's partners in a decade are the most highly correlated stations within a radius that
report in that decade. A task holds two tiles of such stations, or one station with its partners,
and the length of a series is bounded by the number of calendar months.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.functions.numbers import quotient
from skyledger.operators.spatial import compare_in_tiles, add_cartesian_coordinates
from skyledger.plans import series
from skyledger.plans.warehouse.history import find_relocations, build_station_versions
from skyledger.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, record
from skyledger.scratch import Workspace
from skyledger.sources.inputs import read_tables

PARTNER_RADIUS_M = 1_000_000
MAX_PARTNERS = 7
MONTHS_PER_DECADE = 120
MIN_COMMON_MONTHS = 18
MIN_CORRELATION = 0.5
MIN_SEGMENT_MONTHS = 6
# Significance thresholds for a step, in standard errors. A documented move needs less evidence.
UNDOCUMENTED_LIMIT, DOCUMENTED_LIMIT = 4.0, 2.5
# Score multiplier that lets a step at a documented move outrank a slightly stronger one.
DOCUMENTED_MOVE_FACTOR = 1.15
MIN_NOISE = 1.0
# Half the reporting resolution, which is a tenth of a degree.
TOLERANCE = 0.5
# Maximum fits per set of breakpoints. Shifts can be re-estimated after partners are adjusted.
NUM_REFITS = 3

SHIFT_COLUMNS = {
    "partners": INT,
    "shift": DOUBLE,
    "documented": BOOLEAN,
    "adjustment": DOUBLE,
}
SHIFTS_SCHEMA = record(
    **{name: ArrayType(dtype) for name, dtype in SHIFT_COLUMNS.items()}
)
CANDIDATES_SCHEMA = record(
    id=STRING, neighbour_id=STRING, decade=INT, correlation=DOUBLE
)


def homogenize(
    months: DataFrame,
    positions: DataFrame,
    moves: DataFrame,
    radius_m: int = PARTNER_RADIUS_M,
) -> DataFrame:
    """Adjust each station's earlier months to the level of its latest segment.

    `moves` contains `id` and `moved_on`. `revise` is repeated until no station changes. For each
    output month, `partners` is the number of series compared against, `shift` is the step change
    starting in that month, and `documented` is true if the station had just moved.
    """
    with Workspace() as workspace:
        state = workspace.store(build_station_records(months, moves))
        partners = workspace.store(choose_partners(state, positions, radius_m))
        while not state.where("revised").isEmpty():
            state = workspace.store(revise(state, partners), replacing=state)
        workspace.keep(state)

    month_num = F.col("months")
    per_month = F.inline(F.arrays_zip("months", "means", "adjusted", *SHIFT_COLUMNS))
    exploded = state.select("*", "found.*").select("id", per_month)
    return exploded.select(
        "id",
        F.make_date(quotient(month_num, 12), month_num % 12 + 1, F.lit(1)).alias(
            "month_start"
        ),
        F.col("means").alias("mean_tavg"),
        *SHIFT_COLUMNS,
        F.col("adjusted").alias("adjusted_tavg"),
    )


def homogenized_series(
    spark: SparkSession, folder: str, radius_m: int = PARTNER_RADIUS_M
) -> DataFrame:
    """Return each monthly mean with the adjustment that removes its station's artificial shifts."""
    observations, stations, changes = read_tables(
        spark, folder, "observations", "stations", "station_changes"
    )
    moves = find_relocations(build_station_versions(stations, changes))
    months = series.compute_monthly_means(observations, plausible_only=True)
    return homogenize(months, series.get_station_positions(stations), moves, radius_m)


def build_station_records(months: DataFrame, moves: DataFrame) -> DataFrame:
    """Build the initial state: one row per station with its month numbers (`months`), their
    `means`, its relocation months (`moves`), and no detected shifts."""
    history = F.sort_array(F.collect_list(F.struct("month", "mean_tavg")))
    # A move late in a month shows only in the next month's mean.
    first_affected = series.month_number(F.date_add("moved_on", 15))
    return (
        months.withColumn("month", series.month_number("month_start"))
        .groupBy("id")
        .agg(history["month"].alias("months"), history["mean_tavg"].alias("means"))
        .join(
            moves.groupBy("id").agg(F.collect_set(first_affected).alias("moves")),
            "id",
            "left",
        )
        .withColumn("found", F.lit(None).cast(SHIFTS_SCHEMA))
        .withColumn("adjusted", F.col("means"))
        .withColumn("held", F.array().cast(ArrayType(LONG)))
        .withColumn("revised", F.lit(True))
    )


def choose_partners(
    records: DataFrame, positions: DataFrame, radius_m: int
) -> DataFrame:
    """Pair each `id` with every `neighbour_id` that is among its most correlated in any decade."""
    eligible = records.where(F.size("months") >= MIN_COMMON_MONTHS)
    with_coords = eligible.select("id", "months", "means").join(
        add_cartesian_coordinates(positions), "id"
    )
    rank_window = Window.partitionBy("id", "decade").orderBy(
        F.desc("correlation"), "neighbour_id"
    )
    return (
        compare_in_tiles(
            with_coords, [], radius_m, _select_top_partners, CANDIDATES_SCHEMA
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= MAX_PARTNERS)
        .select("id", "neighbour_id")
        .distinct()
    )


def revise(judged: DataFrame, partners: DataFrame) -> DataFrame:
    """Run one iteration, refitting each raw series that has a `revised` partner or no fit yet.

    Comparisons use the partners' current adjusted values. A station keeps its fit unless the new
    one changes a month by more than `TOLERANCE`. A shift can oscillate between stations, so each
    tracks its accepted breakpoint sets in `held` and accepts each set at most `NUM_REFITS` times.
    """

    @F.pandas_udf(SHIFTS_SCHEMA)
    def find_shifts(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_find_shifts, *columns), columns=list(SHIFT_COLUMNS))

    panels = (
        partners.join(judged.withColumnRenamed("id", "neighbour_id"), "neighbour_id")
        .groupBy("id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("neighbour_id", "months", "adjusted"))
            ),
            F.bool_or("revised"),
        )
    )
    with_panels = judged.join(panels.toDF("id", "panel", "stirred"), "id", "left")
    needs_fit = F.isnull("found") | F.coalesce("stirred", F.lit(False))
    new_fit = find_shifts("months", "means", "moves", F.when(needs_fit, F.col("panel")))
    adjusted = F.zip_with(
        "means", "verdict.adjustment", lambda mean, offset: mean + offset
    )
    max_change = F.array_max(
        F.zip_with(adjusted, "adjusted", lambda new, old: F.abs(new - old))
    )
    breaks_hash = F.xxhash64(F.transform("verdict.shift", lambda shift: shift != 0))
    fit_count = F.size(
        F.filter("held", lambda previous_hash: previous_hash == breaks_hash)
    )
    revised = F.col("revised")
    updates = {
        "found": F.when(revised | F.isnull("found"), F.col("verdict")).otherwise(
            F.col("found")
        ),
        "adjusted": F.when(revised | F.isnull("found"), adjusted).otherwise(
            F.col("adjusted")
        ),
        "held": F.when(revised, F.array_append("held", breaks_hash)).otherwise(
            F.col("held")
        ),
    }
    return (
        with_panels.withColumn("verdict", new_fit)
        .withColumn(
            "revised", needs_fit & (max_change > TOLERANCE) & (fit_count < NUM_REFITS)
        )
        .withColumns(updates)
        .select(*judged.columns)
    )


def _select_top_partners(members: pa.Table, due: np.ndarray) -> pa.Table:
    """Compute the correlation matrix of the members' deseasonalized first differences, and return
    the top `MAX_PARTNERS` partners per station and decade."""
    months, means = (members[name].to_numpy() for name in ("months", "means"))
    all_months = np.unique(np.concatenate(months))
    observed, diffs = np.zeros((2, len(members), len(all_months)))
    for row, (station_months, values) in enumerate(zip(months, means)):
        is_consecutive = np.diff(station_months) == 1
        columns = np.searchsorted(all_months, station_months[1:][is_consecutive])
        observed[row, columns] = 1
        diffs[row, columns] = np.diff(_deseasonalize_series(station_months, values))[
            is_consecutive
        ]

    overlap = observed @ observed.T
    sums = diffs @ observed.T
    scaled_var = (overlap * (diffs**2 @ observed.T) - sums**2).clip(min=MIN_NOISE)
    correlation = (overlap * (diffs @ diffs.T) - sums * sums.T) / np.sqrt(
        scaled_var * scaled_var.T
    )
    correlation = correlation.round(9) * (due & (overlap >= MIN_COMMON_MONTHS - 1))

    candidates = []
    for decade in np.unique(all_months // MONTHS_PER_DECADE):
        is_active = observed[:, all_months // MONTHS_PER_DECADE == decade].any(axis=1)
        scores = correlation * np.outer(is_active, is_active)
        top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :MAX_PARTNERS]
        rows, ranks = np.nonzero(
            np.take_along_axis(scores, top_idx, axis=1) >= MIN_CORRELATION
        )
        candidates.append(
            (rows, top_idx[rows, ranks], np.full(len(rows), decade, np.int32))
        )
    # `station_months` is reused here for the stations' row indices.
    station_months, partner_idx, decade = map(np.concatenate, zip(*candidates))
    columns = [
        members["id"].take(station_months),
        members["id"].take(partner_idx),
        decade,
        correlation[station_months, partner_idx],
    ]
    return pa.table(columns, CANDIDATES_SCHEMA.names)


def _deseasonalize_series(months: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Subtract an annual harmonic, fitted to first differences for robustness to step changes."""
    harmonics = np.column_stack(
        [np.cos(months * np.pi / 6), np.sin(months * np.pi / 6)]
    )
    coeffs = np.linalg.lstsq(
        np.diff(harmonics, axis=0), np.diff(values, axis=0), rcond=1e-6
    )[0]
    return values - harmonics @ coeffs


def _find_shifts(
    months: np.ndarray,
    means: np.ndarray,
    moves: np.ndarray | None,
    panel: np.ndarray | None,
) -> tuple[np.ndarray, ...]:
    """Segment one series at the breakpoints its partners agree on, and return `SHIFT_COLUMNS`."""
    panel = () if panel is None else panel
    diffs = np.full((len(panel), len(months)), np.nan)
    noise = np.empty((len(panel), 1))
    for row, partner in enumerate(panel):
        common, station_idx, partner_idx = np.intersect1d(
            months, partner["months"], return_indices=True
        )
        diffs[row, station_idx] = _deseasonalize_series(
            common, means[station_idx] - partner["adjusted"][partner_idx]
        )
        noise[row] = max(
            np.abs(np.diff(diffs[row, station_idx])).mean() * np.sqrt(np.pi) / 2,
            MIN_NOISE,
        )
    first_after_move = np.searchsorted(months, () if moves is None else moves)
    documented = np.isin(np.arange(len(months)), first_after_move[first_after_move > 0])

    bounds = {0, len(months)}
    pending = [(0, len(months))] if len(panel) else []
    while pending:
        start, end = pending.pop()
        if split := _find_consensus_breakpoint(
            diffs[:, start:end], noise, documented[start:end]
        ):
            bounds.add(start + split)
            pending += [(start, start + split), (start + split, end)]

    shift = np.zeros(len(months))
    for (start, split), (_, end) in pairwise(pairwise(sorted(bounds))):
        step, weight = (
            arr[:, split - start] for arr in _estimate_step_changes(diffs[:, start:end])
        )
        shift[split] = np.median(step[weight > 0]) if weight.any() else 0
    adjustment = np.cumsum(shift[::-1])[::-1] - shift
    return np.isfinite(diffs).sum(axis=0, dtype=np.int32), shift, documented, adjustment


def _estimate_step_changes(diffs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the step change and its weight (0 if data is insufficient) per partner and month."""
    observed = np.isfinite(diffs)
    values = np.nan_to_num(diffs)
    count_before = observed.cumsum(axis=1) - observed
    sum_before = values.cumsum(axis=1) - values
    count_after = observed.sum(axis=1, keepdims=True) - count_before
    sum_after = values.sum(axis=1, keepdims=True) - sum_before
    valid = np.minimum(count_before, count_after) >= MIN_SEGMENT_MONTHS
    n_before = np.maximum(count_before, 1)
    n_after = np.maximum(count_after, 1)
    return sum_after / n_after - sum_before / n_before, valid / np.sqrt(
        1 / n_before + 1 / n_after
    )


def _find_consensus_breakpoint(
    diffs: np.ndarray, noise: np.ndarray, documented: np.ndarray
) -> int:
    """Return the index of the strongest step that is significant against most partners, or 0.

    A single partner is not enough to tell which station shifted, unless a move is documented.
    """
    step, weight = _estimate_step_changes(diffs)
    z_scores = step * weight / noise
    threshold = np.where(documented, DOCUMENTED_LIMIT, UNDOCUMENTED_LIMIT)
    votes = np.maximum(
        (z_scores > threshold).sum(axis=0), (z_scores < -threshold).sum(axis=0)
    )
    num_partners = (weight > 0).sum(axis=0)
    has_consensus = (2 * votes > num_partners) & (documented | (votes >= 2))
    combined_z = np.abs(z_scores.sum(axis=0)) / np.sqrt(np.maximum(num_partners, 1))
    return int(
        np.argmax(
            has_consensus * combined_z * np.where(documented, DOCUMENTED_MOVE_FACTOR, 1)
        )
    )
