"""Gapless sequential IDs without a global window or a central counter.

Rows are split into ordered partitions and counted per partition. The cumulative count of the
preceding partitions is then added to each row's position within its own partition.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import quotient
from skyledger.operators.joins import add_stage_boundary
from skyledger.operators.reshape import sort_by_key
from skyledger.schemas import INT, LONG, record
from skyledger.scratch import materialize
from skyledger.sources.inputs import create_literal_df

# Dimensions up to this row count use a single partition and skip range partitioning.
SMALL_DIMENSION_MAX_ROWS = 10_000
MAX_SURROGATE_KEY = 2**31 - 1
# Lower and upper bounds on the target row count per task, and therefore per output file.
ROWS_PER_TASK = (250_000, 1_500_000)


def assign_ordered_ids(
    rows: DataFrame, order_by: Sequence[str], id_col: str, start: int = 1
) -> DataFrame:
    """Assign sequential IDs from `start` in ascending order of `order_by`, nulls first.

    The sorted rows are materialized with their positions before they are counted. Range
    boundaries are sampled, so recomputing the rows could otherwise partition them differently.
    """
    position_exprs = {
        "_part": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(sort_by_key(rows, order_by).withColumns(position_exprs))
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_position"), F.count("*")).collect()
    )
    first_ids = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=start
    )
    offsets_df = create_literal_df(
        rows.sparkSession,
        (
            (partition, first_id - position)
            for (partition, position, _), first_id in zip(partition_stats, first_ids)
        ),
        record(_part=INT, _shift=LONG),
    )
    row_id = (F.col("_position") + F.col("_shift")).alias(id_col)
    return sorted_df.join(F.broadcast(offsets_df), "_part").select(
        row_id, *rows.columns
    )


def assign_surrogate_keys(
    members_df: DataFrame,
    start: int = 1,
    small: int = SMALL_DIMENSION_MAX_ROWS,
    total: int | None = None,
) -> DataFrame:
    """Assign dimension members an integer `id`, ordered by all columns from left to right.

    Keys are therefore deterministic for the same input. Dimensions of up to `small` rows are
    sorted in one partition. Larger ones are range-partitioned with a materialized tiebreaker, so
    that heavily duplicated rows spread over several partitions. Pass the row count as `total`,
    if known, to skip the initial count.
    """
    total = members_df.count() if total is None else total
    if start + total - 1 > MAX_SURROGATE_KEY:
        raise OverflowError(f"{total} keys from {start} on do not fit 32 bits")
    if total <= small:
        sorted_df = members_df.coalesce(1).sortWithinPartitions(*members_df.columns)
        numbered_df = sorted_df.withColumn(
            "id", F.monotonically_increasing_id() + start
        )
    else:
        with_tiebreaker_df = materialize(
            members_df.withColumn("_copy", F.monotonically_increasing_id())
        )
        numbered_df = assign_ordered_ids(
            with_tiebreaker_df, with_tiebreaker_df.columns, "id", start
        )
    return numbered_df.select(F.col("id").cast("int"), *members_df.columns)


def next_id(rows: DataFrame) -> int:
    """Return the maximum `id` plus one, or 1 if there is none."""
    return (rows.select(F.max("id")).first()[0] or 0) + 1


def assign_stable_keys(
    members_df: DataFrame, existing_df: DataFrame, natural_key: Sequence[str]
) -> DataFrame:
    """Reuse IDs from `existing_df` by natural key, and assign new members IDs above its maximum.

    Rows with a duplicate natural key are matched one-to-one in the sort order of their columns.
    Key comparison is null-safe.
    """

    def add_occurrence_index(rows: DataFrame) -> DataFrame:
        numbered_df = assign_surrogate_keys(
            rows.select(F.struct(*natural_key).alias("_key"), "*")
        )
        first_ids_df = numbered_df.groupBy("_key").agg(F.min("id").alias("_first"))
        joined_df = numbered_df.join(add_stage_boundary(first_ids_df), "_key")
        return joined_df.withColumn("_nth", F.col("id") - F.col("_first")).drop(
            "id", "_first"
        )

    lookup_df = add_occurrence_index(
        existing_df.select(*members_df.columns, F.col("id").alias("_stored"))
    )
    lookup_df = lookup_df.select("_key", "_nth", F.col("_stored").alias("id"))
    with_ids_df = add_occurrence_index(members_df).join(
        lookup_df, ["_key", "_nth"], "left"
    )
    with_ids_df = materialize(with_ids_df.select("id", *members_df.columns))
    new_members_df = assign_surrogate_keys(
        with_ids_df.filter(F.isnull("id")).drop("id"), next_id(existing_df)
    )
    return with_ids_df.filter(F.isnotnull("id")).union(new_members_df)


def group_sizes(rows: DataFrame, group: str) -> dict[Any, int]:
    """Count rows by a low-cardinality column, such as a year."""
    return dict(rows.groupBy(group).count().collect())


def assign_fact_row_ids(
    rows: DataFrame,
    group: str,
    sort_keys: Sequence[str],
    block: Column,
    start: int = 1,
    group_counts: Mapping[Any, int] | None = None,
    block_counts: DataFrame | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Assign a gapless `id` from `start`, ordered by `group` and then by `sort_keys`.

    This takes one shuffle and, unlike `assign_ordered_ids`, does not materialize the rows. The
    output is sorted and ready to be written partitioned by `group`. Each small group stays in one
    partition. Large groups are split between values of `block`, which must be non-null and
    non-decreasing in `sort_keys`, with a bounded number of rows per value.

    `rows` should already be materialized. It is scanned only once if the caller passes
    `group_counts` (from `group_sizes`) and `block_counts` (the `count` per group and `block`).
    """
    spark = rows.sparkSession
    group_counts = group_sizes(rows, group) if group_counts is None else group_counts
    total = sum(group_counts.values())
    parallelism = spark.sparkContext.defaultParallelism
    min_rows, max_rows = ROWS_PER_TASK
    rows_per_task = rows_per_task or min(
        max(ceil(total / (2 * parallelism)), min_rows), max_rows
    )

    groups = sorted(group_counts)
    partition_offsets = accumulate(
        (ceil(group_counts[value] / rows_per_task) for value in groups), initial=0
    )
    id_offsets = accumulate(
        (group_counts[value] for value in groups), initial=start - 1
    )
    schema = record(**{group: rows.schema[group].dataType}, _turn=INT, _before=LONG)
    group_offsets_df = create_literal_df(
        spark, zip(groups, partition_offsets, id_offsets), schema
    )
    joined_df = rows.join(F.broadcast(group_offsets_df), group)
    if max(group_counts.values(), default=0) > rows_per_task:
        block_counts = (
            rows.groupBy(group, block.alias("block")).count()
            if block_counts is None
            else block_counts
        )
        joined_df = _add_block_offsets(
            joined_df.withColumn("_block", block), block_counts, group, rows_per_task
        )

    partitioned_df = joined_df.repartitionById(
        max(parallelism, ceil(total / rows_per_task)), "_turn"
    )
    position = F.row_number().over(
        Window.partitionBy(group, "_turn", "_before").orderBy(*sort_keys)
    )
    return partitioned_df.select(
        (F.col("_before") + position).alias("id"), *rows.columns
    )


def _add_block_offsets(
    rows: DataFrame, block_counts: DataFrame, group: str, rows_per_task: int
) -> DataFrame:
    """Adjust each row's ID offset and target partition for the preceding blocks in its group."""
    preceding_count = F.sum("count").over(
        Window.partitionBy(group).orderBy("block")
    ) - F.col("count")
    offsets_df = block_counts.select(
        group, F.col("block").alias("_block"), preceding_count.alias("_earlier")
    )
    return rows.join(offsets_df, [group, "_block"]).withColumns(
        {
            "_before": F.col("_before") + F.col("_earlier"),
            "_turn": F.col("_turn") + quotient(F.col("_earlier"), rows_per_task),
        }
    )
