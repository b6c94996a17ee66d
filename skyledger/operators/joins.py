"""Join operators for the dimensional model.

Dimensions grow with the data, so none is broadcast without a size check. Spark broadcasts a
dimension whose measured size is under `spark.sql.autoBroadcastJoinThreshold`; larger ones are
shuffled, and adaptive query execution (AQE) splits skewed partitions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.text import code_prefix
from skyledger.operators.reshape import union_all

BROADCAST_BYTES = 64 * 2**20
BYTES_PER_FIELD = 12
BROADCAST_ROWS = 200_000


class DimensionJoin(NamedTuple):
    """A dimension, its alias, and the qualified foreign key column that references its `id`."""

    dimension: DataFrame
    alias: str
    foreign_key: str


def join_prefix_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, code: str, prefix_length: int
) -> DataFrame:
    """Left join the lookup rows whose `code` matches the prefix of `key`."""
    return (
        df.withColumn(code, code_prefix(key, prefix_length))
        .join(lookup_df, code, "left")
        .drop(code)
    )


def join_left_detail(
    parents: DataFrame, details: DataFrame, join_key: str
) -> DataFrame:
    """Left join parents to their detail rows.

    Implemented as an inner join plus an anti join, because Spark can only split skewed detail
    partitions or broadcast the parents in an inner join.
    """
    unmatched_df = parents.join(
        details.select(join_key).distinct(), join_key, "left_anti"
    )
    return parents.join(details, join_key).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def join_key_lookup(
    df: DataFrame,
    natural_key: str,
    dimension_df: DataFrame,
    dimension_key: str,
    name: str,
) -> DataFrame:
    """Join `natural_key` to `dimension_key` and add the dimension's `id` as column `name`.

    This is an inner join: unmatched rows are dropped, and a row is repeated for each match.
    """
    lookup_df = dimension_df.select(
        F.col(dimension_key).alias(natural_key), F.col("id").alias(name)
    )
    return df.join(lookup_df, natural_key)


def join_snowflake(
    fact_df: DataFrame, dimension_joins: Sequence[DimensionJoin]
) -> DataFrame:
    """Join a fact table, aliased as `fact`, to its snowflake dimensions by foreign key."""
    joined_df = fact_df.alias("fact")
    for dimension_df, alias, foreign_key in dimension_joins:
        joined_df = joined_df.join(
            dimension_df.alias(alias), F.col(foreign_key) == F.col(f"{alias}.id")
        )
    return joined_df


def join_as_of(
    events_df: DataFrame, versions_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Left join each event to the latest version of its key at or before `time_col`.

    Both sides are unioned and sorted, and the version is forward-filled, which avoids a per-key
    cross product. All rows for a key go to one task, so reduce them to one per day first.
    """
    attribute_cols = [
        name for name in versions_df.columns if name not in (key, time_col)
    ]
    packed_versions_df = versions_df.select(
        key, time_col, F.struct(*attribute_cols).alias("_version")
    )
    timeline_df = events_df.unionByName(packed_versions_df, allowMissingColumns=True)
    window = (
        Window.partitionBy(key)
        .orderBy(time_col, F.isnull("_version"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = timeline_df.withColumn(
        "_valid", F.last("_version", ignorenulls=True).over(window)
    )
    return filled_df.filter(F.isnull("_version")).select(*events_df.columns, "_valid.*")


def fits_broadcast(*tables: DataFrame) -> bool:
    """Check whether tables of numeric and string columns total at most `BROADCAST_BYTES`."""

    def estimate_row_sizes(df: DataFrame) -> DataFrame:
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        row_bytes = BYTES_PER_FIELD * len(df.columns) + F.octet_length(
            F.concat_ws("", *string_cols)
        )
        return df.select(row_bytes.alias("bytes"))

    (total_bytes,) = (
        union_all(map(estimate_row_sizes, tables)).select(F.sum("bytes")).first()
    )
    return (total_bytes or 0) <= BROADCAST_BYTES


def add_stage_boundary(df: DataFrame) -> DataFrame:
    """Force a stage boundary so that the next join is planned using the actual size of `df`.

    Without this, an aggregate joined on its grouping keys shares a stage with the join, and AQE
    can neither broadcast it nor split a skewed partition on the other side.
    """
    return df.hint("rebalance")


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Make the next join a sort-merge join, for inputs whose size Spark underestimates.

    Spark's estimates use the size on disk, where readings compress tenfold, and ignore `explode`.
    """
    return df.hint("merge")


def avoid_broadcast_if_large(stored_df: DataFrame) -> DataFrame:
    """Apply `force_sort_merge_join` above `BROADCAST_ROWS` stored rows, regardless of file size."""
    return (
        stored_df
        if stored_df.count() <= BROADCAST_ROWS
        else force_sort_merge_join(stored_df)
    )
