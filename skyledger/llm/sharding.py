"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each shard is scored by hashing it with the record's key, and the record is assigned to the
highest-scoring shard. Scores are independent of the other shards, so adding a shard only moves
records into that shard, and removing a shard only moves the records it held.
"""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.keys import assign_ordered_ids

# Either a count of equally weighted shards, numbered from 0, or a mapping of shard ID to weight.
ShardSpec = int | Mapping[int, float]


def rendezvous_shard(key: Column, shards: ShardSpec, seed: int = 0) -> Column:
    """Return the shard for a key, distributing keys in proportion to shard weights."""
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )
    candidates = F.arrays_zip(
        F.lit(list(weights)).alias("shard"),
        F.lit([float(weight) for weight in weights.values()]).alias("weight"),
    )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(candidate: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(key_hash, candidate.shard), 12) + 0.5
            ) / 2**52
            return F.struct(
                (-candidate.weight / F.log(uniform)).alias("bid"),
                candidate.alias("bidder"),
            )

        return F.array_max(F.transform(candidates, score_shard)).bidder.shard

    # Wrap the hash in a single-element array so a long key is hashed once, not once per shard.
    return F.transform(F.array(F.xxhash64(F.lit(seed), key)), select_shard)[0]


def assign_shards(
    df: DataFrame, shards: ShardSpec, key: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based index within the shard in seeded random order.

    Rows with the same key get the same shard and consecutive slots; null is a regular key value.
    Using `text` as the key co-locates duplicates. Only key columns affect the assignment, and
    existing `shard` or `slot` columns are replaced. Empty input returns no rows.
    """
    sharded_df = df.select(
        F.struct("*").alias("row"),
        rendezvous_shard(F.struct(*key), shards, seed).alias("shard"),
        F.xxhash64(*key, F.lit(seed)).alias("draw"),
        F.spark_partition_id().alias("origin"),
    )
    # The sort uses equal-sized range partitions, so a shard spans many tasks. Breaking ties by
    # input partition ID also allows a skewed key to be split across tasks.
    indexed_df = assign_ordered_ids(sharded_df, ["shard", "draw", "origin"], "position")
    shard_offsets_df = indexed_df.groupBy("shard").agg(F.min("position").alias("first"))
    slot = (F.col("position") - F.col("first")).alias("slot")
    passthrough_columns = (
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    )
    return indexed_df.join(F.broadcast(shard_offsets_df), "shard").select(
        *passthrough_columns, "shard", slot
    )


def plan_shard_moves(
    df: DataFrame,
    old_shards: ShardSpec,
    new_shards: ShardSpec,
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Return the key, `from_shard` and `to_shard` of each row that moves when resharding."""
    assignments_df = df.select(
        *key,
        rendezvous_shard(F.struct(*key), old_shards, seed).alias("from_shard"),
        rendezvous_shard(F.struct(*key), new_shards, seed).alias("to_shard"),
    )
    return assignments_df.filter(F.col("from_shard") != F.col("to_shard"))


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard with files sorted by slot."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(output_path, compression="zstd")
