"""Tests for rendezvous sharding: shard balance, rebalancing and slot assignment."""

import zlib
from collections import Counter, defaultdict
from math import log
from struct import pack

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm import queries
from skyledger.llm.sharding import (
    assign_shards,
    plan_shard_moves,
    rendezvous_shard,
    write_shards,
)
from tests.llm.corpora import to_sorted_tuples, table, with_conflicting_columns

NUM_KEYS = 24_000


def reference_rendezvous_shard(doc_id, num_shards):
    seed = xxh64_intdigest(pack("<i", 0), 42)
    seed = seed if doc_id is None else xxh64_intdigest(pack("<q", doc_id), seed)
    seed = xxh64_intdigest(pack("<Q", seed), 42)
    hashes = [
        (xxh64_intdigest(pack("<i", shard), seed) >> 12) + 0.5
        for shard in range(num_shards)
    ]
    return max(range(num_shards), key=lambda shard: -1 / log(hashes[shard] / 2**52))


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.fixture
def keys(spark):
    return spark.range(NUM_KEYS).toDF("doc_id")


def test_shard_assignments_match_reference(spark, corpus, documents):
    assignments_df = queries.shard_assignments(spark, corpus)
    expected = [
        (doc_id, len(raw := (text or "").encode()) + 8, zlib.crc32(raw), "key")
        + (
            reference_rendezvous_shard(doc_id, 24),
            reference_rendezvous_shard(doc_id, 25),
        )
        for doc_id, text in documents
    ]
    assert to_sorted_tuples(assignments_df.drop("slot").collect()) == to_sorted_tuples(
        expected
    )
    assert_contiguous_slots(assignments_df.collect())


def test_shard_sizes_are_proportional_to_weights(keys):
    shard = rendezvous_shard(F.col("doc_id"), {3: 1, 7: 2, 9: 5})
    sizes = dict(keys.select(shard.alias("shard")).groupBy("shard").count().collect())
    assert sizes == pytest.approx(
        {3: NUM_KEYS / 8, 7: NUM_KEYS / 4, 9: NUM_KEYS * 5 / 8}, rel=0.05
    )


def test_adding_shard_moves_proportional_share_to_new_shard_only(keys):
    moves = Counter(row.to_shard for row in plan_shard_moves(keys, 24, 25).collect())
    assert moves == pytest.approx({24: NUM_KEYS / 25}, rel=0.1)


@pytest.mark.parametrize("after", [{0: 1, 2: 1}, {0: 1, 1: 0.5, 2: 1}])
def test_keys_move_only_from_removed_or_downweighted_shard(keys, after):
    assert plan_shard_moves(keys, 3, after).select(
        "from_shard"
    ).distinct().collect() == [(1,)]


def test_slots_are_independent_of_partitioning(keys):
    first_df, second_df = (
        assign_shards(keys.repartition(partitions), 5) for partitions in (2, 7)
    )
    assert first_df.exceptAll(second_df).isEmpty()


def test_skewed_key_is_colocated_and_columns_are_preserved(spark, tmp_path):
    texts = [
        (doc_id, f"text {doc_id}" if doc_id % 3 else "copied") for doc_id in range(300)
    ]
    docs_df = with_conflicting_columns(table(spark, texts))
    assignments_df = assign_shards(
        docs_df.withColumn("shard", F.lit("old")), 4, key=["text"]
    )
    write_shards(assignments_df, str(tmp_path / "out"))
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert to_sorted_tuples(
        written_df.select(*docs_df.columns).collect()
    ) == to_sorted_tuples(docs_df.collect())
    assert_contiguous_slots(written_df.collect())
    duplicates = sorted(
        written_df.filter("text = 'copied'").select("shard", "slot").collect()
    )
    assert duplicates == [
        (duplicates[0].shard, duplicates[0].slot + i) for i in range(100)
    ]


@pytest.mark.parametrize("shards", [0, {}, {0: 0}, {0: float("nan")}])
def test_rejects_invalid_shard_config(spark, shards):
    with pytest.raises(ValueError, match="shard"):
        rendezvous_shard(F.lit(1), shards)


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert queries.shard_assignments(spark, empty_corpus).collect() == []
