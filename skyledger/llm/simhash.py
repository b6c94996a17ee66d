"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002; Manku et al., 2007)."""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm.batches import Rows, map_rows
from skyledger.llm.corpus import ROW_KEY_TYPE, edition, to_keyed_rows, text_or_empty
from skyledger.llm.gray_index import CODE_BITS, find_hamming_edges
from skyledger.operators.components import connected_components
from skyledger.operators.joins import add_stage_boundary
from skyledger.scratch import materialize, materialized

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SEED = 42
# Largest batch whose per-bit counts cannot overflow a 16-bit counter.
SHINGLES_PER_BATCH = 2**16 - 1


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `keeper`, the key of its cluster's canonical row.

    Fingerprints within Hamming distance `radius` are linked, and each connected component is a
    cluster. The canonical row has the smallest `doc_id`, with nulls last and ties broken by text
    hash. Fingerprints are deduplicated before indexing, so exact duplicates add almost no cost.

    Null texts and texts without words have fingerprint zero and are clustered normally. Long texts
    are not truncated. Duplicate rows each produce an output row, and empty input returns no rows.
    """
    fingerprints_df = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(F.isnull("key.doc_id").alias("nameless"), "key")
    by_fingerprint = fingerprints_df.groupBy(F.col("fingerprint").alias("code"))
    with materialized(by_fingerprint.agg(F.min(sort_key).alias("senior"))) as codes_df:
        components_df = connected_components(
            find_hamming_edges(codes_df.select("code"), radius)
        )
        members_df = codes_df.join(
            components_df.withColumnRenamed("node", "code"), "code", "left"
        )
        members_df = members_df.withColumn("root", F.coalesce("root", "code"))
        canonical_keys_df = members_df.groupBy("root").agg(
            F.min("senior").key.alias("keeper")
        )
        clusters_df = members_df.join(add_stage_boundary(canonical_keys_df), "root")
        clusters_df = materialize(
            clusters_df.select(F.col("code").alias("fingerprint"), "keeper")
        )
    return fingerprints_df.join(clusters_df, "fingerprint").select(
        "key", "fingerprint", "keeper"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return exactly one unmodified row per cluster found by `find_near_duplicates`."""
    clusters_df = find_near_duplicates(docs, shingle_words, radius)
    canonical_keys_df = clusters_df.select(F.col("keeper").alias("key")).distinct()
    # Spark also applies the row_number limit before the shuffle, so fewer duplicate rows are shuffled.
    dedup_window = Window.partitionBy("key").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    deduplicated_df = (
        to_keyed_rows(docs)
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
    )
    return deduplicated_df.join(canonical_keys_df, "key", "left_semi").select("row.*")


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `key` and its `fingerprint` as a signed 64-bit integer."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_rows(rows: Rows) -> Rows:
        for doc_id, text_hash, text in rows:
            yield (doc_id, text_hash), fingerprint(text, shingle_words)

    texts_df = docs.select("doc_id", edition(), text_or_empty().cast("binary"))
    return map_rows(texts_df, fingerprint_rows, f"key {ROW_KEY_TYPE}, fingerprint long")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the strict bitwise majority of XXH64 shingle hashes, including duplicates.

    Only ASCII letters are lowercased. Text shorter than a shingle is treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = np.zeros(CODE_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, CODE_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )
