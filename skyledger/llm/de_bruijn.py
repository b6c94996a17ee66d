"""Detect duplicate word spans using a compacted De Bruijn graph.

Each k-word window is an edge from the node for its first k - 1 words to the node for its last
k - 1, so a text segment is a walk. An edge is repeated if it occurs in multiple documents.
Consecutive repeated edges form a nonbranching path if exactly the same walks traverse them.
Joining on nodes compacts each path into one row containing its first edge, its length and its
source (the location of its first occurrence).

The graph stores only hashes, so each path occurrence is read back from its location and verified
against the source. Hash collisions are resolved by comparing the actual words.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import Rows, map_rows
from skyledger.llm.word_runs import odd_multipliers, hash_ngrams, hash_words
from skyledger.operators.joins import add_stage_boundary, force_sort_merge_join
from skyledger.scratch import Workspace

EDGE_COLUMNS = ["tail", "head"]
LOCATION_COLUMNS = ["doc_id", "position", "stretch"]


def find_verified_repeats(
    segments_df: DataFrame, window_size: int, workspace: Workspace
) -> DataFrame:
    """Return spans covering every window that also occurs in a document with a smaller `doc_id`.

    Each row of `segments_df` has a unique `stretch` id, a `doc_id`, a `start` offset in that
    document, and at least `window_size` space-separated `words`. Each span has its `stretch`, its
    `position` in the document, `n_words` and its `source` location. The result is valid only for
    the lifetime of `workspace`.
    """
    walks_df = _build_window_edges(segments_df, window_size)
    edges_df = workspace.store(_aggregate_repeated_edges(walks_df))
    paths_df = workspace.store(compact_paths(edges_df, window_size), replacing=edges_df)
    visits_df = force_sort_merge_join(walks_df).join(paths_df, EDGE_COLUMNS)
    visits_df = workspace.store(
        _add_visit_digests(visits_df, segments_df), replacing=paths_df
    )

    sources_df = visits_df.filter(F.struct(*LOCATION_COLUMNS) == F.col("source"))
    compared_df = visits_df.join(
        sources_df.select("source", F.col("digest").alias("expected")), "source"
    )
    compared_df = compared_df.withColumn("equal", F.col("digest") == F.col("expected"))
    compared_df = workspace.store(
        compared_df.drop("digest", "expected"), replacing=visits_df
    )
    duplicates_df = compared_df.filter(
        F.col("equal") & (F.col("doc_id") > F.col("source.doc_id"))
    )
    duplicates_df = duplicates_df.select("stretch", "position", "n_words", "source")

    collisions_df = compared_df.filter(~F.col("equal"))
    if collisions_df.isEmpty():
        return duplicates_df
    affected_ids_df = collisions_df.select(
        F.explode(F.array("stretch", "source.stretch")).alias("stretch")
    )
    affected_segments_df = segments_df.join(
        affected_ids_df.distinct(), "stretch", "left_semi"
    )
    return duplicates_df.unionByName(
        _find_exact_repeats(affected_segments_df, window_size)
    )


def _build_window_edges(segments_df: DataFrame, window_size: int) -> DataFrame:
    """Return the graph edge and location of each sliding window."""
    multipliers = odd_multipliers(window_size - 1)

    def hash_nodes(rows: Rows) -> Rows:
        for *location, words in rows:
            yield *location, hash_ngrams(hash_words(words), multipliers)

    texts_df = segments_df.select("stretch", "doc_id", "start", "words")
    walks_df = map_rows(
        texts_df, hash_nodes, "stretch long, doc_id long, start int, nodes array<long>"
    )
    n_edges = F.size("nodes") - 1
    edges = F.arrays_zip(
        F.slice("nodes", 1, n_edges).alias("tail"),
        F.slice("nodes", 2, n_edges).alias("head"),
    )
    exploded_df = walks_df.select(
        "stretch", "doc_id", "start", F.posexplode(edges).alias("step", "edge")
    )
    position = (F.col("start") + F.col("step")).alias("position")
    return exploded_df.select("edge.*", "doc_id", position, "stretch")


def _aggregate_repeated_edges(walks_df: DataFrame) -> DataFrame:
    """Return each repeated edge with its source and checksums of incoming and outgoing walks."""
    edges_df = walks_df.groupBy(*EDGE_COLUMNS).agg(
        F.min(F.struct(*LOCATION_COLUMNS)).alias("source"),
        F.max("doc_id").alias("last_doc_id"),
        F.bit_xor(F.xxhash64("stretch", "position")).alias("entering"),
        F.bit_xor(F.xxhash64("stretch", F.col("position") + 1)).alias("leaving"),
    )
    return edges_df.filter(F.col("source.doc_id") < F.col("last_doc_id")).drop(
        "last_doc_id"
    )


def compact_paths(edges_df: DataFrame, window_size: int) -> DataFrame:
    """Return the first edge, `source` and `n_words` of each nonbranching path.

    Incoming and outgoing edges are joined on node and walk checksum. An unmatched outgoing edge
    starts a path, and an unmatched incoming edge ends one. Paths are sequential within their source
    segment, so the n-th start pairs with the n-th end, avoiding edge-by-edge traversal.
    """
    incoming_df = edges_df.selectExpr(
        "head AS node", "leaving AS walks", "source AS last"
    )
    outgoing_df = edges_df.selectExpr(
        "tail AS node", "entering AS walks", "source", *EDGE_COLUMNS
    )
    joined_df = incoming_df.join(outgoing_df, ["node", "walks"], "full")
    unmatched_df = joined_df.filter(F.isnull("last") | F.isnull("source"))
    location = F.coalesce("source", "last")
    is_path_end = F.isnull("source")
    source_window = Window.partitionBy(location.stretch).orderBy(
        location.position, is_path_end
    )
    n_edges = F.lead("last.position").over(source_window) - F.col("source.position") + 1
    paths_df = unmatched_df.withColumn("n_words", n_edges + window_size - 1).filter(
        ~is_path_end
    )
    return paths_df.select(*EDGE_COLUMNS, "source", "n_words")


def _add_visit_digests(visits_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Add a SHA-256 `digest` of the words covered by each path occurrence."""

    def compute_digests(rows: Rows) -> Rows:
        for segment_id, doc_id, start, text, *visit_arrays in rows:
            words = text.split()
            for position, n_words, *source in zip(*visit_arrays):
                span = b" ".join(words[position - start : position - start + n_words])
                yield doc_id, position, segment_id, n_words, tuple(source), sha256(
                    span
                ).digest()

    visit = F.struct("position", "n_words", "source")
    grouped_df = visits_df.groupBy("stretch").agg(F.collect_list(visit).alias("visits"))
    fields = ["position", "n_words", *(f"source.{name}" for name in LOCATION_COLUMNS)]
    array_cols = (
        F.col(f"visits.{name}").alias(name.replace(".", "_")) for name in fields
    )
    texts_df = segments_df.join(grouped_df, "stretch").select(
        "stretch", "doc_id", "start", "words", *array_cols
    )
    location_ddl = "doc_id long, position int, stretch long"
    return map_rows(
        texts_df,
        compute_digests,
        f"{location_ddl}, n_words int, source struct<{location_ddl}>, digest binary",
    )


def _find_exact_repeats(segments_df: DataFrame, window_size: int) -> DataFrame:
    """Find duplicate windows in a small set of segments by comparing words instead of hashes."""

    def generate_windows(rows: Rows) -> Rows:
        for segment_id, doc_id, start, text in rows:
            words = text.split()
            for i in range(len(words) - window_size + 1):
                yield doc_id, start + i, segment_id, b" ".join(
                    words[i : i + window_size]
                )

    texts_df = segments_df.select("stretch", "doc_id", "start", "words")
    windows_df = map_rows(
        texts_df,
        generate_windows,
        "doc_id long, position int, stretch long, words binary",
    )
    sources_df = windows_df.groupBy("words").agg(
        F.min(F.struct(*LOCATION_COLUMNS)).alias("source")
    )
    joined_df = force_sort_merge_join(windows_df).join(
        add_stage_boundary(sources_df), "words"
    )
    duplicates_df = joined_df.filter(F.col("doc_id") > F.col("source.doc_id"))
    return duplicates_df.select(
        "stretch", "position", F.lit(window_size).alias("n_words"), "source"
    )
