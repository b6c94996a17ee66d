"""Exact substring deduplication: remove long passages that appear in an earlier document.

Most word windows in a corpus are unique and can be ruled out without shuffling them. Identical
windows share a minimizer (the smallest hash of their shorter n-grams), and one minimizer covers
many consecutive windows. Only spans whose minimizers occur in multiple documents are added to the
De Bruijn graph, and identical spans are added once. Neither step introduces false negatives.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import Rows, map_rows
from skyledger.llm.corpus import edition, text_or_empty
from skyledger.llm.de_bruijn import find_verified_repeats
from skyledger.llm.word_runs import odd_multipliers, hash_ngrams, hash_words
from skyledger.operators.joins import add_stage_boundary
from skyledger.scratch import Workspace, materialize
from skyledger.session import setting

WINDOW_WORDS = 50
ROW_KEY_COLUMNS = ["doc_id", "edition"]
WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")
# Every step is materialized, so its shuffle files can be deleted immediately instead of accumulating.
SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeats(docs: DataFrame, window_size: int = WINDOW_WORDS) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, original `n_words` and `n_removed`.

    A word and its trailing whitespace are removed if the word is part of `window_size` consecutive
    words that also appear in an input document with a smaller ID. Repeats within a document, or
    between rows with the same ID, are therefore kept. Rows with a null ID are neither modified
    nor used as a source. Null, empty and short texts are returned unchanged, and long texts are
    processed in full. Duplicate rows each produce an output row, and empty input returns no rows.
    Other columns are ignored regardless of name.
    """

    def remove_spans(rows: Rows) -> Rows:
        for doc_id, text, starts, stops in rows:
            if not starts:
                yield doc_id, text, len((text or b"").split()), 0
                continue
            words = WORD_AND_SPACE_PATTERN.findall(text)
            retained_words, cursor = [], 0
            for start, stop in _merge_ranges(starts, stops):
                retained_words += words[cursor:start]
                cursor = stop
            retained_words += words[cursor:]
            indent = text[: len(text) - len(text.lstrip())]
            yield doc_id, indent + b"".join(retained_words), len(words), len(
                words
            ) - len(retained_words)

    spans_df = find_repeated_spans(docs, window_size).withColumn(
        "stop", F.col("start") + F.col("n_words")
    )
    texts_df = docs.select("doc_id", edition(), F.col("text").cast("binary"))
    joined_df = texts_df.join(
        _collect_ranges_per_row(spans_df), ROW_KEY_COLUMNS, "left"
    ).drop("edition")
    deduplicated_df = map_rows(
        joined_df,
        remove_spans,
        "doc_id long, text binary, n_words long, n_removed long",
    )
    return deduplicated_df.withColumn("text", F.col("text").cast("string"))


def find_repeated_spans(docs: DataFrame, window_size: int = WINDOW_WORDS) -> DataFrame:
    """Return word spans that together cover exactly the text removed by `remove_repeats`.

    Each span has its row's `doc_id` and `edition`, its `start` and `n_words`, and the
    `source_doc_id` and `source_start` of the matching occurrence. Spans may overlap.
    """
    if window_size < 2:
        raise ValueError("a window needs at least two words")
    texts_df = docs.select(
        "doc_id", edition(), text_or_empty().cast("binary").alias("text")
    ).dropna()
    with setting(
        docs.sparkSession, SHUFFLE_CLEANUP_CONF_KEY, "true"
    ), Workspace() as workspace:
        segments_df = workspace.store(_segment_by_minimizer(texts_df, window_size))
        ranges_df = workspace.store(
            _find_shared_ranges(segments_df), replacing=segments_df
        )
        spans_df = workspace.store(
            _extract_candidate_spans(texts_df, ranges_df, window_size),
            replacing=ranges_df,
        )
        spans_df = workspace.store(_add_first_occurrence(spans_df), replacing=spans_df)

        is_duplicate = F.col("doc_id") > F.col("source.doc_id")
        verified_df = find_verified_repeats(
            spans_df.filter(~is_duplicate).drop("source"), window_size, workspace
        )
        verified_df = verified_df.join(
            spans_df.select("stretch", *ROW_KEY_COLUMNS), "stretch"
        )
        source_exprs = [
            "source.doc_id AS source_doc_id",
            "source.position AS source_start",
        ]
        graph_matches_df = verified_df.selectExpr(
            *ROW_KEY_COLUMNS, "position AS start", "n_words", *source_exprs
        )
        duplicates_df = spans_df.filter(is_duplicate).selectExpr(
            *ROW_KEY_COLUMNS, "start", "n_words", *source_exprs
        )
        return materialize(graph_matches_df.unionByName(duplicates_df))


def _segment_by_minimizer(texts_df: DataFrame, window_size: int) -> DataFrame:
    """Return the ranges [`start`, `stop`) of consecutive windows that share a `minimizer`."""
    multipliers = odd_multipliers(max(1, window_size // 3))

    def compute_segments(rows: Rows) -> Rows:
        for doc_id, text_hash, text in rows:
            word_hashes = hash_words(text)
            if len(word_hashes) >= window_size:
                minimizers = _sliding_min(
                    hash_ngrams(word_hashes, multipliers),
                    window_size - len(multipliers) + 1,
                )
                boundaries = np.flatnonzero(
                    np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
                )
                yield doc_id, text_hash, minimizers[boundaries[:-1]], boundaries[
                    :-1
                ], boundaries[1:]

    array_fields = "minimizer array<long>, start array<long>, stop array<long>"
    segments_df = map_rows(
        texts_df, compute_segments, f"doc_id long, edition long, {array_fields}"
    )
    return segments_df.select(
        *ROW_KEY_COLUMNS, F.inline(F.arrays_zip("minimizer", "start", "stop"))
    )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_shared_ranges(segments_df: DataFrame) -> DataFrame:
    in_multiple_docs = (F.min("doc_id") < F.max("doc_id")).alias("shared")
    shared_minimizers_df = (
        segments_df.groupBy("minimizer").agg(in_multiple_docs).filter("shared")
    )
    return _collect_ranges_per_row(
        segments_df.join(
            add_stage_boundary(shared_minimizers_df), "minimizer", "left_semi"
        )
    )


def _collect_ranges_per_row(ranges_df: DataFrame) -> DataFrame:
    """Collect each row's sorted ranges into `starts` and `stops`; text length bounds the array sizes."""
    sorted_ranges = F.sort_array(F.collect_set(F.struct("start", "stop")))
    grouped_df = ranges_df.groupBy(*ROW_KEY_COLUMNS).agg(sorted_ranges.alias("ranges"))
    return add_stage_boundary(
        grouped_df.selectExpr(
            *ROW_KEY_COLUMNS, "ranges.start AS starts", "ranges.stop AS stops"
        )
    )


def _extract_candidate_spans(
    texts_df: DataFrame, ranges_df: DataFrame, window_size: int
) -> DataFrame:
    """Extract the words covered by each contiguous range of potentially duplicated windows."""

    def extract_spans(rows: Rows) -> Rows:
        for doc_id, text_hash, text, starts, stops in rows:
            words = text.split()
            for start, stop in _merge_ranges(starts, stops):
                span_words = words[start : stop + window_size - 1]
                yield doc_id, text_hash, start, len(span_words), b" ".join(span_words)

    schema = "doc_id long, edition long, start int, n_words int, words binary"
    spans_df = map_rows(
        texts_df.join(ranges_df, ROW_KEY_COLUMNS), extract_spans, schema
    ).distinct()
    return spans_df.withColumns(
        {
            "stretch": F.monotonically_increasing_id(),
            "digest": F.unhex(F.sha2("words", 256)),
        }
    )


def _add_first_occurrence(spans_df: DataFrame) -> DataFrame:
    """Add each span's first occurrence as `source`, and set `words` to null in all other documents."""
    location = F.struct("doc_id", F.col("start").alias("position"))
    sources_df = spans_df.groupBy("digest").agg(F.min(location).alias("source"))
    source_words = F.when(F.col("doc_id") == F.col("source.doc_id"), F.col("words"))
    return (
        spans_df.join(add_stage_boundary(sources_df), "digest")
        .withColumn("words", source_words)
        .drop("digest")
    )


def _merge_ranges(
    starts: Sequence[int], stops: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Merge overlapping or adjacent ranges. The input must be sorted by start."""
    merged_start, merged_stop = starts[0], stops[0]
    for start, stop in zip(starts, stops):
        if start > merged_stop:
            yield merged_start, merged_stop
            merged_start = start
        merged_stop = max(merged_stop, stop)
    yield merged_start, merged_stop
