"""Benchmark decontamination using approximate word-level matching.

An item that allows k word insertions, deletions or substitutions is split into k + 1 pieces, so any
match must contain at least one piece exactly. A single Aho-Corasick automaton finds the pieces of
all items, and only the text around a hit is verified with Myers' bit-parallel edit distance (1999).

A small benchmark is broadcast to the executors. A large one is joined with the documents on piece
hashes, so each document is compared only with its candidate items.
"""

import logging
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.batches import Rows, map_rows
from skyledger.llm.corpus import ROW_KEY_TYPE, to_keyed_rows, row_key
from skyledger.llm.phrase_join import find_phrase_candidates
from skyledger.operators.joins import add_stage_boundary
from skyledger.scratch import Workspace, materialize

logger = logging.getLogger(__name__)

ERROR_PERCENT = 20
MIN_WORDS = 5
# Items below MIN_WORDS need this many characters, to skip stock answers like "none of the above".
MIN_CHARS = 15
BLOCK_CHARS = 4 * 2**20
# Kana and Han are written without spaces, so each character counts as a word.
CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
NORMALIZED_WORD_PATTERN = re.compile(rf"[^\W{CJK_RANGES}]+|[{CJK_RANGES}]")
MATCHES_TYPE = pa.list_(
    pa.struct({"distance": pa.int32(), "item_id": pa.int64(), "end_word": pa.int64()})
)

BenchmarkItem = tuple[int | None, str]


def match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_words: int = MIN_WORDS,
    block_chars: int = BLOCK_CHARS,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Return each input `row` as a struct with its benchmark `matches`, sorted by edit distance.

    Case, punctuation and spacing are ignored. An item of n words matches within n *
    `error_percent` / 100 word edits, rounded down. Each match has a `distance`, an `item_id` and
    an `end_word`, the exclusive word offset at which the first best match ends in the document.

    Items with fewer than `min_words` words must match exactly. Those that also have fewer than
    `min_chars` word characters, such as a null or a bare "yes", are not evidence of contamination
    and are ignored. The number of ignored items is logged as a warning.

    A benchmark of at most `block_chars` characters is broadcast, and the documents are scanned
    once without a shuffle. A larger one uses a join, which gives the same result and compares
    each document with at most roughly `block_chars` characters of items at a time.

    Null and empty texts match nothing, long texts are not truncated, and items are deduplicated.
    There is one output row per input row, even with a null id or an empty benchmark, and empty
    input gives empty output. Input columns are nested in `row` to avoid name collisions.
    """
    if not 0 <= error_percent < 100 or min(min_words, min_chars) < 1:
        raise ValueError(
            "the error must be below 100 percent, and an item needs a word"
        )
    items = benchmark.select("item_id", F.make_valid_utf8("text").alias("text"))
    total_chars, total_items = items.select(
        F.sum(F.length("text")), F.count_distinct(F.struct("*"))
    ).first()
    items = items.where("text != ''").distinct()
    if (num_blocks := ceil((total_chars or 0) / block_chars)) > 1:
        return _match_by_join(
            docs, items, total_items, error_percent, min_words, min_chars, num_blocks
        )
    normalized_items = list(_normalize_items(items.collect(), min_words, min_chars))
    _log_ignored(total_items, len(normalized_items))
    return _match_by_broadcast(docs, normalized_items, error_percent, min_words)


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Drop rows in which `match_benchmark` finds a match, leaving the rest unchanged."""
    return (
        match_benchmark(docs, benchmark, **options)
        .where(F.size("matches") == 0)
        .select("row.*")
    )


def normalize_words(text: str | None) -> list[str]:
    """Split text into words after NFKC normalization and case folding."""
    return NORMALIZED_WORD_PATTERN.findall(
        unicodedata.normalize("NFKC", text or "").casefold()
    )


def _normalize_text(text: str | None) -> str:
    return " ".join(normalize_words(text))


def _normalize_items(
    items: Iterable[BenchmarkItem], min_words: int, min_chars: int
) -> Iterator[BenchmarkItem]:
    for item_id, text in items:
        words = normalize_words(text)
        if len(words) >= min_words or sum(map(len, words)) >= min_chars:
            yield item_id, " ".join(words)


def _log_ignored(total_items: int, searched_items: int) -> None:
    if ignored_items := total_items - searched_items:
        logger.warning(
            "%d of %d benchmark items are ignored as too short",
            ignored_items,
            total_items,
        )


def _match_by_broadcast(
    docs: DataFrame, items: list[BenchmarkItem], error_percent: int, min_words: int
) -> DataFrame:
    row = F.struct("*").alias("row")
    if not items:
        return docs.select(
            row, F.array().cast(from_arrow_type(MATCHES_TYPE)).alias("matches")
        )
    broadcast_items = docs.sparkSession.sparkContext.broadcast(items)

    @F.arrow_udf(from_arrow_type(MATCHES_TYPE))
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PieceIndex(broadcast_items.value, error_percent, min_words)
        for texts in batches:
            yield pa.array(
                [index.matches(normalize_words(text.as_py())) for text in texts],
                MATCHES_TYPE,
            )

    matches = F.array_distinct(find_matches(F.make_valid_utf8("text")))
    return docs.select(row, F.sort_array(matches).alias("matches"))


def _match_by_join(
    docs: DataFrame,
    items: DataFrame,
    total_items: int,
    error_percent: int,
    min_words: int,
    min_chars: int,
    num_blocks: int,
) -> DataFrame:
    def split_items(rows: Rows) -> Rows:
        for item_id, text in _normalize_items(rows, min_words, min_chars):
            yield item_id, text, [
                piece for piece, _ in _split_item(text, error_percent, min_words)
            ]

    def verify_candidates(rows: Rows) -> Rows:
        for key, text, *candidates in rows:
            index = PieceIndex(list(zip(*candidates)), error_percent, min_words)
            yield from ((key, match) for match in index.matches(normalize_words(text)))

    texts = docs.select(row_key(), F.make_valid_utf8("text").alias("text"))
    with Workspace() as workspace:
        items = map_rows(
            items, split_items, "item_id long, words string, pieces array<string>"
        )
        items = workspace.store(
            items.withColumn("item", F.monotonically_increasing_id())
        )
        _log_ignored(total_items, items.count())
        pieces = items.select("item", F.explode("pieces").alias("phrase"))
        candidates = (
            find_phrase_candidates(texts, pieces, _normalize_text, workspace)
            .join(items, "item")
            .groupBy("key", F.pmod(F.xxhash64("item"), F.lit(num_blocks)))
            .agg(F.collect_list(F.struct("item_id", "words")).alias("items"))
            .select("key", "items.item_id", "items.words")
        )
        match_type = from_arrow_type(MATCHES_TYPE.value_type).simpleString()
        verified = map_rows(
            texts.join(add_stage_boundary(candidates), "key"),
            verify_candidates,
            f"key {ROW_KEY_TYPE}, match {match_type}",
        )
        matches = F.sort_array(F.collect_set("match")).alias("matches")
        matches_by_key = materialize(verified.groupBy("key").agg(matches))
    joined = to_keyed_rows(docs).join(matches_by_key, "key", "left")
    return joined.select("row", F.coalesce("matches", F.array()).alias("matches"))


def _max_edits(item_words: Sequence[str], error_percent: int, min_words: int) -> int:
    return len(item_words) * error_percent // 100 if len(item_words) >= min_words else 0


def _split_item(
    text: str, error_percent: int, min_words: int
) -> Iterator[tuple[str, int]]:
    """Split an item that allows k edits into k + 1 pieces, each with its end word offset."""
    words = text.split(" ")
    num_pieces = _max_edits(words, error_percent, min_words) + 1
    for start, end in pairwise(
        len(words) * i // num_pieces for i in range(num_pieces + 1)
    ):
        yield " ".join(words[start:end]), end


class PieceIndex:
    """Aho-Corasick index of item pieces. Item texts must be normalized, space-separated words."""

    def __init__(
        self, items: Sequence[BenchmarkItem], error_percent: int, min_words: int = 1
    ):
        self._items = items
        self._error_percent = error_percent
        self._fewest_words = min_words
        postings_by_piece = defaultdict(list)
        for item_index, (_, text) in enumerate(items):
            for piece, end in _split_item(text, error_percent, min_words):
                postings_by_piece[f" {piece} "].append((item_index, end))
        self._automaton = Automaton()
        for piece, postings in postings_by_piece.items():
            self._automaton.add_word(piece, postings)
        self._automaton.make_automaton()

    def matches(self, words: Sequence[str]) -> list[tuple[int, int | None, int]]:
        """Return (distance, id, end offset) for each item found in `words` within its edit limit."""
        results = []
        for item_index, starts in self._suggested_starts(words).items():
            item_id, text = self._items[item_index]
            item_words = text.split(" ")
            max_edits = _max_edits(item_words, self._error_percent, self._fewest_words)
            distance, end = min(
                best_alignment(item_words, words, *span)
                for span in _merge_overlapping_ranges(
                    (start - max_edits, start + len(item_words) + max_edits)
                    for start in starts
                )
            )
            if distance <= max_edits:
                results.append((distance, item_id, end))
        return results

    def _suggested_starts(self, words: Sequence[str]) -> dict[int, set[int]]:
        """Return candidate start offsets per item, assuming no edits before the matched piece."""
        padded_text = f" {' '.join(words)} "
        starts = defaultdict(set)
        char_offset = word_offset = 0
        for end_char, postings in self._automaton.iter(padded_text):
            word_offset += padded_text.count(" ", char_offset, end_char)
            char_offset = end_char
            for item_index, piece_end in postings:
                starts[item_index].add(word_offset - piece_end)
        return starts


def best_alignment(
    pattern: Sequence[str], words: Sequence[str], start: int, stop: int
) -> tuple[int, int]:
    """Return the edit distance and end offset of the best `pattern` match in `words[start:stop]`.

    A column of the distance matrix is stored as two bit vectors: `vert_pos` marks the rows with a
    delta of +1 and `vert_neg` those with -1. Each word updates it in a few integer operations.
    """
    word_masks = defaultdict(int)
    for row, word in enumerate(pattern):
        word_masks[word] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, start
    for end, word in enumerate(words[start:stop], start + 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


def _merge_overlapping_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping ranges of equal length so that no word is compared twice."""
    merged = []
    for start, stop in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = stop
        else:
            merged.append([max(start, 0), stop])
    return merged
