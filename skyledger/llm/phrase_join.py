"""Candidate join between texts and phrases, for phrase sets too large to broadcast.

The join key is a phrase's anchor, the hash of its first few words, which is matched against each
text's word n-gram hashes. Few n-grams are anchors, so a size-capped bitmap filters out most others
before the shuffle. A saturated bitmap gives more false positives, but never false negatives.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import Rows, map_rows
from skyledger.llm.corpus import ROW_KEY_TYPE
from skyledger.llm.word_runs import odd_multipliers, hash_ngrams, hash_words
from skyledger.scratch import Workspace

ANCHOR_WORDS = 8
# The bitmap has one 64-bit slot per anchor, capped at this many slots (32 MB).
MOST_SLOTS = 2**22


def find_phrase_candidates(
    texts: DataFrame,
    phrases: DataFrame,
    normalize: Callable[[str], str],
    workspace: Workspace,
) -> DataFrame:
    """Return distinct candidate (`key`, `item`) pairs, a superset of the true phrase matches.

    `texts` has `key` and `text` columns. `phrases` has a numeric `item` and a `phrase` of at least
    one word, in the form `normalize` produces. The result is valid for the lifetime of `workspace`.
    """
    anchors = workspace.store(_hash_anchors(phrases))
    candidate_ngrams = workspace.store(
        _find_candidate_ngrams(texts, anchors, normalize)
    )
    pairs = workspace.store(
        candidate_ngrams.join(anchors, "anchor").select("key", "item").distinct()
    )
    workspace.free(anchors, candidate_ngrams)
    return pairs


def _hash_anchors(phrases: DataFrame) -> DataFrame:
    multipliers = odd_multipliers(ANCHOR_WORDS)

    def hash_prefixes(rows: Rows) -> Rows:
        for item, phrase in rows:
            word_hashes = hash_words(phrase.encode())[:ANCHOR_WORDS]
            yield item, len(word_hashes), hash_ngrams(
                word_hashes, multipliers[: len(word_hashes)]
            ).item()

    return map_rows(
        phrases.select("item", "phrase"),
        hash_prefixes,
        "item long, width int, anchor long",
    )


def _find_candidate_ngrams(
    texts: DataFrame, anchors: DataFrame, normalize: Callable[[str], str]
) -> DataFrame:
    """Return (`key`, `anchor`) rows for each text's distinct n-gram hashes that pass the bitmap."""
    widths = [width for (width,) in anchors.select("width").distinct().collect()]
    multipliers = odd_multipliers(ANCHOR_WORDS)
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(
        _build_anchor_bitmap(anchors)
    )

    def filter_ngrams(rows: Rows) -> Rows:
        bitmap = broadcast_bitmap.value
        for key, text in rows:
            word_hashes = hash_words(normalize(text).encode())
            for width in (width for width in widths if width <= len(word_hashes)):
                ngram_hashes = hash_ngrams(word_hashes, multipliers[:width])
                in_bitmap = (
                    bitmap[(ngram_hashes >> 6) % len(bitmap)] >> (ngram_hashes & 63) & 1
                )
                yield key, np.unique(ngram_hashes[in_bitmap == 1])

    candidates = map_rows(
        texts.select("key", "text"),
        filter_ngrams,
        f"key {ROW_KEY_TYPE}, anchors array<long>",
    )
    return candidates.select("key", F.explode("anchors").alias("anchor"))


def _build_anchor_bitmap(anchors: DataFrame) -> np.ndarray:
    """Set one bit per anchor: the low six bits select the bit, and the rest select the slot."""
    bitmap = np.zeros(min(anchors.count() + 1, MOST_SLOTS), np.int64)
    slot = F.pmod(F.shiftright("anchor", 6), F.lit(len(bitmap)))
    slot_masks = anchors.groupBy(slot).agg(
        F.expr("bit_or(shiftleft(1L, int(anchor & 63)))")
    )
    slots, masks = (column.to_numpy() for column in slot_masks.toArrow().columns)
    bitmap[slots] = masks
    return bitmap
