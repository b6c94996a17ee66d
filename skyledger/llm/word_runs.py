"""Hashing of word n-grams."""

import numpy as np
from xxhash import xxh3_64_intdigest


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each whitespace-separated word."""
    return np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)


def hash_ngrams(word_hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Hash each n-gram, where n is `len(multipliers)`. Requires at least n word hashes."""
    return np.correlate(word_hashes, multipliers).view(np.int64)


def odd_multipliers(length: int) -> np.ndarray:
    """Return a deterministic, pseudorandom odd multiplier for each position in an n-gram."""
    return np.array(
        [xxh3_64_intdigest(b"%d" % i) | 1 for i in range(length)], np.uint64
    )
