"""Byte-level BPE tokenizer loading, pre-tokenization and chunk caching.

Because words repeat, texts are split into chunks in batches, at guaranteed pre-token
boundaries, and each Python worker caches the result per chunk to avoid recomputing it.
"""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skyledger.llm.batches import Rows

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
GROUP_BYTES, GROUP_ROWS = 4 * 2**20, 10_000
# Per-worker cache limits on entry count and chunk length in characters (about 100 MB in total).
REMEMBERED_CHUNKS = 600_000
MAX_CACHED_CHUNK_LENGTH = 32

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SUBSTITUTE_CODE_POINTS = iter(range(0x100, 0x200))
BYTE_SYMBOLS = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else next(_SUBSTITUTE_CODE_POINTS))
    for byte in range(256)
)


def tokenizer_path(file: str | None) -> Path:
    """Return `file` as a path, defaulting to `DEFAULT_TOKENIZER_FILE` in `$TOKENIZER_DIR`."""
    return (
        Path(file)
        if file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )


def read_byte_level_definition(path: Path) -> str:
    """Read a tokenizer JSON file as text, raising `ValueError` unless it is plain byte-level BPE."""
    definition = path.read_text(encoding="utf-8")
    if not _is_plain_byte_level(json.loads(definition)):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def broadcast_tokenizer[Definition, Tool](
    spark: SparkSession, definition: Definition, factory: Callable[[Definition], Tool]
) -> Callable[[], Tool]:
    """Broadcast a tokenizer definition and return a getter that calls `factory` once per worker."""
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_tokenizer() -> Tool:
        # Workers reuse their copy of a broadcast across tasks, so the cached instance persists.
        if "tool" not in broadcast_state.value:
            broadcast_state.value["tool"] = factory(broadcast_state.value["definition"])
        return broadcast_state.value["tool"]

    return get_tokenizer


def _is_plain_byte_level(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_features = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "ignore_merges")),
        *map(model.get, ("continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[option]
            for token in definition["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(
            re.search(r"[\s!-/]", token["content"])
            for token in definition["added_tokens"]
        ),
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_features)
    )


class Vocabulary:
    """Worker-local tokenizer wrapper."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        self._special_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str

    def pre_tokens(self, chunk: str) -> list[str | int]:
        """Split a chunk into BPE pre-tokens, each encoded with one symbol per byte.

        Special tokens bypass BPE merges and are returned as token IDs.
        """
        if chunk.removeprefix(" ").isalpha():
            return [chunk.encode().decode("latin-1").translate(BYTE_SYMBOLS)]
        tokens = []
        for part in self._special.split(chunk):
            if part in self._special_ids:
                tokens.append(self._special_ids[part])
            else:
                tokens += [symbols for symbols, _ in self._pre_tokenize(part)]
        return tokens


class ChunkCache(dict):
    """Bounded memoization cache for a per-chunk function whose results have Arrow type `kind`."""

    def __init__(self, compute: Callable[[str], object], kind: pa.DataType):
        super().__init__()
        self._compute, self._kind = compute, kind

    def __missing__(self, chunk: str) -> object:
        result = self._compute(chunk)
        if len(self) >= REMEMBERED_CHUNKS:
            # Frequent chunks tend to appear early, so evict the newer half of the cache.
            oldest_entries = dict(islice(self.items(), REMEMBERED_CHUNKS // 2))
            self.clear()
            self.update(oldest_entries)
        if len(chunk) <= MAX_CACHED_CHUNK_LENGTH:
            self[chunk] = result
        return result

    def per_text(self, texts: Sequence[bytes]) -> pa.LargeListArray:
        """Return the ordered list of chunk results for each UTF-8 encoded text."""
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        chunk_offsets = _find_safe_split_points(
            np.frombuffer(data, np.uint8), text_offsets
        )
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, *map(pa.py_buffer, (chunk_offsets, data))
        )
        encoded = chunks.dictionary_encode()
        results = [
            self[chunk] for chunk in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        ordered_results = pa.array(results, self._kind).take(encoded.indices)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(chunk_offsets, text_offsets), ordered_results
        )


def batch_texts(rows: Rows) -> Iterator[tuple[list, list[bytes]]]:
    """Group `(doc_id, text)` rows into batches, flushing at `GROUP_BYTES` or `GROUP_ROWS`."""
    ids, texts, batch_bytes = [], [], 0
    for doc_id, text in rows:
        if batch_bytes >= GROUP_BYTES or len(ids) >= GROUP_ROWS:
            yield ids, texts
            ids, texts, batch_bytes = [], [], 0
        ids.append(doc_id)
        texts.append(text)
        batch_bytes += len(text)
    yield ids, texts


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token can span, including the text boundaries.

    It is safe to split between a printable character and a following space or line feed,
    between a letter and following punctuation from "!" to "/", and between a single line feed
    and a following letter.
    """

    def in_range(low: int, high: int) -> np.ndarray:
        return (data >= low) & (data <= high)

    is_printable = in_range(ord("!"), ord("~"))
    # These UTF-8 lead bytes start two-byte characters, none of which is whitespace.
    is_printable[1:] |= in_range(0xC3, 0xDF)[:-1]
    is_letter = in_range(ord("a"), ord("z")) | in_range(ord("A"), ord("Z"))
    is_line_feed = data == ord("\n")
    is_whitespace = (data == ord(" ")) | is_line_feed
    is_punctuation = in_range(ord("!"), ord("/"))
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = (is_printable[:-1] & is_whitespace[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    split_mask[2:-1] |= is_printable[:-2] & is_line_feed[1:-1] & is_letter[2:]
    split_mask[text_offsets] = True
    return np.flatnonzero(split_mask)
