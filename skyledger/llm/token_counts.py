"""Exact BPE token counts, computed with a heap and a linked list without producing token ids."""

import json
from base64 import b64decode
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyledger.llm.batches import Rows, map_rows
from skyledger.llm.corpus import text_or_empty
from skyledger.llm.vocabulary import (
    ChunkCache,
    Vocabulary,
    read_byte_level_definition,
    broadcast_tokenizer,
    batch_texts,
    tokenizer_path,
)

# The standard byte-level BPE pre-tokenization regex. Rank files do not specify their own.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches a word and its leading spaces, which SentencePiece encodes as U+2581.
SENTENCEPIECE_WORD_PATTERN = regex.compile("▁+[^▁]*|[^▁]+")

TokenCounter = Callable[[Sequence[bytes]], list[int]]


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for every row, in one scan without a shuffle.

    `tokenizer_file` is a byte-level `.json`, a SentencePiece BPE `.model` with byte fallback, or a
    `.tiktoken` rank file, in which case texts are pre-tokenized with `split_pattern`.

    No BOS or EOS token is added. A special token in a text counts as one token with a `.json` file
    and as ordinary text otherwise. Null or empty text has zero bytes and tokens. Duplicate rows
    and null ids are counted like any other row, and empty input returns no rows. Other columns
    are ignored regardless of name. A word of n bytes takes O(n log n) time, with no length limit.
    """
    path = tokenizer_path(tokenizer_file)
    if path.suffix == ".tiktoken":
        definition = path.read_bytes()
        factory = partial(rank_file_counter, pattern=split_pattern)
    elif path.suffix == ".model":
        definition = path.read_bytes()
        factory = piece_counter
    else:
        definition = read_byte_level_definition(path)
        factory = token_counter
    get_counter = broadcast_tokenizer(docs.sparkSession, definition, factory)

    def count_partition(rows: Rows) -> Rows:
        for doc_ids, texts in batch_texts(rows):
            yield from zip(doc_ids, map(len, texts), get_counter()(texts))

    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).cast("binary"))
    return map_rows(texts, count_partition, "doc_id long, n_bytes long, n_tokens long")


def token_counter(definition: str) -> TokenCounter:
    """Build a function that counts the tokens in UTF-8 texts from a tokenizer's JSON definition."""
    vocabulary = Vocabulary(definition)
    merges = json.loads(definition)["model"]["merges"]
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}

    def count_chunk(chunk: str) -> int:
        return sum(
            1 if isinstance(word, int) else len(word) - count_merges(word, ranks)
            for word in vocabulary.pre_tokens(chunk)
        )

    cache = ChunkCache(count_chunk, pa.int64())

    def count_batch(texts: Sequence[bytes]) -> list[int]:
        chunk_counts = cache.per_text(texts)
        prefix_sums = np.concatenate([[0], np.cumsum(chunk_counts.values)])
        return np.diff(prefix_sums[chunk_counts.offsets.to_numpy()]).tolist()

    return count_batch


def rank_file_counter(definition: bytes, pattern: str = SPLIT_PATTERN) -> TokenCounter:
    """Build a token counter from a rank file with one base64 token and its rank per line."""
    lines = map(bytes.split, definition.splitlines())
    tokens = {
        b64decode(token).decode("latin-1"): int(rank)
        for token, rank in filter(None, lines)
    }
    ranks = _build_merge_ranks(tokens)
    split = regex.compile(pattern).finditer

    def count_word(word: str) -> int:
        symbols = word.encode().decode("latin-1")
        return 1 if symbols in tokens else len(symbols) - count_merges(symbols, ranks)

    cache = ChunkCache(count_word, pa.int64())
    return lambda texts: [
        sum(cache[match[0]] for match in split(text.decode())) for text in texts
    ]


def piece_counter(definition: bytes) -> TokenCounter:
    """Build a token counter from a SentencePiece model, running only the model's normalizer.

    Each character starts as one symbol, or falls back to its bytes if it is out of vocabulary.
    """
    model = SentencePieceProcessor(model_proto=definition)
    ids = range(len(model))
    special_checks = (model.is_byte, model.is_control, model.is_unknown)
    regular_ids = (i for i in ids if not any(check(i) for check in special_checks))
    tokens = {model.id_to_piece(i): -model.get_score(i) for i in regular_ids}
    # BPE scores are negated ranks. Other model types use log probabilities, which are not integers.
    mergeable = (
        rank.is_integer() and SENTENCEPIECE_WORD_PATTERN.fullmatch(tok)
        for tok, rank in tokens.items()
    )
    if (
        not all(mergeable)
        or not any(map(model.is_byte, ids))
        or any(map(model.is_unused, ids))
    ):
        raise ValueError("the model is not BPE within words with byte fallback")
    ranks = _build_merge_ranks(tokens)
    # User-defined symbols have a score of zero and are matched whole, without merging.
    if any(
        len(tok) - count_merges(tok, ranks) > 1
        for tok, rank in tokens.items()
        if rank == 0
    ):
        raise ValueError("the model has symbols that BPE does not make")

    def count_word(word: str) -> int:
        symbol_count = sum(1 if char in tokens else len(char.encode()) for char in word)
        return symbol_count - count_merges(word, ranks)

    def count_text(text: bytes) -> int:
        return sum(
            cache[word]
            for word in SENTENCEPIECE_WORD_PATTERN.findall(
                model.normalize(text.decode())
            )
        )

    cache = ChunkCache(count_word, pa.int64())
    return lambda texts: list(map(count_text, texts))


def _build_merge_ranks(tokens: Mapping[str, float]) -> dict[tuple[str, str], float]:
    """Map each mergeable pair of tokens to the rank of their concatenation."""
    return {
        (token[:i], token[i:]): rank
        for token, rank in tokens.items()
        for i in range(1, len(token))
        if token[:i] in tokens and token[i:] in tokens
    }


def count_merges(word: str, ranks: Mapping[tuple[str, str], float]) -> int:
    """Count the BPE merges in a word, applied lowest rank first and leftmost first on ties.

    The heap holds (rank, position of the left symbol) and uses lazy deletion: a merge leaves its
    neighbours' entries in place, and they are skipped as stale because the pair's rank has changed.
    """
    # The trailing None is a sentinel that neighbours both ends of the linked list.
    symbols = [*word, None]
    next_index = [*range(1, len(word) + 1)]
    prev_index = [*range(-1, len(word))]
    get_rank = ranks.get
    heap = [
        (rank, i)
        for i, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    merge_count = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merge_count += 1
        symbols[left] = merged = symbols[left] + symbols[right]
        symbols[right] = None
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return merge_count
