"""Tests for token counting and sequence packing against the reference tokenizer libraries."""

import json
import sys
import zlib
from base64 import b64decode
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from skyledger.llm import queries
from skyledger.llm.packing import (
    power_of_two_chunks,
    bucket_by_length,
    tokenize_and_chunk,
    token_encoder,
    write_buckets,
)
from skyledger.llm.token_counts import (
    SPLIT_PATTERN,
    count_merges,
    count_tokens,
    piece_counter,
    rank_file_counter,
    token_counter,
)
from skyledger.llm.vocabulary import ChunkCache, Vocabulary
from tests.llm.corpora import (
    NO_BREAK_SPACE,
    to_sorted_tuples,
    generate_text,
    table,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    NO_BREAK_SPACE,
    "\x1c",
    "\x85",
    "'s",
    "'",
    ".",
    ",",
    "_",
    "7",
    "½",
]
WORDS = [
    "the",
    "A",
    "!!",
    "-",
    "é",
    "語",
    "<|endoftext|>",
    "<|end",
    "<s>",
    "▁",
    " " * 17,
]
FRAGMENTS = st.sampled_from([*EDGE_CASE_FRAGMENTS, *WORDS]) | st.text(max_size=3)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file):
    return Vocabulary(tokenizer_file.read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def count(tokenizer_file):
    return token_counter(tokenizer_file.read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    return token_encoder(tokenizer_file.read_text(encoding="utf-8"))


@pytest.fixture(
    scope="module",
    params=[
        "byte_bpe_50k.tiktoken",
        "byte_bpe_multi_50k.tiktoken",
        "piece_bpe_32k.model",
    ],
)
def other_format(request, tokenizer_file):
    """Return the path, token counter and reference encoder for a tiktoken or SentencePiece file."""
    path = tokenizer_file.with_name(request.param)
    if path.suffix == ".model":
        return (
            path,
            piece_counter(path.read_bytes()),
            SentencePieceProcessor(str(path)).encode,
        )
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return path, rank_file_counter(path.read_bytes()), encoding.encode_ordinary


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), max_size=3))
def test_token_counts_and_ids_match_reference(count, encode, library_ids, texts):
    expected = list(map(library_ids, texts))
    raw = [text.encode() for text in texts]
    assert count(raw) == list(map(len, expected))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(raw)] == expected


@settings(max_examples=1000, deadline=None)
@given(st.lists(FRAGMENTS, max_size=12).map("".join))
def test_tiktoken_and_sentencepiece_counts_match_reference(other_format, text):
    _, count, reference_encode = other_format
    assert count([text.encode()]) == [len(reference_encode(text))]


def test_count_tokens_supports_tiktoken_and_sentencepiece(
    spark, documents, other_format
):
    path, _, reference_encode = other_format
    actual = (
        count_tokens(table(spark, documents), str(path))
        .select("doc_id", "n_tokens")
        .collect()
    )
    expected = [
        (doc_id, len(reference_encode(text or ""))) for doc_id, text in documents
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


@pytest.mark.parametrize("trait, value", [("get_score", -2.5), ("is_byte", False)])
def test_rejects_unsupported_sentencepiece_models(
    tokenizer_file, monkeypatch, trait, value
):
    monkeypatch.setattr(SentencePieceProcessor, trait, lambda *_: value)
    with pytest.raises(ValueError, match="not BPE"):
        piece_counter(tokenizer_file.with_name("piece_bpe_32k.model").read_bytes())


def test_python_and_pre_tokenizer_agree_on_letters_and_whitespace(vocabulary):
    pre_tokenize = vocabulary.tokenizer.pre_tokenizer.pre_tokenize_str
    assert (
        len(pre_tokenize("".join(filter(str.isalpha, map(chr, range(sys.maxunicode))))))
        == 1
    )
    assert all(
        len(pre_tokenize(f"{chr(code_point)} ")) == 2
        for code_point in range(0xC0, 0x800)
    )


def test_bpe_merges_lowest_rank_first_then_leftmost():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("abc", {("b", "c"): 1, ("a", "b"): 0, ("ab", "c"): 2}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == 0


def test_counts_tokens_in_very_long_word(count, library_ids):
    word = generate_text(1, 30_000).replace(" ", "") + "a" * 50_001
    assert count([word.encode()]) == [len(library_ids(word))]


def test_chunk_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr("skyledger.llm.vocabulary.REMEMBERED_CHUNKS", 3)
    cache = ChunkCache(len, pa.int64())
    assert [cache["x" * size] for size in range(100)] == list(range(100)) and len(
        cache
    ) <= 3


def test_token_counts_query_matches_reference(spark, corpus, documents, library_ids):
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            n_tokens := len(library_ids(text)),
            n_tokens > 1024,
        )
        for doc_id, text in documents
    ]
    assert to_sorted_tuples(
        queries.token_counts(spark, corpus).collect()
    ) == to_sorted_tuples(expected)


def test_rejects_unsupported_tokenizer(spark, tokenizer_file, tmp_path):
    config = json.loads(tokenizer_file.read_bytes()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(table(spark, []), str(tmp_path / "other.json"))


def test_chunk_lengths_follow_binary_decomposition():
    assert list(power_of_two_chunks(21, 8)) == [(0, 8), (8, 8), (16, 4), (20, 1)]
    assert list(power_of_two_chunks(8, 8)) == [(0, 8)]


def test_chunks_cover_each_token_exactly_once(spark, corpus, documents, library_ids):
    expected = []
    for doc_id, text in documents:
        ids = np.array([*library_ids(text), 1], "<u4")
        n_full, remainder = divmod(len(ids), 2048)
        lengths = [2048] * n_full + [
            1 << bit for bit in range(10, -1, -1) if remainder >> bit & 1
        ]
        for end, length in zip(np.cumsum(lengths).tolist(), lengths):
            checksum = zlib.crc32(ids[end - length : end])
            expected.append((doc_id, end - length, length, checksum, len(ids)))
    chunks = queries.packed_pieces(spark, corpus).orderBy("sequence_id").collect()
    assert to_sorted_tuples(chunk[:5] for chunk in chunks) == to_sorted_tuples(expected)
    assert [(chunk.sequence_id, chunk.offset) for chunk in chunks] == [
        (sequence_id, 0) for sequence_id in range(len(chunks))
    ]
    assert [chunk.length for chunk in chunks] == sorted(
        chunk.length for chunk in chunks
    )


def test_written_buckets_decode_to_original_texts(spark, vocabulary, tmp_path):
    texts = {doc_id: generate_text(doc_id, 3 * doc_id) for doc_id in range(30)}
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(table(spark, texts.items())), longest=16
    )
    write_buckets(
        bucket_by_length(chunks_df, tokens_per_batch=32), str(tmp_path / "out")
    )
    written_chunks = (
        spark.read.parquet(str(tmp_path / "out")).orderBy("start").collect()
    )

    ids_by_doc = defaultdict(list)
    for chunk in written_chunks:
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert {
        doc_id: vocabulary.tokenizer.decode(ids[:-1])
        for doc_id, ids in ids_by_doc.items()
    } == texts
    batch_sizes = Counter((chunk.length, chunk.batch) for chunk in written_chunks)
    for (length, batch), n_sequences in batch_sizes.items():
        assert n_sequences * length == 32 or (length, batch + 1) not in batch_sizes


def test_max_sequence_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_chunk(table(spark, []), longest=1000)


def test_count_tokens_ignores_extra_columns(spark):
    docs_df = with_conflicting_columns(table(spark, [(1, "a b")]))
    assert count_tokens(docs_df).collect() == [(1, 3, 2)]


@pytest.mark.parametrize("query", [queries.token_counts, queries.packed_pieces])
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
