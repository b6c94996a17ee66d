"""Tests comparing pigeonhole-filtered matching with a full edit-distance matrix."""

import random
from bisect import insort
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.decontamination import (
    PieceIndex,
    best_alignment,
    decontaminate,
    match_benchmark,
    normalize_words,
)
from tests.llm.corpora import (
    make_edge_case_documents,
    to_sorted_tuples,
    generate_text,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def word_lists(min_size, max_size):
    return st.lists(
        st.sampled_from(["a", "b", "ab"]), min_size=min_size, max_size=max_size
    )


def reference_alignment(pattern, words):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, word in enumerate(words, 1):
        prev_column, column = column, [0]
        for row, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (word != pattern_word),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(deadline=None)
@given(word_lists(1, 8) | word_lists(60, 80), word_lists(0, 100))
def test_bit_parallel_distance_matches_reference(pattern, words):
    assert best_alignment(pattern, words, 0, len(words)) == reference_alignment(
        pattern, words
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(word_lists(1, 14), min_size=1, max_size=4),
    word_lists(0, 50),
    st.integers(0, 60),
)
def test_index_finds_all_items_within_max_edit_distance(items, words, percent):
    expected = []
    for item_id, item in enumerate(items):
        distance, end = reference_alignment(item, words)
        if 100 * distance <= percent * len(item):
            expected.append((distance, item_id, end))
    index = PieceIndex(list(enumerate(map(" ".join, items))), percent)
    assert sorted(index.matches(words)) == sorted(expected)


def test_normalize_words_ignores_case_punctuation_and_width():
    assert normalize_words("Straße, ＷＩＤＥ\n日本!") == ["strasse", "wide", "日", "本"]


@pytest.mark.parametrize("block_chars", [10**6, 1])
def test_edited_items_match_within_max_edit_distance(spark, block_chars):
    item = generate_text("item", 20).split()
    other_text = generate_text("other", 9)
    null_id_text = generate_text("unnamed", 9)
    four_edits = ["x", *item[1:5], *item[6:10], "y", *item[10:17], "z", *item[18:]]
    five_edits = [*four_edits[:12], "w", *four_edits[13:]]
    docs = [
        (1, f"{generate_text(1, 50_000)} {'!  '.join(item).upper()}"),
        (2, f"{' '.join(four_edits)}\n{other_text}"),
        (3, f"yes {' '.join(five_edits)}"),
        (None, null_id_text),
    ]
    items = [
        *[(7, " ".join(item))] * 2,
        (8, other_text),
        (None, null_id_text),
        (9, "yes"),
        (10, None),
    ]
    matches_df = match_benchmark(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA), block_chars=block_chars
    )
    assert dict(matches_df.select("row.doc_id", "matches").collect()) == {
        1: [(0, 7, 50_020)],
        2: [(0, 8, 29), (4, 7, 20)],
        3: [],
        None: [(0, None, 9)],
    }


@pytest.mark.parametrize("block_chars", [10**6, 1])
def test_short_distinctive_items_require_exact_match(spark, caplog, block_chars):
    items = ["Define mitochondrial membrane potential", "Hexafluoroplatinate"]
    items += ["None of the above", "yes", "", None]
    docs = [
        (1, "Now DEFINE mitochondrial membrane-potential."),
        (2, "Define mitochondrial action potential"),
        (3, "Xenon hexafluoroplatinate"),
        (4, "Hexafluoroplatinates? Yes, none of the above."),
    ]
    benchmark_df = table(spark, [*enumerate(items)] * 2, ITEMS_SCHEMA)
    matches_df = match_benchmark(
        table(spark, docs), benchmark_df, 50, block_chars=block_chars
    )
    matches = dict(matches_df.select("row.doc_id", "matches").collect())
    assert matches == {1: [(0, 0, 5)], 2: [], 3: [(0, 1, 2)], 4: []}
    assert "4 of 6 benchmark items are ignored" in caplog.text


@pytest.mark.parametrize("percent, slots", [(0, 2**22), (30, 2**22), (20, 1)])
def test_benchmark_join_matches_reference(spark, monkeypatch, percent, slots):
    monkeypatch.setattr("skyledger.llm.phrase_join.MOST_SLOTS", slots)
    rng = random.Random(percent)
    texts = [rng.choices("abcde", k=rng.randint(0, 60)) for _ in range(40)]
    items = [rng.choices("abcde", k=rng.randint(5, 12)) for _ in range(30)]
    items += [words[3:25] for words in texts if len(words) > 40]
    expected = {doc_id: [] for doc_id in range(len(texts))}
    for (doc_id, words), (item_id, item) in product(enumerate(texts), enumerate(items)):
        distance, end = reference_alignment(item, words)
        if 100 * distance <= percent * len(item):
            insort(expected[doc_id], (distance, item_id, end))
    docs_df = table(spark, enumerate(map(" ".join, texts)))
    benchmark_df = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    matches_df = match_benchmark(docs_df, benchmark_df, percent, block_chars=200)
    assert dict(matches_df.select("row.doc_id", "matches").collect()) == expected
    assert any(expected.values())


def test_sample_contamination_matches_substring_search(
    spark, corpus, documents, sample
):
    items = [text.casefold() for _, text in sample("benchmark")]
    expected = [
        (doc_id, any(item in (text or "").casefold() for item in items))
        for doc_id, text in documents
    ]
    actual = (
        queries.benchmark_leaks(spark, corpus)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected) and any(
        contaminated for _, contaminated in actual
    )


@pytest.mark.parametrize("block_chars", [10**6, 1])
@pytest.mark.parametrize(
    "items", [[], [(1, "far too short")], [(1, generate_text("shared", 30))]]
)
def test_preserves_uncontaminated_rows(spark, items, block_chars):
    docs_df = with_conflicting_columns(table(spark, make_edge_case_documents()))
    expected = [
        row
        for row in docs_df.collect()
        if all(item_text not in (row.text or "") for _, item_text in items)
    ]
    clean_df = decontaminate(
        docs_df, table(spark, items, ITEMS_SCHEMA), block_chars=block_chars
    )
    assert clean_df.columns == docs_df.columns and to_sorted_tuples(
        clean_df.collect()
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert queries.benchmark_leaks(spark, empty_corpus).collect() == []
