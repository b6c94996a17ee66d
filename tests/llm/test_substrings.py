"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from hashlib import sha256

import duckdb
import numpy as np
import pytest

from skyledger.llm import de_bruijn, queries
from skyledger.llm.substrings import remove_repeats, find_repeated_spans
from skyledger.plans.definitions import load_report_sql
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def reference_substring_removal(documents, window):
    """Yield each document's ID, total word count, removed word count and remaining text."""

    def get_ngrams(doc_id, text):
        words = [] if doc_id is None else split_words(text)
        return [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids = {}
    for doc_id, text in documents:
        for ngram in get_ngrams(doc_id, text):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in documents:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(doc_id, text))
            if min_doc_ids[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        remaining = [
            word for i, word in enumerate(split_words(text)) if i not in removed_indices
        ]
        yield doc_id, len(remaining) + len(removed_indices), len(
            removed_indices
        ), " ".join(remaining)


def make_repetitive_documents():
    """Build documents from a tiny vocabulary to force branches and cycles in the de Bruijn graph."""
    rng = random.Random(5)
    texts = [
        " ".join(rng.choices("abc", [5, 3, 1], k=rng.randint(0, 60))) for _ in range(60)
    ]
    texts += ["a " * 40, "a b " * 20, "b a " * 25, "a " * 9, *texts[:5]]
    return [(rng.randrange(55), text) for text in texts]


def assert_matches_reference(spark, documents, window):
    rows = remove_repeats(
        with_conflicting_columns(table(spark, documents)), window
    ).collect()
    actual = [(row.doc_id, *row[2:], " ".join(split_words(row.text))) for row in rows]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_substring_removal(documents, window)
    )


def test_query_matches_python_and_sql_references(spark, corpus, documents):
    actual = queries.substring_removals(spark, corpus).toArrow()
    expected = [
        (*fields, sha256(remaining_text.encode()).hexdigest())
        for *fields, remaining_text in reference_substring_removal(documents, 50)
    ]
    assert to_sorted_tuples(
        row.values() for row in actual.to_pylist()
    ) == to_sorted_tuples(expected)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        sql_result = conn.sql(
            load_report_sql(queries.substring_removals)
        ).to_arrow_table()
    assert_same_rows(actual, sql_result)


@pytest.mark.parametrize("window", [2, 9])
def test_handles_graph_branches_and_cycles(spark, window):
    assert_matches_reference(spark, make_repetitive_documents(), window)


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    """Equal multipliers force hash collisions between windows that are permutations of each other."""
    monkeypatch.setattr(
        de_bruijn, "odd_multipliers", lambda length: np.ones(length, np.uint64)
    )
    assert_matches_reference(spark, make_repetitive_documents(), 9)


def test_paths_are_compacted_and_split_at_branches(spark):
    passage = generate_text("passage", 500)
    documents = [
        (1, f"{generate_text(1, 10)} {passage} {generate_text(2, 10)}"),
        (2, f"{generate_text(3, 20)} {passage}"),
        (3, f"{generate_text('passage', 200)} {generate_text(4, 30)}"),
    ]
    spans = find_repeated_spans(table(spark, documents)).drop("edition").collect()
    assert sorted(spans) == [
        (2, 20, 200, 1, 10),
        (2, 171, 349, 1, 161),
        (3, 0, 200, 1, 10),
    ]


def test_preserves_whitespace_in_remaining_text(spark):
    documents = [(1, "p q r"), (2, " Title\n\np\tq r  rest\nof it\n"), (3, None)]
    actual = (
        remove_repeats(table(spark, documents), 3).select("doc_id", "text").collect()
    )
    assert sorted(actual) == [(1, "p q r"), (2, " Title\n\nrest\nof it\n"), (3, None)]


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert queries.substring_removals(spark, empty_corpus).collect() == []
