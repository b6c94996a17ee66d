"""Tests for SimHash fingerprints and the Gray-order index against brute-force comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from skyledger.llm import queries
from skyledger.llm.gray_index import find_hamming_edges
from skyledger.llm.simhash import drop_near_duplicates
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

LOWER_CASE = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def reference_fingerprint(text):
    words = split_words((text or "").translate(LOWER_CASE))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    set_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return sum(1 << bit for bit in set_bits)


def find_pairs_within_radius(codes, radius):
    return [(a, b) for a, b in combinations(codes, 2) if (a ^ b).bit_count() <= radius]


def groups(codes, edges):
    components = {code: frozenset([code]) for code in codes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_indexed_pairs(spark, codes, radius, codes_per_page):
    signed = np.array(list(codes), np.uint64).view(np.int64).reshape(-1, 1).tolist()
    edges = find_hamming_edges(
        table(spark, signed, "code long"), radius, codes_per_page
    ).collect()
    return [(a % 2**64, b % 2**64) for a, b in edges]


def test_connected_components_match_brute_force(spark, corpus, documents):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in documents]
    codes = {code for _, code in fingerprints}
    components = groups(codes, find_pairs_within_radius(codes, 4))

    def min_doc_id(code):
        member_ids = (
            doc_id
            for doc_id, other in fingerprints
            if other in components[code] and doc_id is not None
        )
        return min(member_ids, default=None)

    expected = [
        (doc_id, f"{code:016x}", min_doc_id(code)) for doc_id, code in fingerprints
    ]
    actual = queries.simhash_components(spark, corpus).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


@pytest.mark.parametrize("radius, page_codes", [(4, 1024), (4, 7), (0, 50), (9, 100)])
def test_index_connectivity_matches_brute_force(spark, radius, page_codes):
    rng = random.Random(radius)
    codes = {0, 1, 2**63, 2**64 - 1}
    for _ in range(150):
        code = rng.getrandbits(64)
        for _ in range(6):
            codes.add(code)
            code ^= sum(
                1 << bit
                for bit in rng.sample(range(64), radius + rng.choice([0, 0, 1]))
            )
    edges = find_indexed_pairs(spark, codes, radius, page_codes)
    assert groups(codes, edges) == groups(
        codes, find_pairs_within_radius(codes, radius)
    )


def test_dense_cluster_has_bounded_edge_count(spark):
    cluster = {
        0xFEDCBA9876543210 ^ (1 << a) ^ (1 << b) for a, b in combinations(range(64), 2)
    }
    edges = find_indexed_pairs(spark, cluster, 4, 1024)
    assert set(groups(cluster, edges).values()) == {frozenset(cluster)}
    assert len(edges) < 10 * len(cluster)


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = generate_text(1, 3000)
    other_text = generate_text(2, 100)
    assert (
        0
        < (
            reference_fingerprint(long_text)
            ^ reference_fingerprint(f"{long_text} a b c d")
        ).bit_count()
        <= 4
    )
    expected = [
        (3, f"{long_text} a b c d"),
        (3, other_text),
        (7, None),
        (None, generate_text(3, 50)),
    ]
    duplicates = [
        (4, long_text),
        (None, long_text.upper()),
        (3, other_text),
        (8, ""),
        (None, generate_text(3, 50)),
    ]
    docs_df = with_conflicting_columns(table(spark, [*duplicates, *expected]))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(
        row[:2] for row in deduplicated_df.collect()
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert queries.simhash_components(spark, empty_corpus).collect() == []
