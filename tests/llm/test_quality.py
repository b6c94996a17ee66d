"""Tests for text statistics against a Python reference, and for calibrated cutoff risk bounds."""

import random
from collections import Counter
from math import exp, fsum, lgamma, log, log1p

import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.binomial import upper_bound
from skyledger.llm.corpus import read_corpus
from skyledger.llm.quality import (
    NUM_FOLDS,
    QualityPolicy,
    calibrate_cutoffs,
    evaluate_quality,
    drop_low_quality,
    score_documents,
)
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"
DOCS_SCHEMA = "doc_id long, text string, lang string"
SCORED_SCHEMA = (
    "key struct<doc_id: long, edition: long>, stratum string, base_failed boolean,"
    " percents array<int>"
)


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def reference_binomial_cdf(events, trials, rate):
    def pmf(k):
        log_coefficient = lgamma(trials + 1) - lgamma(k + 1) - lgamma(trials - k + 1)
        return exp(log_coefficient + k * log(rate) + (trials - k) * log1p(-rate))

    return fsum(map(pmf, range(events + 1)))


def test_statistics_match_reference(spark, corpus, documents):
    actual = queries.quality_verdicts(spark, corpus).collect()
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in documents]
    assert to_sorted_tuples(row[:7] for row in actual) == to_sorted_tuples(expected)
    assert all(
        row.kept is (not row.base_failed and not row.broken_rules) for row in actual
    )


def test_base_rule_thresholds_are_inclusive(spark):
    repeated_text = f"{generate_text(1, 25)} " * 2
    texts = [
        generate_text(2, 49),
        generate_text(2, 50),
        repeated_text + generate_text(3, 50),
        repeated_text + generate_text(3, 49),
    ]
    scored_df = score_documents(
        table(spark, [(*row, "en") for row in enumerate(texts)], DOCS_SCHEMA)
    )
    assert [row.base_failed for row in sorted(scored_df.collect())] == [
        True,
        False,
        False,
        True,
    ]


def test_binomial_cdf_at_upper_bound_equals_significance_level(spark):
    cases = [
        (0, 1),
        (0, 59),
        (3, 20),
        (21, 40),
        (40, 1000),
        (30_000, 1_000_000),
        (7, 7),
    ]
    counts_df = table(spark, cases, "events long, trials long")
    bounds = counts_df.select(
        "*", upper_bound(F.col("events"), F.col("trials"), 0.01)
    ).collect()
    assert bounds.pop() == (7, 7, 1.0)
    assert [reference_binomial_cdf(*row) for row in bounds] == pytest.approx(
        [0.01] * 6, rel=1e-6
    )


def test_true_false_rejection_rate_is_bounded_per_stratum(spark):
    """Good documents' percentages are uniform up to the stratum maximum, so each cutoff's true risk
    is known. Bad documents dominate the upper third, biasing the tuning fold to strict cutoffs.
    """
    rng = random.Random(0)
    max_percents = {"plain": 30, "ornate": 90}
    rows = []
    labels = []
    for stratum, max_percent in max_percents.items():
        for is_good in [1] * 1500 + [0] * 24_000:
            percent = rng.randint(1 if is_good else max_percent * 2 // 3, max_percent)
            rows.append(((len(rows), rng.getrandbits(62)), stratum, False, [percent]))
            labels.append((len(labels), is_good))
    policy = QualityPolicy(risk=0.1, rules={"symbols": ("n_symbols", "word_chars")})
    calibrations = calibrate_cutoffs(
        table(spark, rows, SCORED_SCHEMA), table(spark, labels, LABELS_SCHEMA), policy
    ).collect()
    assert {row.stratum for row in calibrations} == set(max_percents)
    for row in calibrations:
        true_risk = 1 - row.cutoffs[0] / max_percents[row.stratum]
        assert row.relaxed_by > 0 and 0.03 < true_risk <= row.risk_bound <= 0.1
        tail_probability = reference_binomial_cdf(
            row.false_rejections, row.n_holdout, row.risk_bound
        )
        assert tail_probability == pytest.approx(0.05 / len(max_percents))


def test_classifies_held_out_documents_correctly(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.01"
    docs_df, labels_df = (
        read_corpus(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        docs_df, labels_df.filter("doc_id % 8 > 0"), QualityPolicy(risk=0.08)
    )
    holdout_df = (
        evaluated_df.filter("NOT base_failed")
        .select("key.doc_id", "kept")
        .filter("doc_id % 8 = 0")
    )
    outcomes = Counter(
        holdout_df.join(labels_df, "doc_id").select("quality", "kept").collect()
    )
    assert set(outcomes) == {(0, False), (1, True)}


def test_rejects_low_quality_in_low_resource_languages_at_default_risk(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.01"
    docs_df, labels_df = (
        read_corpus(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    evaluated_rows = (
        evaluate_quality(docs_df, labels_df).filter("NOT base_failed").collect()
    )
    low_quality_rows = [
        row for row in evaluated_rows if 10 * row.n_symbols > row.word_chars
    ]
    assert {row.stratum for row in low_quality_rows} == {"de", "en", "es", "fr"}
    assert not any(row.kept for row in low_quality_rows)
    assert all(row.risk_bound <= QualityPolicy().risk for row in evaluated_rows)


@pytest.mark.parametrize(
    "holdouts, tests, expected",
    [
        ([80, 40, 32, 0], 2, [(False, False, 80), *[(True, False, 72)] * 3]),
        ([80, 40, 31, 0], 2, [(False, False, 80), *[(True, True, 151)] * 3]),
        ([60, 5], 1, [(True, False, 65)] * 2),
    ],
)
def test_every_stratum_is_calibrated_individually_or_pooled(
    spark, holdouts, tests, expected
):
    rows, labels = [], []
    for stratum, n_holdout in enumerate(holdouts):
        cases = (
            [(1, 1, 2)] * n_holdout + [(1, 0, 2), (0, 0, 30)]
            if n_holdout
            else [(None, 0, 30)]
        )
        for is_good, fold, percent in cases:
            rows.append(
                (
                    (len(rows), NUM_FOLDS * len(rows) + fold),
                    str(stratum),
                    False,
                    [percent],
                )
            )
            labels.append((len(labels), is_good))
    policy = QualityPolicy(rules={"symbols": ("n_symbols", "word_chars")})
    calibrations = calibrate_cutoffs(
        table(spark, rows, SCORED_SCHEMA), table(spark, labels, LABELS_SCHEMA), policy
    ).collect()
    assert [
        (row.pooled, row.all_labels, row.n_holdout) for row in sorted(calibrations)
    ] == expected
    for row in calibrations:
        assert 2 <= row.cutoffs[0] < 30 and row.risk_bound <= policy.risk
        assert reference_binomial_cdf(
            0, row.n_holdout, row.risk_bound
        ) == pytest.approx(0.05 / tests)


def test_falls_back_to_base_rules_without_enough_distinct_labels(spark):
    # Insert symbols to make the first document deliberately low quality.
    low_quality_text = generate_text(1, 60).replace(" ", "### ")
    rows = [(0, low_quality_text, None), *[(None, generate_text(2, 60), "en")] * 2]
    rows += [(doc_id, generate_text(3, 60), None) for doc_id in range(1, 400)]
    docs_df = with_conflicting_columns(
        table(spark, [*rows, (1, "short", None), (2, None, "en")], DOCS_SCHEMA)
    )
    labels = [(0, 0), (None, 1), (5, None), *((doc_id, 1) for doc_id in range(1, 400))]
    filtered_df = drop_low_quality(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(
        row[:3] for row in filtered_df.collect()
    ) == to_sorted_tuples(rows)


def test_rejects_invalid_risk():
    with pytest.raises(ValueError, match="risk"):
        QualityPolicy(risk=0)


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert queries.quality_verdicts(spark, empty_corpus).collect() == []
