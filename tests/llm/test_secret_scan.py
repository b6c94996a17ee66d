"""Tests for secret spans against a Python regex reference, and for owner-based classification."""

import random
import re
from hashlib import sha256
from string import ascii_letters, digits

import pytest

from skyledger.llm import queries
from skyledger.llm.secret_scan import OwnershipConfig, redact_secrets, scan_secrets
from tests.llm.corpora import (
    to_sorted_tuples,
    table,
    with_conflicting_columns,
    write_corpus,
)

DOCS_SCHEMA = "doc_id long, text string, source string"
# All credentials in this file are synthetic test data.
HEX_SECRET = "9f8c2d71e04b6a35d1c7"
OPAQUE_TOKEN = "zQ7mK2xP9vL4nR8wT3yB6hJ5sD"
DUPLICATED_TOKEN = "uW5tG8kN3pZ7qX2mV9rH4jL6cF"
ACCESS_KEY_ID = "AKIA" + "MADEUP4THETEST00"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_spans(text):
    ranked_spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(BASE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(ranked_spans)]


def test_base_spans_match_reference(spark, documents, tmp_path):
    parts = [
        "token",
        "API_KEY",
        "Secret",
        "passwd",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "é",
        "🙂",
        "AKIA",
    ]
    parts += [
        "token=",
        "short",
        HEX_SECRET,
        HEX_SECRET[:15],
        HEX_SECRET[:16],
        ACCESS_KEY_ID,
        ACCESS_KEY_ID[:17],
        OPAQUE_TOKEN,
    ]
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(parts, k=size)) for size in [30] * 200 + [40_000]
    ]
    rows = [
        *documents,
        *enumerate(random_texts),
        (1, random_texts[1]),
        (None, random_texts[2]),
    ]
    actual = queries.secret_findings(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()

    expected = []
    for doc_id, text in rows:
        serialized_spans = ",".join(reference_spans(text))
        expected.append(
            (
                doc_id,
                *map(serialized_spans.count, BASE_RULES),
                sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(expected)
    for row in actual:
        base_spans = [
            span for span in row.spans.split(",") if span.startswith(tuple(BASE_RULES))
        ]
        assert sha256(",".join(base_spans).encode()).hexdigest() == row.base_sha256


def test_ownership_distinguishes_examples_from_live_secrets(spark):
    rows = [
        (doc_id, f"{ACCESS_KEY_ID} {DUPLICATED_TOKEN}", f"owner {doc_id}")
        for doc_id in range(5)
    ]
    rows += [(doc_id, f"key {OPAQUE_TOKEN}", "busy owner") for doc_id in range(10, 60)]
    rows += [(doc_id, HEX_SECRET, f"owner {doc_id % 2}") for doc_id in range(60, 85)]
    rows += [(90, "password = your_password_here", None)] * 9
    rows += [
        (91, "db://app:r7Tq2mZ9xK@host", "a"),
        (92, f"token={OPAQUE_TOKEN[::-1]}", "a"),
    ]
    findings = dict(
        scan_secrets(
            with_conflicting_columns(table(spark, rows, DOCS_SCHEMA))
        ).collect()
    )
    assert findings[0] == [("access", 0, 20, "example", 5, 5)]
    assert findings[10] == [("opaque", 4, 30, "live", 1, 50)]
    assert findings[60] == [("hex", 0, 20, "example", 2, 25)]
    assert findings[90] == [("assign", 0, 29, "inert", 1, 1)]
    assert findings[91] == [("url_password", 2, 19, "live", 1, 1)]
    assert findings[92] == [
        ("assign", 0, 32, "live", 1, 1),
        ("opaque", 6, 32, "live", 1, 1),
    ]


def test_redacts_url_passwords_except_placeholders(spark):
    # These passwords are synthetic test data.
    rng = random.Random(0)
    random_passwords = [
        "".join(rng.choices(ascii_letters + digits, k=n))
        for n in [5, 8, 12, 16, 24] * 40
    ]
    placeholders = [
        "password",
        "pass",
        "changeme",
        "your_password",
        "$DB_PASSWORD",
        "********",
        "%s",
    ]
    expected = dict.fromkeys([*random_passwords, "tangerine"], "<SECRET>") | dict(
        zip(placeholders, placeholders)
    )
    docs_df = table(
        spark,
        [
            (doc_id, f"db://app:{password}@host", "a")
            for doc_id, password in enumerate(expected)
        ],
        DOCS_SCHEMA,
    )
    redacted_texts = [row.text for row in sorted(redact_secrets(docs_df).collect())]
    assert redacted_texts == [
        f"db://app:{password}@host" for password in expected.values()
    ]


def test_value_is_classified_consistently_across_rules(spark):
    # This password is synthetic test data.
    rows = [(1, "db://app:tangerinegrove@host", "a"), (2, "token=tangerinegrove", "b")]
    assert dict(scan_secrets(table(spark, rows, DOCS_SCHEMA)).collect()) == {
        1: [("url_password", 2, 23, "live", 2, 2)],
        2: [("assign", 0, 20, "live", 2, 2)],
    }


def test_redacts_opaque_tokens_without_digits_and_preserves_identifiers(spark):
    # These keys are synthetic test data.
    keys = ["zQmKxPPvLnRwtTyBhJsDDfGa", "7kWRtpXqNvbHJmzLcYdfGsKe"]
    identifiers = ["getNumberOfRowsInThisTable", "MOST_CONNECTIONS_PER_HOST"]
    identifiers += ["a-long-name-of-some-web-page", "HttpClientTransportOverHTTP"]
    docs_df = table(
        spark, [(*row, "a") for row in enumerate(keys + identifiers)], DOCS_SCHEMA
    )
    redacted_texts = [row.text for row in sorted(redact_secrets(docs_df).collect())]
    assert redacted_texts == ["<SECRET>"] * len(keys) + identifiers


@pytest.mark.parametrize(
    "keep_examples, example", [(False, "<EXAMPLE>"), (True, ACCESS_KEY_ID)]
)
def test_redacts_only_secret_values(spark, keep_examples, example):
    cases = [
        (
            1,
            f'🙂 token = "{HEX_SECRET}" é {OPAQUE_TOKEN}.',
            "a",
            '🙂 token = "<SECRET>" é <SECRET>.',
        ),
        (1, f"secret:x.{HEX_SECRET}.x", "a", "secret:<SECRET>"),
        *[
            (None, f"{ACCESS_KEY_ID} ü", owner, f"{example} ü")
            for owner in ("a", "a", None)
        ],
        (2, "token = short", "a", "token = short"),
        (3, "", None, ""),
        (4, None, "a", None),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [case[:3] for case in cases], DOCS_SCHEMA)
    )
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    redacted_df = redact_secrets(
        docs_df, OwnershipConfig(example_owners=2), keep_examples, "n_chars"
    )
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, redacted_text, owner, redacted_text and len(redacted_text))
        for doc_id, _, owner, redacted_text in cases
    ]
    expected[-2] = (3, "", None, 0)
    actual = redacted_df.select("doc_id", "text", "source", "n_chars").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert queries.secret_findings(spark, empty_corpus).collect() == []
