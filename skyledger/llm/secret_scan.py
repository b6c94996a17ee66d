"""Detect credentials and use ownership counts to distinguish copied examples from live secrets.

Regex patterns extract candidates, and distinct owners and repositories are counted per candidate
hash across the corpus. A value shared by many owners is classified as a documentation `example`.
A value that is not widely shared is `live` if it is a URL password or looks randomly generated.
Placeholders and all other values are `inert`.

Base pattern matches are reported regardless of verdict. The loose patterns produce too many false
positives for that, so only their live matches are reported. The scan uses only built-in Spark
functions, and candidates are shuffled and stored as hashes, never as raw values.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.corpus import to_keyed_rows, row_key
from skyledger.operators.joins import add_stage_boundary
from skyledger.scratch import materialize, materialized


class SecretPattern(NamedTuple):
    """An ASCII-only regex whose match ends with the secret, captured by group number `value`.

    `certain` means the context identifies the value as a credential even if it does not look random.
    """

    name: str
    pattern: str
    value: int = 0
    shortest: int = 1
    certain: bool = False


BASE_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value=2,
        shortest=12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)
LOOSE_SECRET_PATTERNS = (
    SecretPattern(
        "url_password", r"://[\w.%+-]++:([\w.%+~!$&*=-]++)(?=@)", value=1, certain=True
    ),
    SecretPattern("opaque", r"[A-Za-z0-9+_-]{24,}={0,2}"),
)
SECRET_PATTERNS = (*BASE_SECRET_PATTERNS, *LOOSE_SECRET_PATTERNS)
# Substrings commonly found in placeholder values.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|xxxx|123456|abcdefg"
)
# Dummy passwords, matched in full: a keyword, a variable reference or a run of mask characters.
DUMMY_VALUE_PATTERN = (
    r"^((?i:pass(word|wd)?|pwd?|secret|token|[x*.]+)|\$[A-Z_]+|\$[a-z_]+|%[A-Z_]+%|%s)$"
)
# Minimum entropy (bits per character) and letter/digit transitions for a value to look generated.
MIN_ENTROPY = 3.0
MIN_LETTER_DIGIT_TRANSITIONS = 3
LETTER_DIGIT_TRANSITION_PATTERN = r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"
# Values with few digits need this many uppercase letters, and transitions of either type, per character.
MIN_CASE_TRANSITION_RATIO = 0.25
CASE_TRANSITION_PATTERN = r"[a-z](?=[A-Z])|[A-Z](?=[a-z])"
# CamelCase identifiers can pass that check too; detect them by this share of words with an early vowel.
IDENTIFIER_WORD_RATIO = 2 / 3
IDENTIFIER_WORD_PATTERN = r"(?=[AEIOU]|[A-Z][a-z]{0,2}[aeiouy])[A-Z][a-z]{2,}"
SECRET_MASK = "<SECRET>"
EXAMPLE_MASK = "<EXAMPLE>"


@dataclass(frozen=True)
class OwnershipConfig:
    """Ownership column names and the thresholds for classifying a value as an example.

    A value is an example if it has at least `example_owners` owners, or appears in at least
    `example_repositories` repositories across multiple owners. Null owners count as a single
    unknown owner, and null repositories are treated the same way.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 5
    example_repositories: int = 25


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `findings`, sorted by start offset, then `SECRET_PATTERNS` order.

    Each finding has the `kind`, `start` and `end` of the full match (in code points, end
    exclusive), plus its `verdict`, `n_owners` and `n_repositories`. Matches of the same kind are
    leftmost and non-overlapping; matches of different kinds may overlap.

    Null and empty texts have no findings, and long texts are not truncated. Duplicate rows get
    the same findings and do not increase owner counts. Rows with null IDs are scanned, and empty
    input returns no rows. Extra columns not named in `ownership` are ignored regardless of name.
    """
    finding = F.struct("kind", "start", "end", "verdict", "n_owners", "n_repositories")
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "rank", finding.alias("finding")))
    )
    findings_df = (
        find_secret_spans(docs, ownership)
        .groupBy("key")
        .agg(sorted_findings.finding.alias("findings"))
    )
    scanned_df = docs.select(row_key()).join(
        add_stage_boundary(findings_df), "key", "left"
    )
    return scanned_df.select(
        "key.doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    keep_examples: bool = False,
    length_column: str | None = None,
) -> DataFrame:
    """Mask the value of every finding in `text`, preserving all rows and columns.

    Examples use a separate mask, or are left unmasked if `keep_examples` is set. Overlapping or
    adjacent values are merged under the first value's mask. If `length_column` exists, it is
    updated to the new text length. Rows without findings, including null texts, are unchanged.
    """
    spans_df = find_secret_spans(docs, ownership)
    is_example = F.col("verdict") == "example"
    preceding_window = Window.partitionBy("key").orderBy("value_byte", "rank")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    mask_spans_df = spans_df.filter(~is_example) if keep_examples else spans_df
    mask_spans_df = mask_spans_df.withColumn(
        "masked_to", F.max("end_byte").over(preceding_window)
    )
    gap = F.struct(
        F.coalesce("masked_to", F.lit(0)).alias("first"),
        F.col("value_byte").alias("stop"),
        F.when(is_example, EXAMPLE_MASK).otherwise(SECRET_MASK).alias("mask"),
    )
    starts_new_mask = F.isnull("masked_to") | (F.col("value_byte") > F.col("masked_to"))
    edits_df = mask_spans_df.groupBy("key").agg(
        F.sort_array(F.collect_list(F.when(starts_new_mask, gap))).alias("gaps"),
        F.max("end_byte").alias("rest"),
    )

    def apply_masks(text_bytes: Column) -> Column:
        def decode_slice(start: Column, stop: Column) -> Column:
            return F.substring(text_bytes, start + 1, stop - start).cast("string")

        segments = F.transform(
            "gaps", lambda gap: F.concat(decode_slice(gap.first, gap.stop), gap.mask)
        )
        return F.concat(
            F.array_join(segments, ""),
            decode_slice(F.col("rest"), F.length(text_bytes)),
        )

    # Slice bytes to avoid scanning for character offsets; binding them to a lambda argument casts only once.
    redacted_text = F.transform(F.array(F.col("row.text").cast("binary")), apply_masks)[
        0
    ]
    joined_df = to_keyed_rows(docs).join(materialize(edits_df), "key", "left")
    joined_df = joined_df.withColumn(
        "redacted", F.when(F.isnotnull("rest"), redacted_text)
    )
    overrides = {"text": F.col("redacted"), length_column: F.length("redacted")}
    original = {name: F.col("row")[name] for name in docs.columns}
    updated = {
        name: F.coalesce(value, original[name])
        for name, value in overrides.items()
        if name in original
    }
    return joined_df.select(
        *(value.alias(name) for name, value in (original | updated).items())
    )


def find_secret_spans(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return one row per finding, with the source row's `key` and the value's SHA-256 `digest`."""
    with materialized(_extract_candidates(docs, ownership)) as candidates:
        classified_df = _add_match_offsets(candidates).join(
            add_stage_boundary(_classify_candidates(candidates, ownership)), "digest"
        )
        is_base_pattern = F.col("rank") < len(BASE_SECRET_PATTERNS)
        findings_df = classified_df.filter(
            is_base_pattern | (F.col("verdict") == "live")
        )
        pattern_name = F.get(
            F.lit([rule.name for rule in SECRET_PATTERNS]), F.col("rank")
        )
        return materialize(findings_df.withColumn("kind", pattern_name))


def _extract_candidates(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return every match with the size of the preceding gap; too-short values get a null digest."""

    def extract_matches(rank: int, rule: SecretPattern) -> Column:
        def build_match_struct(match: Column, gap: Column) -> Column:
            return F.struct(
                F.lit(rank).alias("rank"),
                F.length(gap).alias("gap_chars"),
                F.octet_length(gap).alias("gap_bytes"),
                F.length(match.match).alias("length"),
                F.when(F.length(match.value) >= rule.shortest, match.value).alias(
                    "value"
                ),
            )

        def annotate_matches(full_matches: Column) -> Column:
            values = F.regexp_extract_all("text", F.lit(rule.pattern), rule.value)
            matches = F.arrays_zip(full_matches.alias("match"), values.alias("value"))
            gaps = F.slice(F.split("text", rule.pattern), 1, F.size(full_matches))
            return F.when(
                F.size(full_matches) > 0, F.zip_with(matches, gaps, build_match_struct)
            )

        # Most texts have no match, in which case the regex runs only once.
        return F.transform(
            F.array(F.regexp_extract_all("text", F.lit(rule.pattern), 0)),
            annotate_matches,
        )

    matches_by_pattern = F.concat(
        *(extract_matches(rank, rule) for rank, rule in enumerate(SECRET_PATTERNS))
    )
    matches_df = docs.select(
        row_key(),
        F.xxhash64(ownership.owner).alias("owner"),
        F.xxhash64(ownership.owner, F.lit("/"), ownership.repository).alias(
            "repository"
        ),
        F.flatten(F.array_compact(matches_by_pattern)).alias("matches"),
    )
    # Use an outer explode; otherwise Spark would re-evaluate every pattern to filter out empty arrays.
    exploded_df = matches_df.select(
        "*", F.posexplode_outer("matches").alias("ordinal", "match")
    )
    exploded_df = (
        exploded_df.filter(F.isnotnull("ordinal"))
        .select("*", "match.*")
        .drop("matches", "match")
    )
    derived_columns = {
        "digest": F.sha2("value", 256),
        "value_length": F.length("value"),
        "credible": _is_likely_secret(F.col("value"), F.col("rank")),
    }
    return exploded_df.withColumns(derived_columns).drop("value")


def _is_likely_secret(value: Column, rank: Column) -> Column:
    is_high_confidence = F.get(F.lit([rule.certain for rule in SECRET_PATTERNS]), rank)
    is_plausible = F.when(
        is_high_confidence, ~value.rlike(DUMMY_VALUE_PATTERN)
    ).otherwise(_looks_generated(value))
    return is_plausible & ~value.rlike(PLACEHOLDER_PATTERN)


def _looks_generated(value: Column) -> Column:
    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - F.length(F.replace(value, char)) / F.length(value)
        return acc - probability * F.log2(probability)

    entropy = F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )
    digit_transitions, case_transitions, n_uppercase = (
        F.regexp_count(value, F.lit(pattern))
        for pattern in (
            LETTER_DIGIT_TRANSITION_PATTERN,
            CASE_TRANSITION_PATTERN,
            "[A-Z]",
        )
    )
    is_mixed_case = F.least(
        digit_transitions + case_transitions, n_uppercase
    ) >= MIN_CASE_TRANSITION_RATIO * F.length(value)
    n_word_chars = F.length(value) - F.length(
        F.regexp_replace(value, IDENTIFIER_WORD_PATTERN, "")
    )
    is_identifier = n_word_chars >= IDENTIFIER_WORD_RATIO * F.length(value)
    return (
        (digit_transitions >= MIN_LETTER_DIGIT_TRANSITIONS)
        | (is_mixed_case & ~is_identifier)
    ) & (entropy >= MIN_ENTROPY)


def _classify_candidates(
    candidates: DataFrame, ownership: OwnershipConfig
) -> DataFrame:
    """Count each value's owners and repositories and assign a verdict, using map-side aggregation."""
    # Each value gets a single verdict, so one credible occurrence makes all occurrences credible.
    any_credible = F.max("credible").alias("credible")
    valid_df = candidates.dropna(subset="digest")
    per_repository_df = valid_df.groupBy("digest", "owner", "repository").agg(
        any_credible
    )
    per_owner_df = per_repository_df.groupBy("digest", "owner").agg(
        any_credible, F.count("*").alias("count")
    )
    counts_df = per_owner_df.groupBy("digest").agg(
        any_credible,
        F.count("*").alias("n_owners"),
        F.sum("count").alias("n_repositories"),
    )
    is_example = (F.col("n_owners") >= ownership.example_owners) | (
        (F.col("n_owners") > 1)
        & (F.col("n_repositories") >= ownership.example_repositories)
    )
    verdict = (
        F.when(is_example, "example").when(F.col("credible"), "live").otherwise("inert")
    )
    return counts_df.select(
        "digest", verdict.alias("verdict"), "n_owners", "n_repositories"
    )


def _add_match_offsets(candidates: DataFrame) -> DataFrame:
    """Compute match character offsets and value byte offsets from cumulative gap and match lengths."""
    cumulative_window = Window.partitionBy("key", "rank").orderBy("ordinal")
    end_offsets = {
        "end": F.sum(F.col("gap_chars") + F.col("length")).over(cumulative_window),
        "end_byte": F.sum(F.col("gap_bytes") + F.col("length")).over(cumulative_window),
    }
    offsets_df = (
        candidates.drop("owner", "repository").distinct().withColumns(end_offsets)
    )
    return offsets_df.dropna(subset="digest").select(
        "key",
        "rank",
        "digest",
        (F.col("end") - F.col("length")).alias("start"),
        "end",
        (F.col("end_byte") - F.col("value_length")).alias("value_byte"),
        "end_byte",
    )
