"""Queries that run each operator on a folder of corpus tables. Results are summarized as counts,
flags and digests instead of texts and token ids, so they are easy to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.corpus import read_corpus, text_or_empty
from skyledger.llm.decontamination import match_benchmark
from skyledger.llm.packing import bucket_by_length, tokenize_and_chunk
from skyledger.llm.quality import evaluate_quality
from skyledger.llm.secret_scan import BASE_SECRET_PATTERNS, scan_secrets
from skyledger.llm.sharding import assign_shards, rendezvous_shard
from skyledger.llm.simhash import find_near_duplicates
from skyledger.llm.substrings import remove_repeats
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.warc import PAGE_ID_HEADER, archive_pages, read_warc
from skyledger.scratch import materialize, create_scratch_folder

# Matches any run of whitespace other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives, then read back each page's payload size and digest."""
    archive_folder = create_scratch_folder(spark, "warc")
    archive_pages(read_corpus(spark, folder, "pages"), archive_folder)
    page_id = F.col("headers")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id")
    responses = materialize(
        read_warc(spark, archive_folder, "record_type = 'response'").select(
            page_id,
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            "record_id",
        )
    )
    revisits = read_warc(
        spark, archive_folder, "record_type = 'revisit'", payloads=False
    )
    revisits = revisits.select(
        page_id, "record_type", F.col("refers_to").alias("record_id")
    )
    originals = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    resolved = revisits.join(originals, "record_id")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the calibrated quality rules."""
    docs, labels = (
        read_corpus(spark, folder, name) for name in ("documents", "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    evaluated = evaluate_quality(docs, labels)
    return evaluated.select(
        "key.doc_id", *count_cols, "base_failed", "kept", broken_rules, "risk_bound"
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    return find_near_duplicates(read_corpus(spark, folder, "documents")).select(
        "key.doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag and benchmark matches, closest first."""
    docs, benchmark = (
        read_corpus(spark, folder, name) for name in ("documents", "benchmark")
    )
    formatted_matches = F.transform(
        "matches",
        lambda match: F.format_string(
            "item %s, %s edits", match.item_id, match.distance
        ),
    )
    return match_benchmark(docs.select("doc_id", "text"), benchmark).select(
        "row.doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.array_join(formatted_matches, "; ").alias("matches"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents and return each chunk with its token checksum and sequence id."""
    chunks = tokenize_and_chunk(read_corpus(spark, folder, "documents"))
    return to_manifest(bucket_by_length(with_checksum(chunks).drop("ids")))


def with_checksum(chunks: DataFrame) -> DataFrame:
    """Add `ids_crc32`, the CRC-32 checksum of each chunk's token ids."""
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def to_manifest(sequences: DataFrame) -> DataFrame:
    """Build the chunk manifest. `offset` is always 0 because each chunk is a whole sequence."""
    leading_cols = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
    ]
    offset = F.lit(0).cast("long").alias("offset")
    return sequences.select(
        *leading_cols, offset, *sequences.drop(*leading_cols).columns
    )


def token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the context length `limit`."""
    counts = count_tokens(read_corpus(spark, folder, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def shard_assignments(
    spark: SparkSession, folder: str, num_shards: int = 24
) -> DataFrame:
    """Assign each document to a shard by id, for both `num_shards` and `num_shards + 1` shards."""
    text_bytes = text_or_empty().cast("binary")
    records = read_corpus(spark, folder, "documents").select(
        "doc_id",
        # Record size is the text's byte length plus an 8-byte id.
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard(F.col("doc_id"), num_shards + 1)
    return assign_shards(records, num_shards).withColumn(
        "grown_shard", shard_after_resize
    )


def substring_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages and return each document's removal count and remaining-text digest."""
    deduplicated = remove_repeats(read_corpus(spark, folder, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secret spans, with counts by kind and by verdict (live or example)."""

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, *values: str) -> list[Column]:
        return [
            F.size(filter_findings(field, value)).cast("long").alias(f"n_{value}")
            for value in values
        ]

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return F.array_join(spans, ",")

    base_kinds = [pattern.name for pattern in BASE_SECRET_PATTERNS]
    return scan_secrets(read_corpus(spark, folder, "documents")).select(
        "doc_id",
        *count_findings("kind", *base_kinds),
        F.sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        *count_findings("verdict", "live", "example"),
    )
