"""Build training sequences from raw documents: filter, deduplicate, decontaminate, redact, pack.

    spark-submit corpus_pipeline.py <corpus tables directory> <new output directory>

Each stage takes the SparkSession, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. All stages but the last preserve their input columns, regardless
of name. Every stage accepts full texts of any length and returns empty output for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.corpus import read_corpus
from skyledger.llm.decontamination import decontaminate
from skyledger.llm.packing import bucket_by_length, tokenize_and_chunk, write_buckets
from skyledger.llm.quality import drop_low_quality
from skyledger.llm.queries import to_manifest, with_checksum
from skyledger.llm.secret_scan import redact_secrets
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.scratch import Workspace
from skyledger.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows get the same result. Null languages form one group, and null ids are unlabeled.
    """
    return drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Identical rows are deduplicated, null and empty texts form one cluster, and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item.

    Matching uses only the text, so duplicates get the same result. Null and empty texts are kept.
    """
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars`.

    Keeps all rows, including duplicates and null texts. Null sources count as one unknown owner.
    """
    return redact_secrets(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into sequences of power-of-two lengths and return them with their token `ids`.

    Duplicate rows are each packed. Null or empty text yields one sequence with only the end token.
    """
    return to_manifest(bucket_by_length(with_checksum(tokenize_and_chunk(docs))))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    checkpoint_df = None
    with Workspace() as workspace:
        for _, stage in STAGES:
            docs = checkpoint_df = workspace.store(
                stage(spark, docs, sf_dir), replacing=checkpoint_df
            )
        return workspace.keep(checkpoint_df)


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    write_buckets(run(build_session(), tables), output)
