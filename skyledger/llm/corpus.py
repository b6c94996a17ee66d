"""Corpus table schemas, the word pattern, and join keys for matching results to input rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
# Stored and computed keys must share a type; casting the join key would add a shuffle.
ROW_KEY_TYPE = "struct<doc_id: long, edition: long>"
# Words are delimited by ASCII whitespace, matching `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read `<input_dir>/<table>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{input_dir}/{table}.parquet"
    )


def text_or_empty(text_col: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text_col, F.lit(""))


def edition() -> Column:
    """Hash the text to distinguish rows that share a `doc_id`."""
    return F.xxhash64("text").alias("edition")


def row_key() -> Column:
    """Build a join key from `doc_id` and the text hash. Using a struct makes it null-safe."""
    return F.struct("doc_id", edition()).cast(ROW_KEY_TYPE).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each row's `key`, with its columns nested in a `row` struct to avoid name clashes."""
    return docs.select(row_key(), F.struct("*").alias("row"))
