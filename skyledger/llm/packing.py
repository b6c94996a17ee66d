"""Packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split according to the binary representation of its length, and every chunk becomes
a separate training sequence. Chunks are bucketed by length, so no padding is needed and no sequence
crosses a document boundary.
"""

from collections.abc import Callable, Iterator, Sequence
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import Rows, map_rows
from skyledger.llm.corpus import text_or_empty
from skyledger.llm.vocabulary import (
    ChunkCache,
    Vocabulary,
    read_byte_level_definition,
    broadcast_tokenizer,
    batch_texts,
    tokenizer_path,
)
from skyledger.scratch import materialize

MAX_SEQUENCE_LENGTH = 2048
TOKENS_PER_BATCH = 2**19
EOS_TOKEN_ID = 1
BYTES_PER_ID = 4


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    longest: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    seed: int | None = 0,
) -> DataFrame:
    """Tokenize each row, append `eos_token_id`, and split it into chunks of power-of-two length.

    Each chunk has a `doc_id`, a `start` offset in the document, a `length`, the document's
    `doc_tokens`, and its `ids` as little-endian unsigned 32-bit integers. Every token is in exactly
    one chunk, regardless of text length. A null or empty text gives one chunk with only the EOS
    token. Duplicate rows and null ids are packed normally, and empty input gives empty output.

    Documents are randomly shuffled by `seed` before tokenization, because text is smaller than its
    token ids. If `seed` is None, the input order is preserved and there is no shuffle.
    """
    if longest < 1 or longest.bit_count() != 1:
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    definition = read_byte_level_definition(tokenizer_path(tokenizer_file))
    get_encoder = broadcast_tokenizer(docs.sparkSession, definition, token_encoder)

    def generate_chunks(rows: Rows) -> Rows:
        for doc_ids, texts in batch_texts(rows):
            for doc_id, encoded_text in zip(doc_ids, get_encoder()(texts)):
                ids = encoded_text + pack("<I", eos_token_id)
                num_tokens = len(ids) // BYTES_PER_ID
                for start, length in power_of_two_chunks(num_tokens, longest):
                    chunk = ids[start * BYTES_PER_ID : (start + length) * BYTES_PER_ID]
                    yield doc_id, start, length, num_tokens, chunk

    texts = docs.select("doc_id", "text")
    if seed is not None:
        shuffle_key = F.xxhash64(F.lit(seed), "doc_id")
        texts = texts.repartitionByRange(
            shuffle_key, F.spark_partition_id()
        ).sortWithinPartitions(shuffle_key)
    texts = texts.select("doc_id", F.make_valid_utf8(text_or_empty()).cast("binary"))
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_rows(texts, generate_chunks, schema)


def power_of_two_chunks(num_tokens: int, longest: int) -> Iterator[tuple[int, int]]:
    """Yield the start offset and length of each chunk, longest first."""
    start = 0
    while start < num_tokens:
        length = min(longest, 1 << ((num_tokens - start).bit_length() - 1))
        yield start, length
        start += length


def bucket_by_length(
    chunks: DataFrame, tokens_per_batch: int = TOKENS_PER_BATCH
) -> DataFrame:
    """Bucket chunks by `length` and assign each a `sequence_id` and a `batch` in input order.

    Sequence ids are consecutive from 0 across buckets, shortest first. Batch numbers restart at 0
    in each bucket, and all but its last batch contain `tokens_per_batch` tokens, which must be a
    multiple of every length. Chunks are materialized once; only their counts are shuffled.
    """
    indexed = chunks.withColumn("_row", F.monotonically_increasing_id())
    position_cols = {
        "_part": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    sorted_chunks = materialize(
        indexed.sortWithinPartitions("length", "_row").withColumns(position_cols)
    )

    # Within each partition, the chunks of a bucket form one contiguous run.
    runs = sorted_chunks.groupBy("length", "_part").agg(F.min("_row"), F.count("*"))
    bucket_window = Window.partitionBy("length").orderBy("_part")
    offset = F.sum("pieces").over(bucket_window) - F.col("pieces") - F.col("first")
    runs = materialize(
        runs.toDF("length", "_part", "first", "pieces").withColumn("_shift", offset)
    )
    bucket_sizes = runs.groupBy("length").sum("pieces").collect()

    index_in_bucket = F.col("_row") + F.col("_shift")
    length = F.col("length")
    preceding_sizes = (
        F.when(length > bucket_length, size).otherwise(0)
        for bucket_length, size in bucket_sizes
    )
    batch = F.call_function("div", index_in_bucket * length, F.lit(tokens_per_batch))
    return sorted_chunks.join(runs.drop("first", "pieces"), ["length", "_part"]).select(
        *chunks.columns,
        sum(preceding_sizes, index_in_bucket).alias("sequence_id"),
        batch.alias("batch"),
    )


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write sequences to a new folder as Parquet, partitioned by `length`."""
    sorted_sequences = sequences.sortWithinPartitions("length", "sequence_id")
    sorted_sequences.write.partitionBy("length").parquet(folder, compression="zstd")


def token_encoder(definition: str) -> Callable[[Sequence[bytes]], list[bytes]]:
    """Return a function that encodes UTF-8 texts as packed token ids, given a tokenizer's JSON."""
    vocabulary = Vocabulary(definition)
    tokenize = vocabulary.tokenizer.model.tokenize

    def encode_chunk(chunk: str) -> bytes:
        ids = []
        for pre_token in vocabulary.pre_tokens(chunk):
            ids += (
                [pre_token]
                if isinstance(pre_token, int)
                else [token.id for token in tokenize(pre_token)]
            )
        return pack(f"<{len(ids)}I", *ids)

    cache = ChunkCache(encode_chunk, pa.binary())
    return lambda texts: pc.binary_join(cache.per_text(texts), b"").to_pylist()
