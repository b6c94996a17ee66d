"""Streaming file sources for landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from skyledger.schemas import SOURCE_TABLES, STRING, record

# Spark ignores files this much older than the newest one (a week by default). Moved or restored
# archive files keep their original modification time, so effectively disable the limit.
MAX_FILE_AGE = "100000000d"


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a source table using its declared schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SOURCE_TABLES[table])
        .parquet(folder)
    )


def read_delivery_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    partitioned: bool = False,
) -> DataFrame:
    """Stream `line` and `file_name` from CSV files, or from `file_name=<name>` partitions."""
    reader = _create_stream_reader(spark, files_per_batch).format("text")
    if partitioned:
        return reader.load(folder, schema=record(line=STRING, file_name=STRING))
    return reader.load(folder, schema=record(line=STRING)).select(
        "line", "_metadata.file_name"
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
