"""Read typed Parquet inputs and build small DataFrames from literals."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.schemas import SOURCE_TABLES
from skyledger.session import tune_partitioning
from skyledger.sources import folders

CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or dataset at `<folder>/<name>.parquet` with its declared schema.

    If `folder` is `catalog:<namespace>`, read the table or view from that namespace instead.
    Reading a large observations dataset changes the session settings; see `tune_partitioning`.
    """
    if str(folder).startswith(CATALOG_PREFIX):
        df = spark.table(f"{folder.removeprefix(CATALOG_PREFIX)}.{name}")
        if name == "observations":
            input_dirs = {unquote(file.rpartition("/")[0]) for file in df.inputFiles()}
            tune_partitioning(
                spark, sum(folders.size(spark, input_dir) for input_dir in input_dirs)
            )
        return df.to(SOURCE_TABLES[name])
    path = f"{folder}/{name}.parquet"
    if name == "observations":
        tune_partitioning(spark, folders.size(spark, path))
    return spark.read.schema(SOURCE_TABLES[name]).parquet(path)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables from the same folder."""
    return [read_table(spark, folder, name) for name in names]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from tuples. Its size is known and scans need no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
