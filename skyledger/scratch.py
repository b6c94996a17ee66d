"""Intermediate results, kept as Parquet in the shared folder named by `spark.checkpoint.dir`.

A written table survives the loss of any executor, cuts the lineage of an iterative job, and gives
the optimizer a true size to choose joins by.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.folders import TempFolder

# Parquet v2 delta-encodes integers, so a column of row numbers takes almost no space.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, falling back to a temp folder in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = TempFolder(spark, get_shared_root(spark), f"skyledger-{label}")
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back. The files are deleted on application exit."""
    return _through(
        create_scratch_folder(rows.sparkSession, "rows"), rows, rows.sparkSession
    )


@contextmanager
def materialized(
    rows: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the `with` block exits.

    Pass `reader` to read the rows back in a different session from the one that computes them.
    """
    spark = reader or rows.sparkSession
    folder = TempFolder(spark, get_shared_root(spark), "skyledger-rows")
    try:
        yield _through(folder.path, rows, spark)
    finally:
        folder.remove()


class Workspace:
    """Context manager that tracks a multi-step job's intermediate tables and deletes them on exit.

    `compact` trades slightly slower writes for smaller files.
    """

    def __init__(self, compact: bool = False) -> None:
        self._options = COMPACT_WRITE_OPTIONS if compact else {}
        self._folders: dict[DataFrame, TempFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.free(*self._folders)

    def store(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize `rows`, then delete the table passed as `replacing`, if any."""
        spark = rows.sparkSession
        self._folders[rows] = TempFolder(
            spark, get_shared_root(spark), "skyledger-rows"
        )
        stored_df = _through(self._folders[rows].path, rows, spark, **self._options)
        self._folders[stored_df] = self._folders.pop(rows)
        if replacing is not None:
            self.free(replacing)
        return stored_df

    def free(self, *stored_dfs: DataFrame) -> None:
        """Delete the files backing the given stored tables."""
        for stored_df in stored_dfs:
            self._folders.pop(stored_df).remove()

    def keep(self, stored_df: DataFrame) -> DataFrame:
        """Retain a stored table after the workspace closes, until the application exits."""
        self._folders.pop(stored_df).remove_at_exit()
        return stored_df


def _through(
    folder: str, rows: DataFrame, reader: SparkSession, **options: str
) -> DataFrame:
    rows.write.mode("append").options(**options).parquet(folder)
    return reader.read.schema(rows.schema).parquet(folder)
