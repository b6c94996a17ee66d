"""Typed Parquet tables in the session catalog, and helpers for writing to them.

All writes use Spark's `INSERT INTO` and `INSERT OVERWRITE`. Concurrent writes to a table are not
supported. A partition name is its values joined with slashes, such as `2021` or `2021/12`.
"""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.reshape import cast_to_schema
from skyledger.sources import folders

PartitionValues = Iterable[str | int]
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Minimum rows of a table partition that a task needs to justify a separate output file.
ROWS_WORTH_A_FILE = 50_000
# Maximum rows that a task can sort without spilling to disk.
MAX_LOCAL_SORT_ROWS = 2_000_000
# Files from the same Spark write share this ID; only the numbers around it differ.
WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}|$")


def create_namespace(spark: SparkSession, name: str, folder: str) -> None:
    """Create a namespace at `folder`, raising if it already exists at a different location."""
    folder = folders.qualify_path(spark, folder)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_to_sql_literal(folder)}")
    location = dict(spark.sql(f"DESCRIBE SCHEMA {name}").collect())["Location"]
    if folders.qualify_path(spark, unquote(location)) != folder:
        raise ValueError(f"namespace {name} is in use for {location}")


@dataclass(frozen=True)
class Table:
    """An external table with a declared schema, optionally partitioned."""

    spark: SparkSession
    name: str
    folder: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    codec: str = "zstd"

    def register(self) -> None:
        """Register the table in the catalog and recover any existing partitions."""
        folder_exists = folders.exists(self.spark, self.folder)
        folders.create(self.spark, self.folder)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toNullable().toDDL()})"
            f" USING parquet {partition_clause}"
            f" OPTIONS (compression {_to_sql_literal(self.codec)}, partitionOverwriteMode 'dynamic')"
            f" LOCATION {_to_sql_literal(folders.qualify_path(self.spark, self.folder))}"
        )
        if folder_exists and self.partition_by:
            self.spark.catalog.recoverPartitions(self.name)

    def read(self, partitions: PartitionValues | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = self.spark.table(self.name).select(*self.schema.names)
        if partitions is None:
            return df
        in_list = ", ".join(_to_sql_literal(name) for name in partitions)
        return df.filter(
            f"{self.partition_name} IN ({in_list})" if in_list else "false"
        )

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that `rows` belong to."""
        return self.read(self.partitions_of(rows))

    def has_files(self) -> bool:
        """Return whether the table has any data files, without reading them."""
        return bool(self.spark.table(self.name).inputFiles())

    def partitions(self) -> set[str]:
        """Return the names of the partitions registered in the catalog."""
        if not self.partition_by:
            return set()
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {_parse_partition_path(path.split("/")) for (path,) in partition_rows}

    def writes(self) -> dict[str, int]:
        """Count the distinct writes that produced each partition's files."""
        return {
            partition: len({WRITE_ID_PATTERN.search(name)[0] for name in file_names})
            for partition, file_names in self._files().items()
        }

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted names of the partitions that `rows` belong to."""
        partition_values = rows.select(*self.partition_by).distinct()
        return sorted(
            row[0] for row in partition_values.selectExpr(self.partition_name).collect()
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name. A failed job appends nothing."""
        self._insert(rows, overwrite=False)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        self._insert(rows, overwrite=True)

    def replace(
        self, rows: DataFrame, partitions: PartitionValues | None = None
    ) -> None:
        """Replace the whole table or the given partitions with `rows`, without repartitioning.

        Existing partitions are replaced only after all new rows are written, and those with no
        new rows are emptied. The call is idempotent, so a retry recovers from any interruption.
        """
        target_partitions = self.partitions()
        if partitions is not None:
            target_partitions &= set(map(str, partitions))
        files_before = self._files() if target_partitions else {}
        self.overwrite(rows)
        files_after = self._files() if target_partitions else {}
        # A partition whose files are unchanged received no new rows.
        if stale := [
            name
            for name in target_partitions
            if files_after.get(name) == files_before.get(name)
        ]:
            self._empty_partitions(stale)

    def rewrite(
        self,
        rows: DataFrame,
        partitions: PartitionValues | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Like `replace`, but safe when `rows` is derived from the data being replaced.

        An interrupted overwrite would lose the input needed for a retry, so the new rows are
        first staged next to the table, along with a manifest for `finish_rewrite`.
        `check` validates the staged rows and can raise to leave the table unchanged.
        """
        staging_dir = folders.TempFolder(self.spark, self._pending, "rows")
        try:
            rows.to(self.schema).write.mode("append").parquet(staging_dir.path)
            if check:
                check(self.spark.read.schema(self.schema).parquet(staging_dir.path))
        except Exception:
            staging_dir.remove()
            raise
        partition_names = (
            None if partitions is None else [str(name) for name in partitions]
        )
        folders.write_text_file(
            self.spark,
            self._note,
            json.dumps([staging_dir.name, partition_names]) + "\n",
        )
        self.finish_rewrite()
        staging_dir.remove()

    def finish_rewrite(self) -> None:
        """Commit the rows staged by a pending `rewrite`, if there is one."""
        manifest = folders.read_text_file(self.spark, self._note)
        # No trailing newline means the manifest is incomplete, so the table was not yet modified.
        if manifest.endswith("\n"):
            staging_name, partitions = json.loads(manifest)
            staged_df = self.spark.read.schema(self.schema).parquet(
                f"{self._pending}/{staging_name}"
            )
            self.replace(staged_df, partitions)
            folders.write_text_file(self.spark, self._note, "")

    @property
    def _pending(self) -> str:
        return f"{self.folder}.pending"

    @property
    def _note(self) -> str:
        return f"{self._pending}/note.json"

    @property
    def partition_name(self) -> str:
        """Return the SQL expression for a row's partition name."""
        value_exprs = ", ".join(
            f"coalesce(nullif(string(`{name}`), ''), '{NULL_PARTITION}')"
            for name in self.partition_by
        )
        return f"concat_ws('/', {value_exprs or 'NULL'})"

    @property
    def _data_columns(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.partition_by]

    def _files(self) -> dict[str, set[str]]:
        """Return file names by partition, using a single listing that Spark can parallelize."""
        files_by_partition = defaultdict(set)
        for uri in self.spark.table(self.name).inputFiles():
            *segments, file_name = map(
                unquote, uri.split("/")[-len(self.partition_by) - 1 :]
            )
            files_by_partition[_parse_partition_path(segments)].add(file_name)
        return files_by_partition

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        rows.select(*self._data_columns, *self.partition_by).write.insertInto(
            self.name, overwrite
        )
        self.spark.catalog.refreshTable(self.name)

    def _empty_partitions(self, names: Sequence[str]) -> None:
        def partition_spec(name: str) -> str:
            pairs = zip(self.partition_by, name.split("/", len(self.partition_by) - 1))
            return f"PARTITION ({', '.join(f'`{key}` = {_to_sql_literal(value)}' for key, value in pairs)})"

        empty_query = (
            f"SELECT {', '.join('NULL' for _ in self._data_columns)} WHERE false"
        )
        inserts = (
            f"INSERT OVERWRITE {self.name} {partition_spec(name)} {empty_query}"
            for name in names
        )
        self.spark.sql(f"FROM range(0) {' '.join(inserts)}")
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(partition_spec, names))}"
        )


def insert_select(
    rows: DataFrame, table: Table, columns: Sequence[str] | None = None
) -> None:
    """Append rows, matching by position to `columns` (by default, all of the table's columns).

    Values are cast to the table's types and unlisted columns are set to null. Nothing is
    appended if the columns do not match or any cast fails.
    """
    columns = table.schema.names if columns is None else list(columns)
    if len(set(columns) & set(table.schema.names)) != len(columns):
        raise ValueError(f"{columns} are not distinct columns of {table.name}")
    positional_df = rows.toDF(*(f"_{index}" for index in range(len(rows.columns))))
    typed_df = cast_to_schema(
        positional_df, StructType([table.schema[name] for name in columns])
    )
    missing_fields = [field for field in table.schema if field.name not in columns]
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in missing_fields
    )
    table.append(typed_df.select("*", *null_columns))


def repartition_for_write(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance rows for a partitioned write: one file per small partition, many per large one."""
    return rows.hint("rebalance", *partition_by)


def in_ranges(
    rows: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows so each table partition's files cover consecutive `order_by` ranges.

    Ranges have equal row counts, so a large partition is split across many tasks. The leading
    hash distributes small partitions that would otherwise share one range, and the trailing
    input partition ID allows heavily skewed keys to be split.
    """
    partition_hash = F.xxhash64(*partition_by)
    return rows.repartitionByRange(
        partition_hash, *partition_by, *order_by, F.spark_partition_id()
    )


def repartition_by_range_if_needed(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like `in_ranges`, but skip the shuffle for partitions already read in consecutive ranges.

    Ranges are always verified against the actual scan, using the first column of `order_by`.
    """
    partition = F.to_json(F.struct(*partition_by))
    ordered, to_shuffle = _classify_partitions_by_range(
        df, partition_by, partition, order_by[0]
    )
    if not to_shuffle:
        return df
    ordered_df = df.filter(~partition.isin(to_shuffle))
    shuffle_df = df.filter(partition.isin(to_shuffle))
    # Partition pruning reassigns the remaining files to tasks, so recheck their ranges.
    if (
        not ordered
        or _classify_partitions_by_range(
            ordered_df, partition_by, partition, order_by[0]
        )[1]
    ):
        return in_ranges(df, partition_by, order_by)
    return ordered_df.union(in_ranges(shuffle_df, partition_by, order_by))


def append_unseen(rows: DataFrame, table: Table) -> None:
    """Append distinct rows not already in the table, scanning only the affected partitions."""
    if affected_partitions := table.partitions_of(rows):
        new_rows = (
            rows.select(*table.schema.names)
            .distinct()
            .subtract(table.read(affected_partitions))
        )
        table.append(repartition_for_write(new_rows, *table.partition_by))


def write_partitioned(
    rows: DataFrame, table: Table, partitions: PartitionValues | None = None
) -> None:
    """Rebalance rows by partition column, then replace the table or the given partitions."""
    table.replace(repartition_for_write(rows, *table.partition_by), partitions)


def write_sorted(rows: DataFrame, table: Table, order_by: Sequence[str]) -> None:
    """Replace the table with files that are sorted by `order_by` within each partition."""
    repartitioned_df = in_ranges(rows, table.partition_by, order_by)
    table.replace(repartitioned_df.sortWithinPartitions(*table.partition_by, *order_by))


def write_sorted_files(rows: DataFrame, table: Table, order_by: Sequence[str]) -> None:
    """Like `write_sorted`, but files in a large partition may have overlapping ranges.

    Partitions with enough rows per task are sorted and written without a shuffle. Only those
    that average few rows per task are repartitioned.
    """
    partition = F.expr(table.partition_name)
    task_df = rows.select(*table.partition_by, F.spark_partition_id().alias("_task"))
    avg_sizes = (
        task_df.groupBy(*task_df.columns).count().groupBy(partition).agg(F.avg("count"))
    )
    is_large = partition.isin(
        [name for name, size in avg_sizes.collect() if size >= ROWS_WORTH_A_FILE]
    )
    output_df = rows.filter(is_large).union(
        in_ranges(rows.filter(~is_large), table.partition_by, order_by)
    )
    table.replace(output_df.sortWithinPartitions(*table.partition_by, *order_by))


def _classify_partitions_by_range(
    df: DataFrame, partition_by: Sequence[str], name: Column, key: str
) -> tuple[set[str], set[str]]:
    """Return the partitions that can be sorted locally, and those that need a shuffle.

    A shuffle is needed if key ranges overlap across tasks, a key is null or a task is too large.
    """
    task_stats = (
        df.withColumn("_task", F.spark_partition_id())
        .groupBy("_task", *partition_by)
        .agg(name, F.min(key), F.max(key), F.count("*"), F.bool_or(F.isnull(key)))
        .drop(*partition_by)
        .collect()
    )
    rows_per_task = Counter()
    ranges = defaultdict(list)
    to_shuffle = set()
    for task, _, _, _, row_count, _ in task_stats:
        rows_per_task[task] += row_count
    for task, partition, min_key, max_key, _, has_nulls in task_stats:
        if has_nulls or rows_per_task[task] > MAX_LOCAL_SORT_ROWS:
            to_shuffle.add(partition)
        else:
            ranges[partition].append((min_key, max_key))
    for partition, key_ranges in ranges.items():
        if any(
            next_min < prev_max
            for (_, prev_max), (next_min, _) in pairwise(sorted(key_ranges))
        ):
            to_shuffle.add(partition)
    return ranges.keys() - to_shuffle, to_shuffle


def _parse_partition_path(segments: Iterable[str]) -> str:
    return "/".join(unquote(segment.partition("=")[2]) for segment in segments)


def _to_sql_literal(value: str | int) -> str:
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
