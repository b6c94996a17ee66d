"""Exactly-once micro-batch upserts into Parquet tables, with cost proportional to batch size.

Each batch appends revisions tagged with its batch ID, and revisions are merged by key on read.
Spark replays a batch if the job stopped before it was checkpointed. A replay only appends the
same rows again, and every merge function in this package ignores these duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.plans.warehouse.model import TableSpec, Warehouse
from skyledger.scratch import materialized
from skyledger.sources.tables import repartition_for_write

# Every N batches, compact the partitions that contain files from at least N writes.
COMPACTION_SETTING = "spark.skyledger.compactEvery"
DEFAULT_COMPACTION_INTERVAL = 16


def start_foreach_batch_query(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its batch ID.

    Each batch is passed through `preprocess`, materialized once, and read back in the warehouse's
    session, which unlike the streaming session uses adaptive query execution. The checkpoint is
    stored in the warehouse under `checkpoint_name`.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(preprocess(batch_df), warehouse.spark) as materialized_df:
            process_batch(materialized_df, batch_id)

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/progress/{checkpoint_name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(on_batch)
        .start()
    )


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table of revisions, each tagged with the `batch` that wrote it.

    `merge` reduces revisions to the current rows, preserving the columns. All revisions of a key
    must be in the same partition. Files are sorted by `order_by`, so filters on those columns
    can skip most Parquet pages.
    """

    spec: TableSpec
    merge: Callable[[DataFrame], DataFrame]
    order_by: tuple[str, ...] = ()

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Merge all stored revisions and return the current rows."""
        return self.merge(warehouse.read(self.spec)).drop("batch")

    def upsert(self, warehouse: Warehouse, revisions: DataFrame, batch_id: int) -> None:
        """Append a batch's revisions. Existing files are only read or rewritten by compaction."""
        compaction_interval = int(
            warehouse.spark.conf.get(
                COMPACTION_SETTING, str(DEFAULT_COMPACTION_INTERVAL)
            )
        )
        if batch_id and batch_id % compaction_interval == 0:
            self._compact(warehouse, batch_id, compaction_interval)
        tagged_df = revisions.withColumn("batch", F.lit(batch_id))
        warehouse.table(self.spec).append(self._arranged(tagged_df))

    def _compact(self, warehouse: Warehouse, batch_id: int, min_writes: int) -> None:
        """Compact only committed batches, so a retry of this batch can still read prior state."""
        table = warehouse.table(self.spec)
        if partitions := [
            name for name, count in table.writes().items() if count >= min_writes
        ]:
            stored_df = table.read(partitions)
            is_committed = F.col("batch") < batch_id
            merged_df = self.merge(stored_df.filter(is_committed)).unionByName(
                stored_df.filter(~is_committed)
            )
            table.rewrite(self._arranged(merged_df), partitions)

    def _arranged(self, df: DataFrame) -> DataFrame:
        partition_by = self.spec.partition_by
        repartitioned_df = repartition_for_write(df, *partition_by)
        if not self.order_by:
            return repartitioned_df
        return repartitioned_df.sortWithinPartitions(*partition_by, *self.order_by)
