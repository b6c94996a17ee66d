"""Stream rows through Python functions in small Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Limit the number of rows converted to Python objects at once, regardless of Spark's batch size.
ROWS_PER_BATCH = 512

Rows = Iterator[tuple]


def map_rows(df: DataFrame, func: Callable[[Rows], Rows], schema_ddl: str) -> DataFrame:
    """Apply `func` to each partition's row tuples. Its output must match `schema_ddl`."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(func(_iter_rows(batches)), ROWS_PER_BATCH):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(zip(*rows), arrow_schema)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        # Python workers are reused, and an idle one could hold memory that the executor needs.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Rows:
    for batch in batches:
        for offset in range(0, len(batch), ROWS_PER_BATCH):
            chunk = batch.slice(offset, ROWS_PER_BATCH)
            yield from zip(*(column.to_pylist() for column in chunk.columns))
