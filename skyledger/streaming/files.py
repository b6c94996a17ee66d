"""Streaming ingestion of yearly CSV files into staging."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.checks import accepted, refused
from skyledger.operators.reshape import union_all
from skyledger.plans.warehouse.model import REJECTED_LINE_COLUMNS, TableSpec, Warehouse
from skyledger.schemas import LAYOUTS, LONG, OBSERVATION_COLUMNS, STRING, record
from skyledger.session import run_concurrently
from skyledger.sources.csv_files import tag_source_year
from skyledger.sources.csv_lines import LineFormat
from skyledger.streaming.upserts import start_foreach_batch_query

STAGED_OBSERVATIONS = TableSpec(
    "stage",
    "arrived_observations",
    record(file_name=STRING, **OBSERVATION_COLUMNS, batch=LONG),
    ("file_year", "batch"),
)
QUARANTINED_LINES = TableSpec(
    "quarantine",
    "arrived_lines",
    record(**REJECTED_LINE_COLUMNS, batch=LONG),
    ("batch",),
)


def start_staging_stream(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each line to staging or to quarantine, exactly once.

    Both tables are partitioned by batch ID, so a retried batch overwrites its earlier output.
    """
    staging_table = warehouse.table(STAGED_OBSERVATIONS)
    quarantine_table = warehouse.table(QUARANTINED_LINES)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = batch_df.withColumn("batch", F.lit(batch_id))
        run_concurrently(
            warehouse.spark,
            partial(staging_table.overwrite, accepted(tagged_df)),
            partial(quarantine_table.overwrite, refused(tagged_df)),
        )

    parsed_df = tag_source_year(LineFormat(LAYOUTS["observations"]).parse(lines))
    return start_foreach_batch_query(
        warehouse, STAGED_OBSERVATIONS.name, parsed_df, write_batch, every
    )


def build_arrival_report(warehouse: Warehouse) -> DataFrame:
    """Return row counts and control totals per file, so the sender can reconcile the delivery."""
    is_accepted = F.isnull("reason")
    ingested_df = union_all(
        [warehouse.read(STAGED_OBSERVATIONS), warehouse.read(QUARANTINED_LINES)]
    )
    return ingested_df.groupBy("file_name").agg(
        F.count_if(is_accepted).alias("accepted"),
        F.count("reason").alias("rejected"),
        F.count_if(is_accepted & F.isnull("q_flag")).alias("unflagged"),
        F.sum(F.coalesce("value", F.lit(0))).alias("value_sum"),
    )
