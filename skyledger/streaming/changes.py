"""Change feed consumers that maintain each reading's current state and alert on broken records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.dates import key_to_date
from skyledger.operators.reshape import filter_elements, unpivot
from skyledger.plans.series import (
    EXTREME_ELEMENTS,
    pivot_daily_readings,
    month_start,
    filter_valid_observations,
)
from skyledger.plans.warehouse.journal import (
    READING_KEY,
    quarantine_keyless,
    winning_changes,
)
from skyledger.plans.warehouse.model import TableSpec, Warehouse
from skyledger.schemas import (
    DATE,
    INT,
    LONG,
    OBSERVATION_COLUMNS,
    STRING,
    TIMESTAMP,
    record,
)
from skyledger.session import run_concurrently
from skyledger.sources.tables import append_unseen
from skyledger.streaming.upserts import LiveTable, start_foreach_batch_query

LATEST_CHANGES = LiveTable(
    TableSpec(
        "stage",
        "latest_changes",
        record(
            change_id=LONG,
            issued_at=TIMESTAMP,
            change_type=STRING,
            **OBSERVATION_COLUMNS,
            batch=LONG,
        ),
        ("file_year",),
    ),
    winning_changes,
)
MONTHLY_RECORDS = TableSpec(
    "mart",
    "monthly_records",
    record(id=STRING, month=INT, element=STRING, record_value=INT),
)
RECORD_ALERTS = TableSpec(
    "mart",
    "record_alerts",
    record(
        change_id=LONG,
        id=STRING,
        date=DATE,
        element=STRING,
        value=INT,
        record_value=INT,
        month_start=DATE,
    ),
    ("month_start",),
)


def keep_current_readings(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the most recently issued change for each reading, regardless of arrival order.

    Deletes are retained as tombstones so that an older change cannot restore a deleted key.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            warehouse.spark,
            partial(
                LATEST_CHANGES.upsert, warehouse, winning_changes(batch_df), batch_id
            ),
            partial(quarantine_keyless, warehouse, batch_df),
        )

    return start_foreach_batch_query(
        warehouse, LATEST_CHANGES.spec.name, changes, process_batch, every
    )


def get_current_readings(warehouse: Warehouse) -> DataFrame:
    """Return the current, non-deleted readings with the ID and issue time of their last change."""
    non_key_columns = [name for name in OBSERVATION_COLUMNS if name not in READING_KEY]
    active_df = LATEST_CHANGES.read(warehouse).filter(F.col("change_type") != "delete")
    return active_df.select(*READING_KEY, *non_key_columns, "change_id", "issued_at")


def write_monthly_records(warehouse: Warehouse, observations: DataFrame) -> None:
    """Overwrite the table of record high and low temperatures per station and calendar month."""
    records = (
        pivot_daily_readings(observations, EXTREME_ELEMENTS)
        .groupBy("id", F.month("date").alias("month"))
        .agg(F.min("tmin").alias("tmin"), F.max("tmax").alias("tmax"))
    )
    warehouse.table(MONTHLY_RECORDS).replace(
        unpivot(records, "element", "record_value", EXTREME_ELEMENTS)
    )


def keep_alerting(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a deduplicated alert for each change that breaks a stored monthly record."""
    table = warehouse.table(RECORD_ALERTS)
    value = F.col("value")
    record_value = F.col("record_value")
    alerts = (
        filter_elements(
            filter_valid_observations(changes.filter(F.col("change_type") != "delete")),
            EXTREME_ELEMENTS,
        )
        .withColumn("date", key_to_date("date"))
        .withColumn("month", F.month("date"))
        .join(warehouse.read(MONTHLY_RECORDS), ["id", "element", "month"])
        .filter(
            F.when(F.col("element") == "TMAX", value > record_value).otherwise(
                value < record_value
            )
        )
        .withColumn("month_start", month_start())
        .select(*RECORD_ALERTS.schema.names)
    )

    def append_new_alerts(batch_df: DataFrame, _: int) -> None:
        append_unseen(batch_df, table)

    return start_foreach_batch_query(
        warehouse, RECORD_ALERTS.name, alerts, append_new_alerts, every
    )


def record_alerts(warehouse: Warehouse) -> DataFrame:
    """Return all stored record temperature alerts."""
    return warehouse.read(RECORD_ALERTS).drop("month_start")
