"""Apply the publisher's change data capture (CDC) records and replay the journal of merged changes.

The yearly files do not include later changes. Any job that restages a year therefore replays the
journal over its rows so that merged corrections are preserved.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.checks import check_not_null
from skyledger.operators.joins import avoid_broadcast_if_large
from skyledger.operators.reshape import latest_per_key
from skyledger.plans.warehouse.model import TableSpec, Warehouse
from skyledger.schemas import OBSERVATION_COLUMNS, SOURCE_TABLES
from skyledger.sources.tables import append_unseen, repartition_for_write

READING_KEY = ["file_year", "id", "date", "element"]
CHANGE_ORDER = ["issued_at", "change_id"]

CHANGE_SCHEMA = SOURCE_TABLES["observation_changes"]
MERGED_CHANGES = TableSpec("stage", "merged_changes", CHANGE_SCHEMA)
REJECTED_CHANGES = TableSpec(
    "quarantine", "keyless_changes", CHANGE_SCHEMA, ("file_year",)
)


def winning_changes(changes: DataFrame) -> DataFrame:
    """Return the latest issued change per reading, dropping changes with a null key column."""
    return latest_per_key(changes.dropna(subset=READING_KEY), READING_KEY, CHANGE_ORDER)


def apply_changes(observations: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes, replacing or removing all rows that match each change's key."""
    unchanged = observations.join(
        avoid_broadcast_if_large(latest_changes.select(*READING_KEY)),
        READING_KEY,
        "left_anti",
    )
    upserts = repartition_for_write(
        latest_changes.filter(F.col("change_type") != "delete"), "file_year"
    )
    return unchanged.select(*OBSERVATION_COLUMNS).union(
        upserts.select(*OBSERVATION_COLUMNS)
    )


def replay_journal(
    warehouse: Warehouse, observations: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Apply journal entries, optionally limited to `years`, to the source observations."""
    journal = warehouse.table(MERGED_CHANGES)
    if not journal.has_files():
        return observations
    entries = journal.read().filter(
        "true" if years is None else F.col("file_year").isin(*years)
    )
    return apply_changes(observations, winning_changes(entries))


def quarantine_keyless(warehouse: Warehouse, changes: DataFrame) -> None:
    """Quarantine changes with a null key column, skipping those already quarantined."""
    append_unseen(
        check_not_null(changes, READING_KEY), warehouse.table(REJECTED_CHANGES)
    )
