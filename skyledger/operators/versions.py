"""Validity columns and the unknown member for type 2 slowly changing dimensions (SCD2)."""

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schemas import BOOLEAN, DATE, INT

# Sentinel dates for open-ended validity ranges.
MIN_VALID_DATE = date(1700, 1, 1)
MAX_VALID_DATE = date(2199, 12, 31)

VALIDITY_COLUMN_TYPES = {
    "start_ts": DATE,
    "end_ts": DATE,
    "is_current": BOOLEAN,
    "version": INT,
}
UNKNOWN_ID = 0


def add_validity_columns(
    members: DataFrame, start: date = MIN_VALID_DATE, end: date = MAX_VALID_DATE
) -> DataFrame:
    """Mark every row as the first and current version of its member."""
    return members.withColumns(
        {
            "start_ts": F.lit(start),
            "end_ts": F.lit(end),
            "is_current": F.lit(True),
            "version": F.lit(1),
        }
    )


def filter_current_members(dimension: DataFrame) -> DataFrame:
    """Filter out expired members, which new rows must not reference."""
    return dimension.filter(~F.col("is_current").eqNullSafe(False))


def expire_members(members: DataFrame) -> DataFrame:
    """Mark members as expired, with a null `end_ts` because the expiry date is unknown."""
    return members.withColumns(
        {"is_current": F.lit(False), "end_ts": F.lit(None).cast(DATE)}
    )


def add_unknown_member(dimension: DataFrame, **overrides: Any) -> DataFrame:
    """Append the unknown member: id 0, version 1, any `overrides`, and nulls elsewhere."""
    values = {"id": UNKNOWN_ID, "version": 1, **overrides}
    columns = (
        F.lit(values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in dimension.schema
    )
    return dimension.unionByName(
        dimension.sparkSession.range(1, numPartitions=1).select(*columns)
    )


def build_version_history(
    snapshots: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build contiguous, numbered versions from snapshots that are unique by key and `start_ts`.

    A snapshot whose attributes all equal the previous one's (null-safe) creates no new version.
    """
    history_window = Window.partitionBy(key).orderBy("start_ts")
    state = F.struct(*attributes)
    flagged = snapshots.withColumn(
        "_repeats", state.eqNullSafe(F.lag(state).over(history_window))
    )
    next_start = F.lead("start_ts").over(history_window)
    return flagged.filter(~F.col("_repeats")).select(
        key,
        *attributes,
        "start_ts",
        F.coalesce(F.date_sub(next_start, 1), F.lit(MAX_VALID_DATE)).alias("end_ts"),
        next_start.isNull().alias("is_current"),
        F.row_number().over(history_window).alias("version"),
    )
