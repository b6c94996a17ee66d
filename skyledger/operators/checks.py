"""Queries that find violations of integrity constraints, which Parquet does not enforce.

A load tags each invalid row with a rejection `reason`. It then either quarantines these rows or,
in strict mode, calls `raise_on_violations` on them before writing anything.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.logic import any_null, any_of
from skyledger.functions.text import exceeds_width
from skyledger.operators.reshape import union_all

EXAMPLES_PER_ERROR = 5


class IntegrityError(ValueError):
    """Raised when rows violate a constraint that must hold before they are published."""


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null in a required column."""
    return df.filter(any_null(columns))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their `row_count`.

    Keys containing a null never count as duplicates, as in a SQL unique constraint.
    """
    counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("row_count"))
    )
    return counts.filter(F.col("row_count") > 1)


def check_foreign_key(
    child: DataFrame, key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the non-null foreign keys missing from `parent`, with their `row_count`.

    The child is aggregated first, so the join sees each of its keys only once. Deduplicate the
    parent beforehand if its keys can be heavily duplicated.
    """
    counts = (
        child.filter(F.isnotnull(key)).groupBy(key).agg(F.count("*").alias("row_count"))
    )
    return counts.join(parent.select(F.col(parent_key).alias(key)), key, "left_anti")


def check_length(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Return the rows where a string column exceeds its maximum width, ignoring trailing spaces."""
    return df.filter(
        any_of(exceeds_width(name, width) for name, width in widths.items())
    )


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows without a rejection `reason`, dropping that column."""
    return df.filter(F.isnull("reason")).drop("reason")


def refused(df: DataFrame) -> DataFrame:
    """Return the rows with a rejection `reason`."""
    return df.filter(F.isnotnull("reason"))


def raise_on_violations(violations: Mapping[str, DataFrame]) -> None:
    """Raise `IntegrityError` with a few example rows if any rule's DataFrame is non-empty."""
    messages = union_all(
        df.select(
            F.concat(F.lit(f"{rule}: "), F.to_json(F.struct("*"))).alias("offence")
        )
        for rule, df in violations.items()
    )
    examples = messages.orderBy("offence").take(EXAMPLES_PER_ERROR)
    if examples:
        raise IntegrityError("\n".join(row.offence for row in examples))
