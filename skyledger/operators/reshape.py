"""Operators for projecting, filtering, pivoting and casting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skyledger.functions.numbers import midpoint


def project_rename(rows: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `mapping`, in mapping order."""
    return rows.select(*(F.col(old).alias(new) for old, new in mapping.items()))


def distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct key combinations, treating nulls as equal."""
    return rows.select(*keys).distinct()


def sort_by_key(rows: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort rows, nulls first, so downstream steps can rely on the order."""
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_quality(rows: DataFrame, flag_col: str = "q_flag") -> DataFrame:
    """Keep rows whose quality flag is null. An empty string counts as a failed check."""
    return rows.filter(F.isnull(flag_col))


def filter_elements(
    rows: DataFrame, elements: Sequence[str], element_col: str = "element"
) -> DataFrame:
    """Keep rows matching the given elements (case-sensitive)."""
    return rows.filter(F.col(element_col).isin(*elements))


def pivot_max(
    rows: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    labels: Sequence[str],
) -> DataFrame:
    """Pivot from long to wide, with a lowercase column per label holding its maximum per key.

    Conditional aggregation takes one shuffle where `pivot` takes two. It also combines map-side,
    so even a heavily skewed key shuffles only one row per input task.
    """
    max_exprs = (
        F.max(F.when(F.col(pivot_col) == label, F.col(value_col))).alias(label.lower())
        for label in labels
    )
    return rows.groupBy(*keys).agg(*max_exprs)


def unpivot(
    rows: DataFrame, pivot_col: str, value_col: str, labels: Sequence[str]
) -> DataFrame:
    """Reverse `pivot_max`, dropping nulls. Unlike `DataFrame.unpivot`, it preserves partitioning."""
    structs = (
        F.struct(F.lit(label).alias(pivot_col), F.col(label.lower()).alias(value_col))
        for label in labels
    )
    long_df = rows.select("*", F.inline(F.array(*structs))).drop(
        *(label.lower() for label in labels)
    )
    return long_df.filter(F.isnotnull(value_col))


def fill_bounds(
    rows: DataFrame, min_col: str, mean_col: str, max_col: str
) -> DataFrame:
    """Fill a null bound with the mean, falling back to the opposite bound."""
    return rows.withColumns(
        {
            min_col: F.coalesce(min_col, mean_col, max_col),
            max_col: F.coalesce(max_col, mean_col, min_col),
        }
    )


def fill_mean(rows: DataFrame, min_col: str, mean_col: str, max_col: str) -> DataFrame:
    """Fill a null mean with the integer midpoint of the bounds."""
    return rows.withColumn(
        mean_col, F.coalesce(mean_col, midpoint(F.col(min_col), F.col(max_col)))
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order_by`. Tied rows must be exact duplicates.

    Uses an aggregate instead of a ranking window, so skewed keys are reduced before the shuffle.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    latest_df = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*rows.columns)


def cast_to_schema(
    rows: DataFrame, schema: StructType, null_as_default: bool = False
) -> DataFrame:
    """Rename and cast columns to `schema` by position. An invalid cast fails the job.

    With `null_as_default`, nulls become zero or an empty string.
    """
    ansi_enabled = rows.sparkSession.conf.get("spark.sql.ansi.enabled") == "true"
    columns = []
    for name, field in _match_fields_by_position(rows, schema):
        value = (
            F.col(name).cast(field.dataType)
            if ansi_enabled
            else _cast_or_raise(name, field)
        )
        if null_as_default:
            default = "" if isinstance(field.dataType, StringType) else 0
            value = F.coalesce(value, F.lit(default).cast(field.dataType))
        columns.append(value.alias(field.name))
    return rows.select(*columns)


def first_uncastable_column(rows: DataFrame, schema: StructType) -> Column:
    """Return the name of the first field that would fail `cast_to_schema`, or null if none."""
    cast_failures = [
        F.when(
            F.isnotnull(name) & F.col(name).try_cast(field.dataType).isNull(),
            field.name,
        )
        for name, field in _match_fields_by_position(rows, schema)
        if field.dataType not in (rows.schema[name].dataType, StringType())
    ]
    return F.coalesce(*cast_failures, F.lit(None).cast("string"))


def _cast_or_raise(name: str, field: StructField) -> Column:
    cast_error = F.raise_error(f"a value does not fit {field.simpleString()}")
    return F.coalesce(
        F.col(name).try_cast(field.dataType), F.when(F.isnotnull(name), cast_error)
    )


def _match_fields_by_position(
    rows: DataFrame, schema: StructType
) -> list[tuple[str, StructField]]:
    if len(rows.columns) != len(schema):
        raise ValueError(
            f"{len(rows.columns)} columns given for {', '.join(schema.names)}"
        )
    return list(zip(rows.columns, schema))
