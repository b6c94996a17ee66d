"""Tests for gapless ID assignment and integrity checks."""

import pytest
from pyspark.sql import functions as F

from skyledger.operators import checks
from skyledger.operators.keys import (
    assign_fact_row_ids,
    assign_ordered_ids,
    assign_surrogate_keys,
)
from tests.samples import collect_sorted_rows


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "7")


@pytest.mark.parametrize("partitions", [1, 5])
def test_ordered_ids_follow_sort_order_with_nulls_first(spark, partitions):
    df = spark.range(500, numPartitions=partitions).selectExpr(
        "nullif(id * 7 % 500, 0) AS value"
    )
    numbered_rows = collect_sorted_rows(
        assign_ordered_ids(df, ["value"], "number", start=10)
    )
    assert numbered_rows == [
        (10, None),
        *((10 + value, value) for value in range(1, 500)),
    ]


def test_large_and_small_dimensions_get_the_same_keys(spark):
    dimension_df = spark.range(300).selectExpr(
        "IF(id < 200, 'copy', string(nullif(id, 250))) AS code"
    )
    keyed_rows = collect_sorted_rows(assign_surrogate_keys(dimension_df, small=10))
    assert keyed_rows == collect_sorted_rows(
        assign_surrogate_keys(dimension_df.repartition(3))
    )
    assert keyed_rows == [
        (index + 1, *row) for index, row in enumerate(collect_sorted_rows(dimension_df))
    ]


def test_surrogate_key_overflow_raises(spark):
    dimension_df = spark.range(2).toDF("code")
    assert collect_sorted_rows(assign_surrogate_keys(dimension_df, start=2**31 - 2))[
        -1
    ] == (2**31 - 1, 1)
    with pytest.raises(OverflowError):
        assign_surrogate_keys(dimension_df, start=2**31 - 1)


@pytest.mark.parametrize("rows_per_task", [150, 5000])
def test_fact_ids_are_contiguous_across_years(spark, rows_per_task):
    year_expr = "IF(id < 2000, 2021, 1900 + id % 9) AS year"
    facts_df = spark.range(3000).selectExpr(
        year_expr, "nullif(id % 47, 0) AS day", "id AS station"
    )
    numbered_df = assign_fact_row_ids(
        facts_df,
        "year",
        ["day", "station"],
        F.struct("day"),
        start=5,
        rows_per_task=rows_per_task,
    )
    assert collect_sorted_rows(numbered_df) == [
        (5 + index, *row) for index, row in enumerate(collect_sorted_rows(facts_df))
    ]
    partition_sizes = dict(
        numbered_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert max(partition_sizes.values()) < 3 * rows_per_task


def test_checks_return_violations(spark):
    df = spark.sql(
        "VALUES ('a', 'x'), ('a', 'x'), ('a', 'yy '), ('b', 'z  '), (NULL, 'x'), (NULL, 'x')"
    )
    df = df.toDF("key", "text")
    assert checks.check_not_null(df, ["key", "text"]).count() == 2
    assert collect_sorted_rows(checks.check_unique(df, ["key"])) == [("a", 3)]
    assert collect_sorted_rows(checks.check_length(df, {"key": 1, "text": 1})) == [
        ("a", "yy ")
    ]
    parent_df = spark.sql("VALUES ('b'), ('b'), (NULL)").toDF("id")
    assert collect_sorted_rows(
        checks.check_foreign_key(df, "key", parent_df, "id")
    ) == [("a", 3)]


def test_integrity_error_names_violated_rule(spark):
    checks.raise_on_violations({"kept rule": spark.range(0)})
    with pytest.raises(checks.IntegrityError, match='broken rule: {"id":0}'):
        checks.raise_on_violations(
            {"kept rule": spark.range(0), "broken rule": spark.range(1000)}
        )
