"""Catalog table tests: replacement, in-place rewrites, appends and sorted writes."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ShortType

from skyledger.plans.warehouse.model import TableSpec
from skyledger.schemas import STRING, record
from skyledger.sources.inputs import create_literal_df
from skyledger.sources.tables import Table, insert_select, write_sorted
from tests.failures import list_data_files, stopping_at
from tests.samples import collect_sorted_rows

SPEC = TableSpec(
    "stage", "example", record(part=STRING, value=ShortType(), note=STRING), ("part",)
)
ROWS = [("a", 1, "x"), ("b", 2, None), ("c", 3, "")]


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SPEC.schema)


@pytest.fixture
def table(warehouse, rows):
    populated_table = warehouse.table(SPEC)
    populated_table.replace(rows(*ROWS))
    return populated_table


def reopen_and_read_table(warehouse):
    return replace(warehouse, prefix=f"again_{warehouse.prefix}").table(SPEC).read()


def test_full_replace_drops_partitions_without_new_rows(warehouse, table, rows):
    table.replace(rows(("b", 9, "y")))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(reopen_and_read_table(warehouse))
        == [("b", 9, "y")]
    )


def test_partition_replace_preserves_other_partitions(warehouse, table, rows):
    table.replace(rows(("a", 9, "y")), ["a", "b"])
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(reopen_and_read_table(warehouse))
        == [("a", 9, "y"), ROWS[2]]
    )


def test_replace_with_empty_dataframe_truncates_table(table, rows):
    table.replace(rows())
    assert table.read().isEmpty() and not table.partitions()


def test_partition_values_support_nulls_and_special_characters(table, rows):
    edge_case_rows = [(None, 1, None), ("it's", 2, None), ("x=1/y%", 3, None)]
    for _ in range(2):
        table.replace(rows(*edge_case_rows))
        assert collect_sorted_rows(table.read(table.partitions())) == edge_case_rows
    table.replace(rows(*ROWS))
    assert collect_sorted_rows(table.read()) == ROWS


def test_interrupted_rewrite_recovers_after_source_partition_is_deleted(
    warehouse, table, rows
):
    doubled_df = table.read(["a", "b"]).withColumn("value", F.col("value") * 2)
    with stopping_at(Table, "replace"):
        table.rewrite(doubled_df, ["a", "b"])
    assert (
        collect_sorted_rows(warehouse.read(SPEC)) == ROWS
    ), "a mere reader must not take over the writing"
    # Simulate the worst-case failure: a partition is deleted before its replacement is committed.
    table.replace(rows(), ["a"])
    assert collect_sorted_rows(reopen_and_read_table(warehouse)) == [
        ("a", 2, "x"),
        ("b", 4, None),
        ROWS[2],
    ]


def test_completed_rewrite_removes_staged_copy_and_is_not_replayed(
    warehouse, table, rows
):
    table.rewrite(table.read().filter("value > 1"))
    table.append(rows(("b", 7, None)))
    assert collect_sorted_rows(reopen_and_read_table(warehouse)) == [
        ROWS[1],
        ("b", 7, None),
        ROWS[2],
    ]
    assert list_data_files(warehouse.root) == list_data_files(table.folder)


def test_append_by_position_and_by_column_list(spark, table):
    insert_select(spark.sql("SELECT 7 AS note, '8' AS note, 9.5 AS part"), table)
    insert_select(spark.sql("SELECT 4, 'd'"), table, columns=["value", "part"])
    assert collect_sorted_rows(table.read()) == [("7", 8, "9.5"), *ROWS, ("d", 4, None)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("value", ["id * 400", "IF(id = 99, 'x', '1')"])
def test_cast_failure_aborts_entire_append(spark, table, configure, ansi, value):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(Exception, match="CAST_|does not fit"):
        insert_select(spark.range(100).selectExpr("'a'", value, "'n'"), table)
    assert collect_sorted_rows(table.read()) == ROWS


@pytest.mark.parametrize(
    "columns", [None, ["part", "other"], ["part", "part"], ["part"]]
)
def test_append_rejects_mismatched_columns(spark, warehouse, columns):
    with pytest.raises(ValueError):
        insert_select(spark.sql("SELECT 'a', 1"), warehouse.table(SPEC), columns)


def test_large_partition_is_written_as_disjoint_sorted_files(
    spark, warehouse, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = warehouse.table(SPEC)
    unsorted_df = spark.range(1000).selectExpr(
        "'a' AS part", "id * 7 % 1000 AS value", "'' AS note"
    )
    write_sorted(unsorted_df, table, ["value"])
    values_per_file = sorted(
        pq.ParquetFile(file).read()["value"].to_pylist()
        for file in list_data_files(table.folder)
    )
    assert len(values_per_file) > 1
    assert [value for file_values in values_per_file for value in file_values] == list(
        range(1000)
    )


def test_rejects_namespace_registered_at_another_location(warehouse, table, tmp_path):
    with pytest.raises(ValueError, match="in use"):
        replace(warehouse, root=str(tmp_path / "elsewhere")).table(SPEC)


def test_warehouse_path_supports_spaces_and_quotes(warehouse, rows, tmp_path):
    relocated_warehouse = replace(warehouse, root=str(tmp_path / "the team's data"))
    relocated_warehouse.table(SPEC).replace(rows(*ROWS))
    assert collect_sorted_rows(reopen_and_read_table(relocated_warehouse)) == ROWS
    assert len(list_data_files(relocated_warehouse.root)) == 3
