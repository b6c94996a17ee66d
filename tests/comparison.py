"""Helpers for running reference SQL in DuckDB and comparing results as multisets of rows."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa

from skyledger.schemas import SOURCE_TABLES

TOLERANCE = {"rtol": 1e-9, "atol": 1e-8}


@contextmanager
def start_reports(spark, folder, reports):
    """Run reports concurrently, since small jobs mostly wait, and yield their futures by name."""

    def run_report(report):
        return report(spark, folder).toArrow()

    pool = ThreadPoolExecutor(4)
    try:
        yield {
            name: pool.submit(run_report, report) for name, report in reports.items()
        }
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in `input_dir` registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SOURCE_TABLES:
            conn.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing doubles within a tolerance."""
    assert _describe_columns(actual) == _describe_columns(
        expected
    ), f"{_describe_columns(actual)} != {_describe_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_float64(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_col, expected_col = actual[field.name], expected[field.name].cast(
            field.type
        )
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_float64(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                equal_nan=True,
                **TOLERANCE,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    repr(a) == repr(b)
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        first_mismatch = int(np.argmin(matches))
        assert matches.all(), [
            table.slice(first_mismatch, 1).to_pylist() for table in (actual, expected)
        ]


def _describe_columns(table: pa.Table) -> list[str]:
    return [
        f"{field.name} {str(field.type).partition('[')[0]}" for field in table.schema
    ]
