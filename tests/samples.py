"""Helpers for building small test input tables. All stations and readings are synthetic."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import SOURCE_TABLES

FEED_START = datetime(2021, 12, 1, tzinfo=UTC)


def to_date_key(day):
    return int(f"{day:%Y%m%d}") if isinstance(day, date) else day


def date_range(start_date, n_days):
    return [start_date + timedelta(offset) for offset in range(n_days)]


def make_reading(station_id, day, element, value, **more):
    row = {
        "id": station_id,
        "date": to_date_key(day),
        "element": element,
        "value": value,
    }
    return row | {"file_year": day.year if isinstance(day, date) else 2020} | more


def make_month_of_daily_means(station_id, year, month, mean):
    """Build 20 daily TAVG readings whose average is `mean` rounded to the nearest 0.05."""
    total = round(mean * 20)
    return [
        make_reading(
            station_id, date(year, month, day + 1), "TAVG", (total + day) // 20
        )
        for day in range(20)
    ]


def station(station_id, latitude=10.0, longitude=20.0, **more):
    return {"id": station_id, "latitude": latitude, "longitude": longitude} | more


def change(change_id, offset_hours, change_type, row):
    issued_at = FEED_START + timedelta(hours=offset_hours)
    return {
        "change_id": change_id,
        "issued_at": issued_at,
        "change_type": change_type,
    } | row


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_TABLES[name]))


def make_source_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SOURCE_TABLES[name])


def write_inputs(directory: Path, **tables) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_TABLES:
        table = make_arrow_table(name, tables.pop(name, ()))
        pq.write_table(table, directory / f"{name}.parquet", row_group_size=10_000)
    assert not tables, f"unknown tables: {list(tables)}"
    return str(directory)


def write_files(directory: Path, files: dict[str, str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
