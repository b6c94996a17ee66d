"""Tests for the date dimension and date keys against the Python standard library."""

import calendar
from datetime import date, timedelta

from pyspark.sql import functions as F

from skyledger.functions.dates import Calendar, key_to_date
from skyledger.operators.calendar import (
    CALENDAR_SCHEMA,
    date_spine,
    add_date_attributes,
)
from tests.samples import date_range, to_date_key


def month_end(year, month):
    return date(year, month, calendar.monthrange(year, month)[1])


def expected_calendar_row(day):
    quarter = (day.month + 2) // 3
    quarter_start = date(day.year, 3 * quarter - 2, 1)
    monday = day - timedelta(day.weekday())
    suffix = (
        "th"
        if 10 < day.day < 14
        else {1: "st", 2: "nd", 3: "rd"}.get(day.day % 10, "th")
    )
    return (
        *(
            to_date_key(day),
            day,
            (day - date(1970, 1, 1)).total_seconds(),
            f"{day.day}{suffix}",
        ),
        *(f"{day:%A}", day.isoweekday(), day.day, (day - quarter_start).days + 1),
        *(day.timetuple().tm_yday, (day.day - 1) // 7 + 1, day.isocalendar().week),
        *(day.month, f"{day:%B}", f"{day:%b}"),
        *(quarter, ["First", "Second", "Third", "Fourth"][quarter - 1], day.year),
        *(
            monday,
            monday + timedelta(6),
            day.replace(day=1),
            month_end(day.year, day.month),
        ),
        *(quarter_start, month_end(day.year, 3 * quarter)),
        *(date(day.year, 1, 1), date(day.year, 12, 31)),
        *(f"{day:%m%Y}", f"{day:%m%d%Y}", day.weekday() > 4),
    )


def test_date_dimension_matches_reference(spark):
    dim_date_df = add_date_attributes(
        date_spine(spark, Calendar().first, Calendar().days)
    )
    assert dim_date_df.schema.simpleString() == CALENDAR_SCHEMA.simpleString()
    rows = zip(*dim_date_df.toArrow().to_pydict().values())
    for row, day in zip(rows, date_range(date(1750, 1, 1), 100_001), strict=True):
        assert row == expected_calendar_row(day)


def test_accepts_and_converts_only_valid_date_keys(spark):
    span = Calendar(date(1599, 12, 30), date(2401, 3, 1))
    keys_df = spark.range(15_000_000, 25_000_000).select(
        F.col("id").cast("int").alias("key")
    )
    actual = (
        keys_df.filter(span.holds("key"))
        .select("key", key_to_date("key").alias("day"))
        .toArrow()
    )
    days = date_range(span.first, span.days)
    assert actual.to_pydict() == {
        "key": [to_date_key(day) for day in days],
        "day": days,
    }


def test_rejects_invalid_date_keys_without_raising(spark):
    invalid_keys = F.explode(
        F.lit([None, 0, -229, -20200101, 99999999, 2**31 - 1, -(2**31)])
    )
    keys_df = spark.range(1).select(invalid_keys.alias("key"))
    assert {row[0] for row in keys_df.select(Calendar().holds("key")).collect()} == {
        False
    }
    assert keys_df.select(F.count(key_to_date("key"))).first()[0] == 6
