"""Streaming daily temperature aggregates per station and country.

Readings can arrive arbitrarily late, so a watermark cannot bound the state store. The target table
serves as the state instead. It stores only reported values, never imputed ones, so a late-arriving
element replaces the imputed value.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.dates import key_to_date
from skyledger.functions.numbers import quotient
from skyledger.functions.text import country_code
from skyledger.operators.reshape import (
    distinct_keys,
    filter_elements,
    latest_per_key,
    pivot_max,
)
from skyledger.plans.series import (
    EXTREME_ELEMENTS,
    TEMPERATURE_ELEMENTS,
    fill_temperatures,
    filter_valid_observations,
)
from skyledger.plans.warehouse.model import TEMPERATURE_COLUMNS, TableSpec, Warehouse
from skyledger.schemas import DATE, INT, LONG, STRING, record
from skyledger.streaming.upserts import LiveTable, start_foreach_batch_query

READING_COLUMNS = ["id", "date", "element", "value"]
COUNTRY_DAY_KEYS = ["year", "country_code", "date"]
# A batch with more distinct dates is a backfill, where Parquet page skipping no longer helps.
MAX_PUSHDOWN_DAYS = 2000


def _max_per_key(revisions: DataFrame, keys: list[str]) -> DataFrame:
    max_exprs = (
        F.max(name).alias(name) for name in revisions.columns if name not in keys
    )
    return revisions.groupBy(*keys).agg(*max_exprs)


LIVE_TEMPERATURES = LiveTable(
    TableSpec(
        "dwh",
        "live_temperatures",
        record(
            year=STRING,
            station_code=STRING,
            date=INT,
            **TEMPERATURE_COLUMNS,
            batch=LONG,
        ),
        ("year",),
    ),
    partial(_max_per_key, keys=["year", "station_code", "date"]),
)
STATION_EXTREMES = LiveTable(
    TableSpec(
        "dwh",
        "live_station_extremes",
        record(
            year=INT,
            country_code=STRING,
            date=INT,
            id=STRING,
            tmin=INT,
            tmax=INT,
            batch=LONG,
        ),
        ("year",),
    ),
    partial(_max_per_key, keys=[*COUNTRY_DAY_KEYS, "id"]),
    order_by=("date",),
)
COUNTRY_EXTREMES = LiveTable(
    TableSpec(
        "mart",
        "live_country_extremes",
        record(
            year=INT,
            country_code=STRING,
            date=DATE,
            stations=LONG,
            highest=INT,
            lowest=INT,
            batch=LONG,
        ),
        ("year",),
    ),
    partial(latest_per_key, keys=COUNTRY_DAY_KEYS, order_by=["batch"]),
)


def keep_daily_temperatures(
    warehouse: Warehouse,
    observations: DataFrame,
    stations: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert daily temperatures for known stations, updating each day as its elements arrive."""
    station_ids = distinct_keys(stations, ["id"])

    def pivot_station_days(batch_df: DataFrame) -> DataFrame:
        return pivot_max(
            batch_df,
            ["file_year", "id", "date"],
            "element",
            "value",
            TEMPERATURE_ELEMENTS,
        )

    def upsert_batch(station_days: DataFrame, batch_id: int) -> None:
        key_columns = {
            "year": F.col("file_year").cast("string"),
            "station_code": F.col("id"),
        }
        revisions = station_days.join(station_ids, "id", "left_semi").withColumns(
            key_columns
        )
        LIVE_TEMPERATURES.upsert(warehouse, revisions, batch_id)

    readings = filter_elements(
        filter_valid_observations(observations), TEMPERATURE_ELEMENTS
    ).select("file_year", *READING_COLUMNS)
    return start_foreach_batch_query(
        warehouse,
        LIVE_TEMPERATURES.spec.name,
        readings,
        upsert_batch,
        every,
        pivot_station_days,
    )


def get_daily_temperatures(warehouse: Warehouse) -> DataFrame:
    """Return the current daily temperatures with missing values imputed."""
    return fill_temperatures(LIVE_TEMPERATURES.read(warehouse))


def keep_country_extremes(
    warehouse: Warehouse,
    observations: DataFrame,
    stations: DataFrame,
    countries: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each country's daily highest maximum and lowest minimum temperature.

    A higher minimum supersedes a station's earlier value and can raise the country's low.
    Station-level extremes are therefore stored, and affected country-days are re-aggregated.
    """
    station_ids = distinct_keys(stations, ["id"])
    country_codes = distinct_keys(countries, ["code"])
    valid_station_ids = station_ids.join(
        country_codes, country_code("id") == F.col("code"), "left_semi"
    )
    key_columns = {
        "year": quotient(F.col("date"), 10_000),
        "country_code": country_code("id"),
    }

    def pivot_station_days(batch_df: DataFrame) -> DataFrame:
        return pivot_max(batch_df, ["id", "date"], "element", "value", EXTREME_ELEMENTS)

    def upsert_batch(station_days: DataFrame, batch_id: int) -> None:
        revisions = station_days.join(valid_station_ids, "id", "left_semi").withColumns(
            key_columns
        )
        STATION_EXTREMES.upsert(warehouse, revisions, batch_id)
        stored_df = read_station_extremes_for_days(warehouse, revisions)
        affected_df = stored_df.join(
            distinct_keys(revisions, COUNTRY_DAY_KEYS), COUNTRY_DAY_KEYS, "left_semi"
        )
        per_country_day = STATION_EXTREMES.merge(affected_df).groupBy(*COUNTRY_DAY_KEYS)
        summary = per_country_day.agg(
            F.count("*").alias("stations"),
            F.max("tmax").alias("highest"),
            F.min("tmin").alias("lowest"),
        )
        COUNTRY_EXTREMES.upsert(
            warehouse, summary.withColumn("date", key_to_date("date")), batch_id
        )

    readings = filter_elements(
        filter_valid_observations(observations), EXTREME_ELEMENTS
    ).select(*READING_COLUMNS)
    return start_foreach_batch_query(
        warehouse,
        COUNTRY_EXTREMES.spec.name,
        readings,
        upsert_batch,
        every,
        pivot_station_days,
    )


def read_station_extremes_for_days(
    warehouse: Warehouse, revisions: DataFrame
) -> DataFrame:
    """Read the stored station revisions for at least the dates in `revisions`.

    Distinct dates are bounded by the calendar, so they are safe to collect. The date filter is
    pushed down so that an incremental batch reads only the relevant pages instead of whole years.
    """
    date_keys = [
        date_key for (date_key,) in distinct_keys(revisions, ["date"]).collect()
    ]
    stored_df = warehouse.table(STATION_EXTREMES.spec).read(
        {date_key // 10_000 for date_key in date_keys}
    )
    return (
        stored_df
        if len(date_keys) > MAX_PUSHDOWN_DAYS
        else stored_df.filter(F.col("date").isin(date_keys))
    )


def country_extremes(warehouse: Warehouse) -> DataFrame:
    """Return the current daily temperature extremes for each country."""
    return COUNTRY_EXTREMES.read(warehouse).drop("year")
