"""Publish daily temperatures, quarantining readings that fail a quality check.

All four checks run on the full input, so no check masks a fault from another. Each day's
temperatures are then filled from the readings that pass every check.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.joins import avoid_broadcast_if_large
from skyledger.operators.reshape import union_all
from skyledger.plans import series
from skyledger.plans.quality.faults import broken_rules, find_stuck_runs, twin_months
from skyledger.plans.series import MEASURES, TEMPERATURE_ELEMENTS
from skyledger.plans.spatial.outliers import outlying_readings
from skyledger.plans.warehouse.model import TEMPERATURE_COLUMNS, TableSpec, Warehouse
from skyledger.schemas import BOOLEAN, DATE, INT, STRING, record
from skyledger.scratch import Workspace
from skyledger.session import run_concurrently
from skyledger.sources.inputs import read_tables

CHECK_COLUMNS = dict.fromkeys(["inconsistent", "stuck", "copied", "outlier"], BOOLEAN)
STATION_DAY_KEY = ["id", "date"]
SCREENED_TEMPERATURES = TableSpec(
    "mart",
    "screened_temperatures",
    record(id=STRING, date=DATE, **TEMPERATURE_COLUMNS, withheld=INT, **CHECK_COLUMNS),
)
WITHHELD_READINGS = TableSpec(
    "quarantine",
    "withheld_readings",
    record(id=STRING, date=DATE, element=STRING, value=INT, **CHECK_COLUMNS),
)


def publish_screened(
    warehouse: Warehouse, observations: DataFrame, stations: DataFrame
) -> None:
    """Overwrite the screened table and the quarantine table of readings and their failed checks."""
    with Workspace() as workspace:
        daily = workspace.store(series.pivot_daily_readings(observations))
        failed_checks = workspace.store(
            _find_failed_checks(daily, series.get_station_positions(stations))
        )
        element = F.lower("element")
        value = F.coalesce(*(F.when(element == name, F.col(name)) for name in MEASURES))
        flagged = (
            avoid_broadcast_if_large(daily)
            .join(failed_checks, STATION_DAY_KEY)
            .withColumn("value", value)
            .drop(*MEASURES)
        )
        quarantined = workspace.store(
            flagged.dropna(subset=["value"]), replacing=failed_checks
        )

        daily_failures = quarantined.groupBy(*STATION_DAY_KEY).agg(
            F.count("*").cast("int").alias("withheld"),
            F.collect_set(F.lower("element")).alias("elements"),
            *(F.bool_or(check).alias(check) for check in CHECK_COLUMNS),
        )
        masked_measures = {
            name: F.when(F.array_contains("elements", name), None).otherwise(
                F.col(name)
            )
            for name in MEASURES
        }
        with_failures = avoid_broadcast_if_large(daily).join(
            daily_failures, STATION_DAY_KEY, "left"
        )
        screened = series.fill_temperatures(with_failures.withColumns(masked_measures))
        screened = screened.fillna(
            {"withheld": 0, **dict.fromkeys(CHECK_COLUMNS, False)}
        )
        run_concurrently(
            warehouse.spark,
            partial(warehouse.table(WITHHELD_READINGS).replace, quarantined),
            partial(warehouse.table(SCREENED_TEMPERATURES).replace, screened),
        )


def screened_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the daily temperatures that remain after all four quality checks."""
    warehouse = Warehouse.temporary(spark)
    publish_screened(warehouse, *read_tables(spark, folder, "observations", "stations"))
    return warehouse.read(SCREENED_TEMPERATURES)


def _find_failed_checks(daily: DataFrame, positions: DataFrame) -> DataFrame:
    """Return failed-check flags per station, date and element, whether or not a reading exists."""
    duplicate_months, outliers = run_concurrently(
        daily.sparkSession,
        partial(twin_months, daily),
        partial(outlying_readings, daily, positions),
    )
    month_dates = F.sequence("month_start", F.last_day("month_start"))
    check_results = [
        broken_rules(daily).withColumn(
            "element", F.explode(F.lit(list(TEMPERATURE_ELEMENTS)))
        ),
        find_stuck_runs(daily).withColumn(
            "date", F.explode(F.sequence("start_date", "end_date"))
        ),
        duplicate_months.withColumn("date", F.explode(month_dates)),
        outliers,
    ]
    labelled_results = (
        df.select(*STATION_DAY_KEY, "element", F.lit(check).alias("check"))
        for check, df in zip(CHECK_COLUMNS, check_results, strict=True)
    )
    failure_flags = (
        F.bool_or(F.col("check") == check).alias(check) for check in CHECK_COLUMNS
    )
    return (
        union_all(labelled_results)
        .groupBy(*STATION_DAY_KEY, "element")
        .agg(*failure_flags)
    )
