"""Table write strategies. Each step writes its output and reads it back."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.reshape import union_all
from skyledger.plans.series import read_observations
from skyledger.plans.warehouse import model
from skyledger.plans.warehouse.dimensions import load_dimensions
from skyledger.plans.warehouse.facts import aggregate_station_days
from skyledger.plans.warehouse.model import TableSpec, Warehouse
from skyledger.plans.warehouse.staging import stage_columnar
from skyledger.schemas import INT, LONG, STRING, record
from skyledger.session import run_concurrently
from skyledger.sources.inputs import read_table
from skyledger.sources.tables import insert_select, write_partitioned, write_sorted

STATION_DAYS = TableSpec(
    "stage",
    "station_days",
    record(file_year=INT, id=STRING, date=INT, **model.TEMPERATURE_COLUMNS),
    ("file_year",),
)
CLAIMS = TableSpec(
    "stage",
    "claims",
    record(
        element=STRING,
        station_id=STRING,
        first_year=LONG,
        last_year=LONG,
        remark=STRING,
    ),
)
DIMENSIONS = (
    model.DIM_CALENDAR,
    model.DIM_COUNTRIES,
    model.DIM_STATES,
    model.DIM_STATIONS,
    model.DIM_INVENTORY,
)


def staged_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Stage raw observations in a compressed columnar format, partitioned by file year."""
    warehouse = Warehouse.temporary(spark)
    stage_columnar(warehouse, read_observations(spark, folder))
    return warehouse.read(model.STAGED_OBSERVATIONS)


def days_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Write the shuffled station-day aggregates to a table partitioned by file year."""
    table = Warehouse.temporary(spark).table(STATION_DAYS)
    write_partitioned(aggregate_station_days(read_observations(spark, folder)), table)
    return table.read()


def days_in_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write station-days partitioned by file year and sorted by date within each file."""
    table = Warehouse.temporary(spark).table(STATION_DAYS)
    write_sorted(
        aggregate_station_days(read_observations(spark, folder)), table, ["date", "id"]
    )
    return table.read()


def appended_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Append the inventory by column list to a table with different column names, order and types."""
    table = Warehouse.temporary(spark).table(CLAIMS)
    inventory = read_table(spark, folder, "inventory").drop("latitude", "longitude")
    insert_select(
        inventory, table, columns=["station_id", "element", "first_year", "last_year"]
    )
    return table.read()


def registered_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Register the staged metadata and dimension tables, and count their rows through the catalog."""
    warehouse = Warehouse.temporary(spark)
    staging_specs = model.STAGED_METADATA.values()
    run_concurrently(
        spark,
        *(
            partial(warehouse.table(spec).replace, read_table(spark, folder, spec.name))
            for spec in staging_specs
        ),
    )
    load_dimensions(warehouse)
    return union_all(
        warehouse.read(spec).select(
            F.lit(spec.layer).alias("layer"),
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for spec in (*staging_specs, *DIMENSIONS)
    )
