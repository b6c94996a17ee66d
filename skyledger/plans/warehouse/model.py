"""Warehouse table definitions and the `Warehouse` class that jobs use to access them.

stage        input files parsed into typed tables
dwh          dimensions, the fact table, the flat view and the load log
mart         tables that analysts query
quarantine   rows rejected by a layer, each with its rejection reason
"""

import atexit
from dataclasses import dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ByteType, FloatType, ShortType, StructType

from skyledger.operators.calendar import CALENDAR_SCHEMA
from skyledger.operators.versions import VALIDITY_COLUMN_TYPES
from skyledger.schemas import (
    INT,
    LONG,
    SOURCE_TABLES,
    STATION_ATTRIBUTES,
    STRING,
    record,
)
from skyledger.scratch import create_scratch_folder
from skyledger.sources.tables import Table, create_namespace


class TableSpec(NamedTuple):
    """A table's layer, name, schema and partition columns."""

    layer: str
    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class Warehouse:
    """A warehouse stored under a root folder, with one session catalog namespace per layer.

    Tables are registered on first use, together with any data already in their folders, so a
    warehouse can be reopened without a persistent metastore. `prefix` is prepended to namespace
    names so that multiple warehouses can share a catalog.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    codec: str = "zstd"
    _layers: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )
    _tables: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder, deleted on application exit."""
        warehouse = cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            prefix=f"run_{uuid4().hex[:12]}_",
        )

        def drop_namespaces() -> None:
            if SparkSession.getActiveSession():
                for layer in warehouse._layers:
                    spark.sql(
                        f"DROP SCHEMA IF EXISTS {warehouse.prefix}{layer} CASCADE"
                    )

        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(drop_namespaces)
        return warehouse

    def namespace(self, layer: str) -> str:
        """Return a layer's catalog namespace, creating it if needed."""
        if layer not in self._layers:
            create_namespace(self.spark, self.prefix + layer, f"{self.root}/{layer}")
            self._layers.add(layer)
        return self.prefix + layer

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, first completing any interrupted rewrite."""
        table = self._registered(spec)
        table.finish_rewrite()
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table without affecting writers. The result is empty before the first write."""
        return self._registered(spec).read()

    def _registered(self, spec: TableSpec) -> Table:
        name = f"{self.namespace(spec.layer)}.{spec.name}"
        folder = f"{self.root}/{spec.layer}/{spec.name}.parquet"
        table = Table(
            self.spark, name, folder, spec.schema, spec.partition_by, self.codec
        )
        if name not in self._tables:
            table.register()
            self._tables.add(name)
        return table


TEMPERATURE_COLUMNS = {"tmin": INT, "tmax": INT, "tavg": INT}
REJECTED_LINE_COLUMNS = {"file_name": STRING, "line": STRING, "reason": STRING}

STAGED_METADATA = {
    name: TableSpec("stage", name, SOURCE_TABLES[name])
    for name in ("stations", "inventory", "states", "countries")
}
STAGED_OBSERVATIONS = TableSpec(
    "stage", "observations", SOURCE_TABLES["observations"], ("file_year",)
)

DIM_CALENDAR = TableSpec("dwh", "dim_calendar", CALENDAR_SCHEMA)
DIM_COUNTRIES = TableSpec(
    "dwh",
    "dim_countries",
    record(id=INT, code=STRING, name=STRING, **VALIDITY_COLUMN_TYPES),
)
DIM_STATES = DIM_COUNTRIES._replace(name="dim_states")
DIM_STATIONS = TableSpec(
    "dwh",
    "dim_stations",
    record(
        id=INT,
        station_id=STRING,
        country_id=INT,
        **STATION_ATTRIBUTES,
        **VALIDITY_COLUMN_TYPES,
    ),
)
DIM_INVENTORY = TableSpec(
    "dwh",
    "dim_inventory",
    record(
        id=INT, element=STRING, firstyear=INT, lastyear=INT, **VALIDITY_COLUMN_TYPES
    ),
)
FACTS = TableSpec(
    "dwh",
    "fact_temperatures",
    record(id=LONG, station_id=INT, year=STRING, date=INT, **TEMPERATURE_COLUMNS),
    ("year",),
)

# The flat view's sixteen columns, downcast to compact types for storage in the mart.
MART = TableSpec(
    "mart",
    "flat_temperatures",
    record(
        year=ShortType(),
        date=STRING,
        epoch=LONG,
        year_actual=ShortType(),
        day_of_year=ShortType(),
        month_actual=ByteType(),
        quarter_actual=ByteType(),
        station_id=STRING,
        latitude=FloatType(),
        longitude=FloatType(),
        elevation=FloatType(),
        name=STRING,
        country=STRING,
        tmin=ShortType(),
        tmax=ShortType(),
        tavg=ShortType(),
    ),
    ("year",),
)

REJECTED_METADATA = TableSpec(
    "quarantine", "metadata_lines", record(**REJECTED_LINE_COLUMNS)
)
REJECTED_DELIVERY = TableSpec(
    "quarantine", "delivery_lines", record(**REJECTED_LINE_COLUMNS)
)
REJECTED_OBSERVATIONS = TableSpec(
    "quarantine",
    "observation_lines",
    record(**REJECTED_LINE_COLUMNS, file_year=INT),
    ("file_year",),
)
REJECTED_STATIONS = TableSpec(
    "quarantine",
    "stations",
    record(station_id=STRING, **STATION_ATTRIBUTES, reason=STRING),
)
REJECTED_DAYS = TableSpec(
    "quarantine",
    "station_days",
    record(
        station_code=STRING, year=STRING, date=INT, **TEMPERATURE_COLUMNS, reason=STRING
    ),
    ("year",),
)
REJECTED_MART_ROWS = TableSpec(
    "quarantine",
    "flat_temperatures",
    record(**dict.fromkeys([*MART.schema.names, "reason"], STRING)),
    ("year",),
)
