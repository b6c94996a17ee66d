"""Warehouse-wide integrity checks, for example after a restore or a manual repair."""

from pyspark.sql import DataFrame

from skyledger.operators.checks import (
    check_foreign_key,
    check_not_null,
    raise_on_violations,
)
from skyledger.plans.warehouse import model
from skyledger.plans.warehouse.dimensions import find_primary_key_violations
from skyledger.plans.warehouse.model import Warehouse

KEYED_TABLES = (
    model.DIM_CALENDAR,
    model.DIM_COUNTRIES,
    model.DIM_STATES,
    model.DIM_STATIONS,
    model.FACTS,
)
REQUIRED_COLUMNS = (
    (model.DIM_CALENDAR, model.DIM_CALENDAR.schema.names),
    (model.DIM_STATIONS, ["country_id"]),
    (model.DIM_INVENTORY, ["id"]),
    (model.FACTS, model.FACTS.schema.names),
)
# (child table, foreign key column, parent table); each column references the parent's `id`.
FOREIGN_KEYS = (
    (model.DIM_STATIONS, "country_id", model.DIM_COUNTRIES),
    (model.DIM_INVENTORY, "id", model.DIM_STATIONS),
    (model.FACTS, "station_id", model.DIM_STATIONS),
    (model.FACTS, "date", model.DIM_CALENDAR),
)


def find_constraint_violations(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the rows that violate each constraint of the dimensional model."""
    violations = {}
    for spec in KEYED_TABLES:
        for rule, rows in find_primary_key_violations(warehouse.read(spec)).items():
            violations[f"{rule} in {spec.name}"] = rows
    for spec, columns in REQUIRED_COLUMNS:
        violations[f"null in {spec.name}"] = check_not_null(
            warehouse.read(spec), columns
        )
    for child, column, parent in FOREIGN_KEYS:
        orphans = check_foreign_key(
            warehouse.read(child), column, warehouse.read(parent), "id"
        )
        violations[f"{child.name}.{column} is not in {parent.name}"] = orphans
    return violations


def verify_warehouse(warehouse: Warehouse) -> None:
    """Raise `IntegrityError` if any stored table violates a constraint."""
    raise_on_violations(find_constraint_violations(warehouse))
