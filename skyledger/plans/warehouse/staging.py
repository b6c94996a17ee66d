"""Load CSV files into the typed tables of the staging layer.

Rejected lines are quarantined or, in strict mode, fail the job before any table is modified.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.checks import raise_on_violations
from skyledger.operators.keys import group_sizes
from skyledger.operators.reshape import union_all
from skyledger.plans.warehouse import model
from skyledger.plans.warehouse.journal import replay_journal
from skyledger.plans.warehouse.model import Warehouse
from skyledger.schemas import LAYOUTS
from skyledger.scratch import Workspace
from skyledger.session import run_concurrently
from skyledger.sources.csv_files import Delivery, LoadResult, csv_load, csv_load_yearly
from skyledger.sources.csv_lines import LineFormat
from skyledger.sources.inputs import read_table
from skyledger.sources.tables import write_sorted_files

METADATA_FILES = {table: f"{table}.csv" for table in model.STAGED_METADATA}


def parse_metadata(
    delivery: Delivery, files: Mapping[str, str]
) -> dict[str, LoadResult]:
    """Parse the CSV file for each metadata table; `files` maps table names to file names."""
    loaders = (
        partial(csv_load, delivery, [name], LAYOUTS[table])
        for table, name in files.items()
    )
    return dict(zip(files, run_concurrently(delivery.spark, *loaders)))


def stage_metadata_files(
    warehouse: Warehouse,
    delivery: Delivery,
    files: Mapping[str, str] = METADATA_FILES,
    strict: bool = False,
) -> None:
    """Overwrite the staged stations, inventory, states and countries with the delivered files."""
    results = parse_metadata(delivery, files)
    rejected_df = union_all(result.refused for result in results.values())
    if strict:
        raise_on_violations({"refused line": rejected_df})
    tables = {name: warehouse.table(model.STAGED_METADATA[name]) for name in files}
    run_concurrently(
        warehouse.spark,
        partial(warehouse.table(model.REJECTED_METADATA).replace, rejected_df),
        *(
            partial(tables[name].replace, result.rows)
            for name, result in results.items()
        ),
    )


def stage_years(
    warehouse: Warehouse,
    delivery: Delivery,
    years: Sequence[int],
    strict: bool = False,
    keep_other_years: bool = True,
) -> dict[int, int]:
    """Overwrite the staged observations for `years` and return the row count per year.

    All files are read in a single scan that parses each line once. Rows are already grouped by
    year, so many tasks can write a large year without a shuffle. Previously merged corrections
    are reapplied.
    """
    overwrite_years = years if keep_other_years else None
    staging_table = warehouse.table(model.STAGED_OBSERVATIONS)
    quarantine_table = warehouse.table(model.REJECTED_OBSERVATIONS)
    with Workspace(compact=True) as workspace:
        result = csv_load_yearly(
            delivery, years, LAYOUTS["observations"], workspace.store
        )
        if strict:
            raise_on_violations({"refused line": result.refused})
        corrected_df = replay_journal(warehouse, result.rows, overwrite_years)
        row_counts, _, _ = run_concurrently(
            warehouse.spark,
            partial(group_sizes, corrected_df, "file_year"),
            partial(staging_table.replace, corrected_df, overwrite_years),
            partial(quarantine_table.replace, result.refused, overwrite_years),
        )
    return dict.fromkeys(years, 0) | row_counts


def stage_columnar(warehouse: Warehouse, observations: DataFrame) -> None:
    """Overwrite the staged observations with already typed rows, which need not be sorted."""
    corrected_df = replay_journal(warehouse, observations)
    write_sorted_files(corrected_df, warehouse.table(model.STAGED_OBSERVATIONS), ["id"])


def validate_lines(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Quarantine and return invalid observation lines without staging any data."""
    quarantine_table = warehouse.table(model.REJECTED_DELIVERY)
    quarantine_table.replace(LineFormat(LAYOUTS["observations"]).faults(lines_df))
    return quarantine_table.read()


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivered observation line that fails validation, with its rejection reason."""
    lines_df = read_table(spark, folder, "observation_lines")
    return validate_lines(Warehouse.temporary(spark), lines_df)
