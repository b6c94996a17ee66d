"""Load daily weather-station readings into a warehouse, keep it current, and report on it."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.dates import LAST_DAY_CONF_KEY
from skyledger.operators.checks import IntegrityError
from skyledger.operators.keys import group_sizes
from skyledger.plans.quality.screening import publish_screened
from skyledger.plans.warehouse import (
    corrections,
    editions,
    integrity,
    loads,
    mart,
    model,
)
from skyledger.plans.warehouse.model import Warehouse
from skyledger.plans.warehouse.staging import METADATA_FILES
from skyledger.plans.warehouse.view import create_view
from skyledger.reports import discover_reports
from skyledger.session import build_session, build_local_session
from skyledger.sources.csv_files import Delivery, csv_export
from skyledger.sources.inputs import read_table, read_tables
from skyledger.sources.jdbc import Database
from skyledger.streaming import changes, files, monitoring, temperatures
from skyledger.streaming.landing import read_delivery_stream, read_table_stream

logger = logging.getLogger("skyledger")

Options = argparse.Namespace
STREAMS = (
    "files",
    "temperatures",
    "countries",
    "readings",
    "alerts",
    "windows",
    "sessions",
)


def load(spark: SparkSession, options: Options) -> None:
    """Rebuild every layer of the warehouse from a delivery of CSV files."""
    names = METADATA_FILES | dict(options.file)
    warehouse = _create_warehouse(spark, options)
    delivery = _create_delivery(spark, options)
    loads.full_load(
        warehouse, delivery, options.years, names, options.strict, options.run_id
    )


def backfill(spark: SparkSession, options: Options) -> None:
    """Stage some yearly files and replace their facts, leaving other years alone."""
    warehouse = _create_warehouse(spark, options)
    delivery = _create_delivery(spark, options)
    loads.backfill(
        warehouse,
        delivery,
        options.years,
        options.strict,
        options.run_id,
        options.years_per_step,
    )


def publish(spark: SparkSession, options: Options) -> None:
    """Refresh the mart, or some of its years, from the stored facts."""
    mart.publish_mart(_create_warehouse(spark, options), options.years, options.strict)


def correct(spark: SparkSession, options: Options) -> None:
    """Carry the publisher's observation changes through staging, facts and mart."""
    feed = read_table(spark, options.tables, "observation_changes")
    years = corrections.apply_change_feed(_create_warehouse(spark, options), feed)
    logger.info("corrected years: %s", years)


def admit(spark: SparkSession, options: Options) -> None:
    """Add newly announced stations, and recover the facts of their staged readings."""
    warehouse = _create_warehouse(spark, options)
    added = corrections.backfill_late_stations(
        warehouse,
        warehouse.read(model.STAGED_OBSERVATIONS),
        warehouse.read(model.STAGED_METADATA["stations"]),
        read_table(spark, options.tables, "station_changes"),
    )
    logger.info("facts added, by the year to publish: %s", group_sizes(added, "year"))


def refresh(spark: SparkSession, options: Options) -> None:
    """Merge new editions of the country and station lists, and reload the facts against them."""
    warehouse = _create_warehouse(spark, options)
    lists = read_tables(spark, options.tables, "code_lines", "station_changes")
    editions.refresh_warehouse(
        warehouse, warehouse.read(model.STAGED_OBSERVATIONS), *lists
    )


def screen(spark: SparkSession, options: Options) -> None:
    """Publish the staged temperatures that pass all quality checks, and quarantine the others."""
    warehouse = _create_warehouse(spark, options)
    staged = (model.STAGED_OBSERVATIONS, model.STAGED_METADATA["stations"])
    publish_screened(warehouse, *map(warehouse.read, staged))


def verify(spark: SparkSession, options: Options) -> None:
    """Check the keys, required columns and foreign keys of all stored dimensions and facts."""
    integrity.verify_warehouse(_create_warehouse(spark, options))


def export(spark: SparkSession, options: Options) -> None:
    """Write the flat view as headerless CSV files, in place of an earlier export."""
    csv_export(create_view(_create_warehouse(spark, options)), options.target)


def transfer(spark: SparkSession, options: Options) -> None:
    """Fill the mart from a flat view in another database."""
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    database = Database(options.url, properties, options.connections)
    warehouse = _create_warehouse(spark, options)
    mart.transfer_mart(
        warehouse, database, options.table, options.strict, options.split_by
    )


def stream(spark: SparkSession, options: Options) -> None:
    """Keep a live table current from the files that land in a folder."""
    _start_stream(_create_warehouse(spark, options), options).awaitTermination()


def report(spark: SparkSession, options: Options) -> None:
    """Run a report on a folder of input tables, such as a warehouse's staging layer."""
    result = discover_reports()[options.name](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, and return the exit status: 1 if the input was refused."""
    options = _build_parser().parse_args(arguments)
    if options.command == "reports":
        for name, function in discover_reports().items():
            print(f"{name}: {_get_docstring_summary(function)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = spark or _get_spark_session()
    if options.last_day:
        spark.conf.set(LAST_DAY_CONF_KEY, options.last_day.isoformat())
    try:
        options.run(spark, options)
    except (IntegrityError, FileNotFoundError, FileExistsError) as refusal:
        logger.error("%s", refusal)
        return 1
    return 0


def parse_years(text: str) -> list[int]:
    """Read a list such as 1750,1763-1765."""
    spans = (part.split("-") for part in text.split(","))
    return [year for span in spans for year in range(int(span[0]), int(span[-1]) + 1)]


def _file_name(text: str) -> tuple[str, str]:
    table, _, name = text.partition("=")
    if table not in METADATA_FILES or not name:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=NAME, TABLE in {list(METADATA_FILES)}"
        )
    return table, name


ARGUMENTS = {
    "delivery": {"help": "folder of CSV files"},
    "tables": {"help": "folder of Parquet input tables"},
    "landing": {"help": "folder in which files arrive"},
    "warehouse": {"help": "root folder of the warehouse"},
    "target": {"help": "folder to write"},
    "url": {"help": "JDBC address of the source"},
    "table": {"help": "table or view that holds the flat rows"},
    "job": {"choices": STREAMS},
    "--years": {"type": parse_years, "help": "such as 1750,1763-2021"},
    "--years-per-step": {
        "type": int,
        "help": "years to load between two saves of progress",
    },
    "--strict": {"action": "store_true", "help": "fail instead of quarantining"},
    "--run-id": {"help": "give a stopped run's id to resume it"},
    "--multiline": {"action": "store_true", "help": "allow line breaks inside quotes"},
    "--non-finite": {"action": "store_true", "help": "allow NaN and infinite decimals"},
    "--file": {
        "type": _file_name,
        "action": "append",
        "default": [],
        "metavar": "TABLE=NAME",
    },
    "--properties": {
        "type": Path,
        "help": "JSON file of JDBC properties, such as the password",
    },
    "--connections": {"type": int, "default": Database.connections},
    "--split-by": {
        "help": "integer column by whose ranges the connections share the reading"
    },
    "--every": {"help": 'keep running, with a batch every interval such as "1 minute"'},
    "--files-per-batch": {"type": int},
    "--output": {
        "help": "new folder for the result as Parquet; by default it is shown"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument(
        "--prefix", default="", help="put before the names of the namespaces"
    )
    parser.add_argument(
        "--last-day", type=date.fromisoformat, help="end of the calendar"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, *arguments: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__,
            help=_get_docstring_summary(run),
            description=_get_docstring_summary(run),
        )
        added.set_defaults(run=run)
        for name in arguments:
            added.add_argument(name, **ARGUMENTS[name])
        return added

    loading = ("--years", "--strict", "--run-id", "--multiline", "--non-finite")
    command(load, "delivery", "warehouse", *loading, "--file")
    command(backfill, "delivery", "warehouse", *loading, "--years-per-step")
    command(publish, "warehouse", "--years", "--strict")
    command(correct, "tables", "warehouse")
    command(admit, "tables", "warehouse")
    command(refresh, "tables", "warehouse")
    command(screen, "warehouse")
    command(verify, "warehouse")
    command(export, "warehouse", "target")
    reading = ("--properties", "--connections", "--split-by")
    command(transfer, "url", "table", "warehouse", *reading, "--strict")
    command(stream, "job", "landing", "warehouse", "--every", "--files-per-batch")
    reporting = command(report, "--output")
    reporting.add_argument(
        "name", choices=discover_reports(), metavar="name", help="see `reports`"
    )
    reporting.add_argument("tables", **ARGUMENTS["tables"])
    commands.add_parser("reports", help="List the reports.")
    return parser


def _start_stream(warehouse: Warehouse, options: Options) -> StreamingQuery:
    spark, every = warehouse.spark, options.every
    if options.job == "files":
        lines = read_delivery_stream(spark, options.landing, options.files_per_batch)
        return files.start_staging_stream(warehouse, lines, every)

    if options.job in ("temperatures", "countries"):
        readings = read_table_stream(
            spark, options.landing, "observations", options.files_per_batch
        )
        stations = warehouse.read(model.STAGED_METADATA["stations"])
        if options.job == "temperatures":
            return temperatures.keep_daily_temperatures(
                warehouse, readings, stations, every
            )
        countries = warehouse.read(model.STAGED_METADATA["countries"])
        return temperatures.keep_country_extremes(
            warehouse, readings, stations, countries, every
        )

    feed = read_table_stream(
        spark, options.landing, "observation_changes", options.files_per_batch
    )
    if options.job == "alerts" and warehouse.read(changes.MONTHLY_RECORDS).isEmpty():
        changes.write_monthly_records(
            warehouse, warehouse.read(model.STAGED_OBSERVATIONS)
        )
    start = {
        "readings": changes.keep_current_readings,
        "alerts": changes.keep_alerting,
        "windows": monitoring.keep_feed_windows,
        "sessions": monitoring.keep_station_sessions,
    }
    return start[options.job](warehouse, feed, every)


def _get_spark_session() -> SparkSession:
    """Take the sizing from spark-submit if that started the process, else from this machine."""
    submitted = "PYSPARK_GATEWAY_PORT" in os.environ
    return build_session() if submitted else build_local_session(os.cpu_count())


def _create_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.prefix)


def _create_delivery(spark: SparkSession, options: Options) -> Delivery:
    return Delivery(spark, options.delivery, options.multiline, options.non_finite)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
