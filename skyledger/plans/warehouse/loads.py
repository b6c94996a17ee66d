"""End-to-end jobs that load a delivery of CSV files into the warehouse.

Every step overwrites its output and is therefore idempotent. Completed steps are recorded in
`dwh.load_log` by run id, and a run restarted with the same id skips them.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import batched
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.checks import raise_on_violations, refused
from skyledger.operators.reshape import union_all
from skyledger.operators.versions import UNKNOWN_ID
from skyledger.plans.warehouse import model
from skyledger.plans.warehouse.dimensions import resolve_country_keys, load_dimensions
from skyledger.plans.warehouse.facts import fact_candidates, load_facts
from skyledger.plans.warehouse.mart import fact_misfit, publish_mart
from skyledger.plans.warehouse.model import TableSpec, Warehouse
from skyledger.plans.warehouse.staging import (
    METADATA_FILES,
    parse_metadata,
    stage_metadata_files,
    stage_years,
)
from skyledger.plans.warehouse.view import create_view
from skyledger.schemas import (
    ARCHIVE_YEARS,
    INT,
    LAYOUTS,
    LONG,
    STRING,
    TIMESTAMP,
    record,
)
from skyledger.session import run_concurrently
from skyledger.sources.csv_files import Delivery, csv_load_yearly, get_year_file_name
from skyledger.sources.inputs import create_literal_df

logger = logging.getLogger(__name__)

LOG_ENTRY_COLUMNS = {"run_id": STRING, "step": STRING, "year": INT, "row_count": LONG}
LOAD_LOG = TableSpec(
    "dwh", "load_log", record(**LOG_ENTRY_COLUMNS, finished_at=TIMESTAMP)
)


class LoadLog:
    """Track a run's completed steps, with one row per step or per step and year."""

    def __init__(self, warehouse: Warehouse, run_id: str | None):
        self.run_id = run_id or uuid4().hex
        self._table = warehouse.table(LOAD_LOG)
        self._writing = Lock()
        self._finished = set()
        if run_id:
            entries = self._table.read().filter(F.col("run_id") == run_id)
            self._finished = {
                tuple(entry) for entry in entries.select("step", "year").collect()
            }
        logger.info("run %s", self.run_id)

    def unfinished(self, step: str, years: Sequence[int]) -> list[int]:
        """Return the years for which `step` is still pending."""
        return [year for year in years if (step, year) not in self._finished]

    def record(
        self, step: str, counts_by_year: Mapping[int | None, int | None]
    ) -> None:
        """Mark a step as complete for the given years; a year of None denotes the whole step."""
        entries = [
            (self.run_id, step, year, count) for year, count in counts_by_year.items()
        ]
        entries_df = create_literal_df(
            self._table.spark, entries, record(**LOG_ENTRY_COLUMNS)
        )
        with self._writing:
            self._table.append(
                entries_df.withColumn("finished_at", F.current_timestamp()).coalesce(1)
            )
        for year, count in counts_by_year.items():
            self._finished.add((step, year))
            logger.info(
                "%s: %s", step, "done" if year is None else f"{year}, {count} rows"
            )

    def once(self, step: str, step_fn: Callable[[], Mapping[int, int] | None]) -> None:
        """Run a step unless already complete, and record any yearly row counts it returns."""
        if (step, None) not in self._finished:
            self.record(step, {**(step_fn() or {}), None: None})


def full_load(
    warehouse: Warehouse,
    delivery: Delivery,
    years: Sequence[int] | None = None,
    files: Mapping[str, str] = METADATA_FILES,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild every layer from the five input file types and return the published mart.

    `years` defaults to the archive years in the delivery. Strict mode validates the whole delivery
    first, so if any layer would reject a row, the load fails before modifying any layer.
    """
    years = _years_to_load(delivery, years)
    delivery.require(files.values())
    if strict:
        validate_delivery(warehouse, delivery, years, files)
    log = LoadLog(warehouse, run_id)

    def build_dimensions() -> None:
        log.once("metadata", partial(stage_metadata_files, warehouse, delivery, files))
        log.once("dimensions", partial(load_dimensions, warehouse))

    def build_facts() -> dict[int, int]:
        counts = load_facts(warehouse, warehouse.read(model.STAGED_OBSERVATIONS))
        return dict.fromkeys(years, 0) | counts

    stage_all = partial(stage_years, warehouse, delivery, years, keep_other_years=False)
    run_concurrently(
        warehouse.spark, build_dimensions, partial(log.once, "staged", stage_all)
    )
    log.once("loaded", build_facts)
    create_view(warehouse)
    log.once("published", partial(publish_mart, warehouse))
    return warehouse.read(model.MART)


def backfill(
    warehouse: Warehouse,
    delivery: Delivery,
    years: Sequence[int] | None = None,
    strict: bool = False,
    run_id: str | None = None,
    years_per_step: int | None = None,
) -> None:
    """Stage yearly files and load their facts against the existing dimensions.

    `years` defaults to the archive years in the delivery; other years are unchanged. The batch
    size `years_per_step` limits the work lost on failure; by default all years form one batch.
    """
    log = LoadLog(warehouse, run_id)
    years = log.unfinished("loaded", _years_to_load(delivery, years))
    if not years:
        return
    if strict:
        _validate_yearly_files(
            warehouse, delivery, years, warehouse.read(model.DIM_STATIONS)
        )
    staged = warehouse.table(model.STAGED_OBSERVATIONS)
    for batch in batched(years, years_per_step or len(years)):
        if unstaged_years := log.unfinished("staged", batch):
            log.record("staged", stage_years(warehouse, delivery, unstaged_years))
        log.record("loaded", load_facts(warehouse, staged.read(), batch))


def validate_delivery(
    warehouse: Warehouse,
    delivery: Delivery,
    years: Sequence[int],
    files: Mapping[str, str] = METADATA_FILES,
) -> None:
    """Raise `IntegrityError` if a full load would reject any row. No table is written."""
    parsed = parse_metadata(delivery, files)
    # Validation does not depend on surrogate key values, so skip generating them.
    placeholder_key = F.lit(UNKNOWN_ID)
    countries = parsed["countries"].rows.withColumn("id", placeholder_key)
    stations = resolve_country_keys(parsed["stations"].rows, countries)
    rejected_lines = union_all(file.refused for file in parsed.values())
    raise_on_violations(
        {"refused line": rejected_lines, "station without a country": refused(stations)}
    )
    _validate_yearly_files(
        warehouse,
        delivery,
        years,
        stations.withColumn("id", placeholder_key),
        for_mart=True,
    )


def _validate_yearly_files(
    warehouse: Warehouse,
    delivery: Delivery,
    years: Sequence[int],
    dim_stations: DataFrame,
    for_mart: bool = False,
) -> None:
    parsed = csv_load_yearly(delivery, years, LAYOUTS["observations"])
    candidates = fact_candidates(parsed.rows, dim_stations)
    if for_mart:
        overflow_reason = F.concat(fact_misfit(candidates), F.lit(" too large"))
        candidates = candidates.withColumn(
            "reason", F.coalesce("reason", overflow_reason)
        )
    raise_on_violations(
        {
            "refused line": parsed.refused,
            "refused day": refused(candidates).drop("station_id"),
        }
    )


def _years_to_load(delivery: Delivery, years: Sequence[int] | None) -> list[int]:
    if years is None:
        return delivery.years_among(ARCHIVE_YEARS)
    delivery.require(get_year_file_name(year) for year in years)
    return sorted(set(years))
