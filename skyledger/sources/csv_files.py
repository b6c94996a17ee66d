"""Read headerless CSV files by position into typed, validated columns, and export losslessly.

Spark's CSV reader does not report why it rejects a line, skips empty lines and accepts unclosed
quotes. Deliveries are therefore scanned as text, which is equally splittable.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.checks import accepted, refused
from skyledger.operators.reshape import union_all
from skyledger.schemas import STRING, record
from skyledger.scratch import materialize
from skyledger.sources import folders
from skyledger.sources.csv_lines import LineFormat
from skyledger.sources.csv_records import parse_multiline_records, with_line_positions

WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
EXPORTED_FILE_PATTERN = r"\.?(part-.*\.csv|_SUCCESS|_temporary)(\.crc)?"
PARTS_PREFIX = "file_name="

StoreFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Delivery:
    """A folder of CSV files, which must not change during a load.

    The folder contains either the files themselves or, for each file, a `file_name=<name>`
    partition folder of part files written by a distributed producer. Each line is one record,
    unless `multiline` allows line breaks inside quotes, in which case a bare carriage return is
    not a line terminator. `non_finite` allows NaN and infinite values.
    """

    spark: SparkSession
    folder: str
    multiline: bool = False
    non_finite: bool = False

    @cached_property
    def _entries(self) -> dict[str, str]:
        entries = folders.list_folder(self.spark, self.folder)
        return {entry.removeprefix(PARTS_PREFIX): entry for entry in entries}

    def years_among(self, years: Iterable[int]) -> list[int]:
        """Filter `years` to those that have a file in the delivery."""
        return [year for year in years if get_year_file_name(year) in self._entries]

    def require(self, names: Iterable[str]) -> None:
        """Raise `FileNotFoundError` if any of the named files is missing."""
        missing = [name for name in names if name not in self._entries]
        if missing:
            raise FileNotFoundError(f"{self.folder} lacks {', '.join(missing)}")

    def scan(self, names: Sequence[str]) -> DataFrame:
        """Read the named files as rows of `line` and `file_name`."""
        self.require(names)
        paths = [
            f"{self.folder}/{self._entries[name]}" for name in dict.fromkeys(names)
        ]
        reader = self.spark.read.schema(record(line=STRING)).option(
            "basePath", self.folder
        )
        df = reader.text(paths, lineSep="\n" if self.multiline else None)
        return (
            df if "file_name" in df.columns else df.select("*", "_metadata.file_name")
        )


class LoadResult(NamedTuple):
    """All parsed and validated lines (`judged`), plus a fast path to rejected ones (`refused`)."""

    judged: DataFrame
    refused: DataFrame

    @property
    def rows(self) -> DataFrame:
        """Return the typed rows that passed validation."""
        return accepted(self.judged).drop("line")


def get_year_file_name(year: int) -> str:
    """Return the name of a year's observation file."""
    return f"{year}.csv"


def csv_load(
    delivery: Delivery,
    names: Sequence[str],
    layout: StructType,
    store: StoreFn | None = None,
) -> LoadResult:
    """Load files that share a layout in a single scan. Raise if any file is missing.

    If given, `store` materializes the parsed lines so that the files are read only once.
    """
    lines_df = delivery.scan(names)
    line_format = LineFormat(layout, delivery.non_finite)
    if delivery.multiline:
        parsed_df = _parse_records(
            lines_df, line_format, delivery.non_finite, store or materialize
        )
    elif store:
        parsed_df = store(line_format.parse(lines_df))
    else:
        return LoadResult(line_format.parse(lines_df), line_format.faults(lines_df))
    return LoadResult(
        parsed_df, refused(parsed_df).select("file_name", "line", "reason")
    )


def csv_load_yearly(
    delivery: Delivery,
    years: Iterable[int],
    layout: StructType,
    store: StoreFn | None = None,
) -> LoadResult:
    """Load one file per year and add `file_year` to both valid rows and rejected lines."""
    result = csv_load(
        delivery, [get_year_file_name(year) for year in years], layout, store
    )
    return LoadResult(*map(tag_source_year, result))


def tag_source_year(rows: DataFrame) -> DataFrame:
    """Add `file_year`, parsed from a `file_name` such as 1763.csv, or null for other names."""
    name = F.col("file_name")
    year = F.when(
        F.substr(name, F.lit(5)) == ".csv", F.substring(name, 1, 4).try_cast("int")
    )
    return rows.withColumn("file_year", year)


def csv_export(rows: DataFrame, folder: str) -> None:
    """Write rows as headerless UTF-8 CSV, one file per task, overwriting any previous export."""
    spark = rows.sparkSession
    entries = (
        folders.list_folder(spark, folder) if folders.exists(spark, folder) else []
    )
    if unexpected := [
        name for name in entries if not re.fullmatch(EXPORTED_FILE_PATTERN, name)
    ]:
        raise FileExistsError(
            f"{folder} holds {unexpected[0]}, which is not part of an export"
        )
    rows.write.mode("overwrite").options(**WRITE_OPTIONS).csv(folder, lineSep="\n")


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read `csv_export` output losslessly, including line breaks inside values."""
    reader = spark.read.options(
        escape='"',
        # This defaults to the NUL character, which the reader would then drop from values.
        charToEscapeQuoteEscaping='"',
        # The reader only distinguishes `""` from null if null has a separate sentinel value.
        nullValue=uuid4().hex,
        multiLine=True,
        lineSep="\n",
    )
    return reader.csv(folder, schema, mode="FAILFAST")


def _parse_records(
    lines_df: DataFrame, line_format: LineFormat, non_finite: bool, store: StoreFn
) -> DataFrame:
    """Parse each line, then replace the lines of each multiline record with that record."""
    columns = ["file_name", *line_format.layout.names, "line", "reason"]
    parsed_df = store(line_format.parse(with_line_positions(lines_df)))
    if parsed_df.filter("reason = 'quote'").isEmpty():
        return parsed_df.select(*columns)
    record_format = LineFormat(line_format.layout, non_finite, spanning=True)
    multiline_df = store(parse_multiline_records(parsed_df, record_format))
    consumed_df = multiline_df.select(F.explode("rows").alias("row"))
    dfs = [
        parsed_df.filter(F.isnull("reason")),
        multiline_df,
        refused(parsed_df).join(consumed_df, "row", "anti"),
    ]
    return union_all(df.select(*columns) for df in dfs)
