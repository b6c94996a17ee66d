"""Reassemble multiline CSV records from lines that were rejected individually.

A multiline record runs from one line with an unbalanced quote to the next. It is accepted only if
it is valid as a whole and none of its lines is a valid record by itself. A stray quote therefore
invalidates only its own line, never the following ones, and the file remains splittable.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.checks import refused
from skyledger.schemas import get_column_widths
from skyledger.sources.csv_lines import LineFormat

SPLIT_KEY = ["path", "split"]


def with_line_positions(lines_df: DataFrame) -> DataFrame:
    """Add each line's file path, split offset and row ID. The scan must split lines on LF only."""
    line = F.col("line")
    ends_with_cr = line.endswith("\r")
    return lines_df.select(
        "file_name",
        F.when(ends_with_cr, F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line"),
        ends_with_cr.alias("returns"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )


def parse_multiline_records(
    parsed_df: DataFrame, record_format: LineFormat
) -> DataFrame:
    """Parse multiline records, listing each record's source row IDs in `rows`.

    `parsed_df` must be materialized and include the columns from `with_line_positions`.
    """
    rejected_df = _number_rejected_lines(parsed_df)
    file_window = Window.partitionBy("path").orderBy("first")
    # Each line break counts toward a field's width, so the total width is an upper bound.
    max_line_breaks = sum(get_column_widths(record_format.layout).values())
    line_ranges_df = (
        rejected_df.filter("reason = 'quote'")
        .select("path", F.col("number").alias("first"))
        .withColumn("last", F.lead("first").over(file_window))
        .filter(F.col("last") - F.col("first") <= max_line_breaks)
    )
    embedded_cr = F.when(F.col("returns") & (F.col("number") < F.col("last")), "\r")
    fragment = F.struct(
        "number", "row", F.concat_ws("", "line", embedded_cr).alias("text")
    )
    fragments = F.sort_array(F.collect_list(fragment))
    candidates_df = (
        line_ranges_df.withColumn("number", F.explode(F.sequence("first", "last")))
        .join(rejected_df, ["path", "number"])
        .groupBy("file_name", "path", "first", "last")
        .agg(
            fragments["row"].alias("rows"),
            F.array_join(fragments["text"], "\n").alias("line"),
        )
        .filter(F.size("rows") == F.col("last") - F.col("first") + 1)
    )
    # A line can end one valid record and start another. In a chain of overlapping records,
    # keep every other record, starting with the first.
    overlaps_previous = F.lag("last").over(file_window) == F.col("first")
    return (
        record_format.parse(candidates_df)
        .filter(F.isnull("reason"))
        .withColumn("turn", F.row_number().over(file_window))
        .withColumn("chain", F.when(overlaps_previous, None).otherwise(F.col("turn")))
        .withColumn("chain", F.max("chain").over(file_window))
        .filter((F.col("turn") - F.col("chain")) % 2 == 0)
    )


def _number_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines with their line `number` in the file, using per-split line counts."""
    splits_df = parsed_df.groupBy(*SPLIT_KEY).agg(
        F.max("row").alias("last_row"), F.count("*").alias("lines")
    )
    running_total = F.sum("lines").over(Window.partitionBy("path").orderBy("split"))
    offsets_df = splits_df.select(
        *SPLIT_KEY, (running_total - F.col("last_row")).alias("shift")
    )
    return (
        refused(parsed_df)
        .join(offsets_df, SPLIT_KEY)
        .withColumn("number", F.col("row") + F.col("shift"))
    )
