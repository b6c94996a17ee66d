"""Gaps-and-islands operators for daily series. Each series must have at most one row per day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_consecutive_runs(
    df: DataFrame,
    series_keys: Sequence[str],
    date_col: str,
    min_days: int,
    *agg_exprs: Column
) -> DataFrame:
    """Return each maximal run of at least `min_days` consecutive days, with `agg_exprs` per run.

    The date minus the row number is constant within a run, so it serves as the run ID.
    """
    run_id = F.date_sub(
        date_col,
        F.row_number().over(Window.partitionBy(*series_keys).orderBy(date_col)),
    )
    return (
        df.withColumn("_run", run_id)
        .groupBy(*series_keys, "_run")
        .agg(
            F.min(date_col).alias("start_date"),
            F.max(date_col).alias("end_date"),
            F.count("*").cast("int").alias("days"),
            *agg_exprs,
        )
        .filter(F.col("days") >= min_days)
        .drop("_run")
    )


def find_gaps(df: DataFrame, series_keys: Sequence[str], date_col: str) -> DataFrame:
    """Return each range of missing dates between consecutive rows of a series."""
    next_date = F.lead(date_col).over(
        Window.partitionBy(*series_keys).orderBy(date_col)
    )
    return df.select(
        *series_keys,
        F.date_add(date_col, 1).alias("gap_start"),
        F.date_sub(next_date, 1).alias("gap_end"),
        (F.datediff(next_date, date_col) - 1).alias("missing_days"),
    ).filter(F.col("missing_days") > 0)


def interpolate_gaps(
    df: DataFrame,
    series_keys: Sequence[str],
    date_col: str,
    value_col: str,
    max_gap_days: int,
) -> DataFrame:
    """Linearly interpolate gaps of up to `max_gap_days` days and flag the new rows as `filled`."""
    window = Window.partitionBy(*series_keys).orderBy(date_col)
    start_value = F.col(value_col).cast("double")
    deltas_df = df.withColumns(
        {
            "_span": F.datediff(F.lead(date_col).over(window), date_col),
            "_rise": F.lead(value_col).over(window) - start_value,
        }
    )
    span, step = F.col("_span"), F.col("_step")
    days_to_fill = F.when(span <= max_gap_days + 1, span - 1).otherwise(0)
    return deltas_df.withColumn(
        "_step", F.explode(F.sequence(F.lit(0), days_to_fill))
    ).select(
        *series_keys,
        F.date_add(date_col, step).alias(date_col),
        F.when(step == 0, start_value)
        .otherwise(start_value + F.col("_rise") * step / span)
        .alias(value_col),
        (step > 0).alias("filled"),
    )
