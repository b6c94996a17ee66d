"""Temperature records and heat waves, relative to each station's own history."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import difference
from skyledger.operators.reshape import unpivot
from skyledger.operators.runs import find_consecutive_runs
from skyledger.plans import series
from skyledger.plans.series import EXTREME_ELEMENTS, read_observations

HOT_PERCENTILE = 90
MIN_HEAT_WAVE_DAYS = 3


def record_breaking_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the days on which a station broke its record high or low for that calendar day."""
    station_days = series.pivot_daily_readings(
        read_observations(spark, input_dir), EXTREME_ELEMENTS
    )
    station_days = station_days.withColumn(
        "month_and_day", F.month("date") * 100 + F.day("date")
    )
    running_window = Window.partitionBy("month_and_day", "id").orderBy("date")
    prior_window = running_window.rowsBetween(Window.unboundedPreceding, -1)

    def flag_record(name: str, agg_func: Callable[[str], Column]) -> Column:
        is_new_record = (
            ~agg_func(name)
            .over(prior_window)
            .eqNullSafe(agg_func(name).over(running_window))
        )
        prior_year_count = (
            F.count(name).over(prior_window).cast("int").alias("earlier_years")
        )
        return F.when(
            is_new_record, F.struct(F.col(name).alias("value"), prior_year_count)
        )

    flagged = station_days.withColumns(
        {"tmin": flag_record("tmin", F.min), "tmax": flag_record("tmax", F.max)}
    )
    # Only record-setting days remain after the unpivot, so lag() gives the previous record.
    record_window = Window.partitionBy("month_and_day", "id", "element").orderBy("date")
    return (
        unpivot(flagged, "element", "record", EXTREME_ELEMENTS)
        .select(
            "id",
            "element",
            "date",
            "record.value",
            F.lag("record.value").over(record_window).alias("previous_record"),
            F.lag("date").over(record_window).alias("previous_date"),
            "record.earlier_years",
        )
        .filter(F.isnotnull("previous_date"))
    )


def heat_waves(
    spark: SparkSession,
    input_dir: str,
    percentile: int = HOT_PERCENTILE,
    min_days: int = MIN_HEAT_WAVE_DAYS,
) -> DataFrame:
    """Find runs of at least `min_days` days with `tmax` above the station's monthly percentile."""
    maxima = series.pivot_daily_readings(
        read_observations(spark, input_dir), ["TMAX"]
    ).repartition("id")
    rank_window = Window.partitionBy("id", "month").orderBy("tmax")
    month_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    meets_percentile = (
        F.row_number().over(rank_window) * 100
        >= F.count("*").over(month_window) * percentile
    )
    hot_days = (
        maxima.withColumn("month", F.month("date"))
        .withColumn("high_enough", F.when(meets_percentile, F.col("tmax")))
        .withColumn(
            "excess", difference(F.col("tmax"), F.min("high_enough").over(month_window))
        )
        .filter(F.col("excess") > 0)
    )
    measures = F.max("tmax").alias("peak"), F.sum("excess").alias("excess")
    return find_consecutive_runs(hot_days, ["id"], "date", min_days, *measures)
