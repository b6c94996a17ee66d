"""Annual precipitation, drought and snow season reports. Amounts are in the source's units."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.plans import series
from skyledger.plans.series import (
    MIN_DAYS_PER_MONTHLY_MEAN,
    count_days,
    read_observations,
)
from skyledger.sources.inputs import read_table

WET_DAY_THRESHOLD = 10
DROUGHT_MONTHS = 3
MIN_YEARS_PER_RANKING = 5
# Inclusive upper percentile bound of each class, driest first.
DROUGHT_CLASSES = {"extreme": 5, "severe": 10, "moderate": 20}


def _read_daily_amounts(spark: SparkSession, folder: str, *elements: str) -> DataFrame:
    """Read daily amounts for the given elements, treating negative values as missing."""
    observations_df = read_observations(spark, folder)
    return series.pivot_daily_readings(
        observations_df.filter(F.col("value") >= 0), elements
    )


def precipitation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's annual total, wet days, 1- and 5-day maxima and longest dry spell."""
    daily_df = _read_daily_amounts(spark, folder, "PRCP").withColumn(
        "year_actual", F.year("date")
    )
    year_window = Window.partitionBy("id", "year_actual").orderBy("date")

    def is_consecutive(lag_days: int) -> Column:
        return F.datediff("date", F.lag("date", lag_days).over(year_window)) == lag_days

    is_dry = F.col("prcp") < WET_DAY_THRESHOLD
    follows_dry_day = is_consecutive(1) & (
        F.lag("prcp").over(year_window) < WET_DAY_THRESHOLD
    )
    windowed_df = daily_df.withColumns(
        {
            "five_days": F.when(
                is_consecutive(4), F.sum("prcp").over(year_window.rowsBetween(-4, 0))
            ),
            "spell_start": F.when(follows_dry_day, None).otherwise(F.col("date")),
        }
    )
    running_spell_length = (
        F.datediff("date", F.max("spell_start").over(year_window)) + 1
    )
    return (
        windowed_df.withColumn(
            "dry_spell", F.when(is_dry, running_spell_length).otherwise(0)
        )
        .groupBy("id", "year_actual")
        .agg(
            count_days().alias("days"),
            F.sum("prcp").alias("total"),
            count_days(~is_dry).alias("wet_days"),
            F.max("prcp").alias("max_day"),
            F.max("five_days").alias("max_five_days"),
            F.max("dry_spell").alias("longest_dry_spell"),
        )
    )


def drought_index(
    spark: SparkSession, folder: str, months: int = DROUGHT_MONTHS
) -> DataFrame:
    """Rank precipitation over a rolling window of `months` against the same months of other years.

    Each row is labelled with the last month of its window. Ranking makes no assumption about the
    distribution of rainfall; tied years get their average rank.
    """
    trailing_window = (
        Window.partitionBy("id").orderBy("month_number").rangeBetween(1 - months, 0)
    )
    rank_window = Window.partitionBy("id", F.month("month_start")).orderBy("daily_mean")
    all_years_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_below = F.rank().over(rank_window) - 1
    num_at_or_below = F.count("*").over(rank_window)
    class_exprs = (
        F.when(F.col("percentile") <= upper_bound, name)
        for name, upper_bound in DROUGHT_CLASSES.items()
    )
    return (
        _read_daily_amounts(spark, folder, "PRCP")
        .groupBy("id", series.month_start())
        .agg(F.count("*").alias("days"), F.sum("prcp").alias("total"))
        .filter(F.col("days") >= MIN_DAYS_PER_MONTHLY_MEAN)
        .withColumn("month_number", series.month_number("month_start"))
        .withColumn(
            "daily_mean",
            F.sum("total").over(trailing_window) / F.sum("days").over(trailing_window),
        )
        .withColumn("unbroken", F.count("*").over(trailing_window) == months)
        .filter("unbroken")
        .withColumn("years", F.count("*").over(all_years_window).cast("int"))
        .withColumn("percentile", 50 * (num_below + num_at_or_below) / F.col("years"))
        .filter(F.col("years") >= MIN_YEARS_PER_RANKING)
        .withColumn("drought", F.coalesce(*class_exprs))
        .select("id", "month_start", "daily_mean", "years", "percentile", "drought")
    )


def snow_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total snowfall, maximum snow depth and snow cover days per station and winter.

    In the northern hemisphere a winter runs from July to June and is labelled with its start year.
    In the southern hemisphere it is a calendar year.
    """
    snow_cover_date = F.when(F.col("snwd") > 0, F.col("date"))
    started_previous_year = (F.col("latitude") >= 0) & (F.month("date") <= 6)
    return (
        _read_daily_amounts(spark, folder, "SNOW", "SNWD")
        .join(series.get_station_positions(read_table(spark, folder, "stations")), "id")
        .groupBy(
            "id", (F.year("date") - started_previous_year.cast("int")).alias("winter")
        )
        .agg(
            count_days().alias("days"),
            F.sum("snow").alias("snowfall"),
            count_days(F.col("snow") > 0).alias("snowfall_days"),
            F.max("snwd").alias("deepest"),
            count_days(snow_cover_date.isNotNull()).alias("covered_days"),
            F.min(snow_cover_date).alias("first_cover"),
            F.max(snow_cover_date).alias("last_cover"),
        )
    )
