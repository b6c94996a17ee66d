"""Monthly, seasonal and annual climate summaries per station."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import difference
from skyledger.plans import series
from skyledger.plans.series import (
    EXTREME_ELEMENTS,
    MEASURES,
    count_days,
    month_start,
    read_observations,
)
from skyledger.sources.inputs import read_table

# Thresholds, in tenths of a degree.
FREEZING, TROPICAL_NIGHT, SUMMER_DAY = 0, 200, 250
COMFORT_BASE, GROWTH_BASE = 180, 100
ROLLING_DAYS = 30


def station_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate filled daily temperatures per station and month, with the dates of the extremes."""
    daily_df = series.fill_temperatures(
        series.pivot_daily_readings(read_observations(spark, folder))
    )

    def first_date_of_min(value: Column) -> Column:
        """Return the earliest date on which `value` is at its minimum.

        The day is packed into the low bits because `min` over structs would force a sort.
        """
        packed_min = F.min(value * 32 + F.day("date") - 1)
        return F.date_add("month_start", F.pmod(packed_min, 32).cast("int"))

    return (
        daily_df.withColumn("month_start", month_start())
        .groupBy("id", "month_start")
        .agg(
            count_days().alias("days"),
            *(F.avg(name).alias(f"mean_{name}") for name in MEASURES),
            F.min("tmin").alias("lowest"),
            first_date_of_min(F.col("tmin").cast("long")).alias("lowest_date"),
            F.max("tmax").alias("highest"),
            first_date_of_min(-F.col("tmax").cast("long")).alias("highest_date"),
        )
    )


def rolling_temperatures(
    spark: SparkSession, folder: str, days: int = ROLLING_DAYS
) -> DataFrame:
    """Compute rolling statistics of daily means over a trailing window of `days` calendar days."""
    trailing_window = Window.partitionBy("id").orderBy("day").rangeBetween(1 - days, 0)
    daily_means_df = series.compute_daily_means(read_observations(spark, folder))
    return daily_means_df.withColumn("day", F.unix_date("date")).select(
        "id",
        "date",
        "tavg",
        F.count("*").over(trailing_window).cast("int").alias("days"),
        F.avg("tavg").over(trailing_window).alias("rolling_mean"),
        F.min("tavg").over(trailing_window).alias("rolling_min"),
        F.max("tavg").over(trailing_window).alias("rolling_max"),
    )


def annual_climate_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Count frost days, tropical nights, ice days and summer days per station and year."""
    tmin, tmax = F.col("tmin"), F.col("tmax")
    daily_df = series.pivot_daily_readings(
        read_observations(spark, folder), EXTREME_ELEMENTS
    )
    return daily_df.groupBy("id", F.year("date").alias("year_actual")).agg(
        count_days(tmin.isNotNull()).alias("tmin_days"),
        count_days(tmax.isNotNull()).alias("tmax_days"),
        count_days(tmin < FREEZING).alias("frost_days"),
        count_days(tmin > TROPICAL_NIGHT).alias("tropical_nights"),
        count_days(tmax < FREEZING).alias("ice_days"),
        count_days(tmax > SUMMER_DAY).alias("summer_days"),
        F.avg(difference(tmax, tmin)).alias("mean_range"),
    )


def degree_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly and year-to-date heating, cooling and growing degree days per station."""
    tavg = F.col("tavg")
    base_deltas = {
        "heating": -difference(tavg, COMFORT_BASE),
        "cooling": difference(tavg, COMFORT_BASE),
        "growing": difference(tavg, GROWTH_BASE),
    }
    sum_exprs = (
        F.sum(F.greatest(delta, F.lit(0))).alias(name)
        for name, delta in base_deltas.items()
    )
    daily_means_df = series.compute_daily_means(read_observations(spark, folder))
    monthly_df = daily_means_df.groupBy("id", month_start()).agg(
        count_days().alias("days"), *sum_exprs
    )
    ytd_window = Window.partitionBy("id", "year").orderBy("month_start")
    return (
        monthly_df.withColumn("year", F.year("month_start"))
        .withColumns(
            {f"{name}_to_date": F.sum(name).over(ytd_window) for name in base_deltas}
        )
        .drop("year")
    )


def frost_free_season(spark: SparkSession, folder: str) -> DataFrame:
    """Find the last frost date before midsummer and the first after it, per station and season.

    A season is a calendar year in the northern hemisphere and July to June in the southern. Both
    consist of half-years, so readings are pre-aggregated by half-year before the join that
    determines the station's hemisphere.
    """
    frost_date = F.when(F.col("tmin") < FREEZING, F.col("date"))
    half_years_df = (
        series.pivot_daily_readings(read_observations(spark, folder), ["TMIN"])
        .groupBy(
            "id", F.year("date").alias("year"), (F.month("date") <= 6).alias("early")
        )
        .agg(
            F.count("*").alias("days"),
            F.min(frost_date).alias("first"),
            F.max(frost_date).alias("last"),
        )
    )
    is_northern = F.col("latitude") >= 0
    is_spring_half = F.col("early") == is_northern
    season = F.col("year") - (F.col("early") & ~is_northern).cast("int")
    return (
        half_years_df.join(
            series.get_station_positions(read_table(spark, folder, "stations")), "id"
        )
        .groupBy("id", season.alias("season"))
        .agg(
            F.sum("days").cast("int").alias("days"),
            F.max(F.when(is_spring_half, F.col("last"))).alias("last_frost"),
            F.min(F.when(~is_spring_half, F.col("first"))).alias("first_frost"),
        )
        .withColumn("frost_free_days", F.datediff("first_frost", "last_frost") - 1)
    )
