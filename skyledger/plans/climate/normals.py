"""Climate normals and monthly anomalies per station."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.robust import sigma_clip
from skyledger.operators.regression import fit_least_squares
from skyledger.operators.reshape import unpivot
from skyledger.plans import series
from skyledger.plans.series import (
    BASE_PERIOD,
    EXTREME_ELEMENTS,
    count_days,
    read_observations,
)

DAYS_IN_LEAP_YEAR = 366
SMOOTHING_DAYS = 7
MIN_SAMPLES_PER_NORMAL = 10
CLIP_SIGMAS = 3.5
DAYS_PER_YEAR = 365.25


def monthly_normals(
    spark: SparkSession, input_dir: str, base_period: tuple[int, int] = BASE_PERIOD
) -> DataFrame:
    """Average each station's monthly means over the base period, per calendar month."""
    observations = series.filter_year_range(
        read_observations(spark, input_dir), base_period
    )
    monthly_means = series.compute_monthly_means(observations)
    return monthly_means.groupBy(
        "id", F.month("month_start").alias("month_actual")
    ).agg(
        count_days().alias("years"),
        F.avg("mean_tavg").alias("normal"),
        F.stddev_samp("mean_tavg").alias("stddev"),
        F.min("mean_tavg").alias("coldest"),
        F.max("mean_tavg").alias("warmest"),
    )


def monthly_anomalies(
    spark: SparkSession, input_dir: str, base_period: tuple[int, int] = BASE_PERIOD
) -> DataFrame:
    """Compute each station-month's anomaly from its normal and its year-over-year change."""
    observations = read_observations(spark, input_dir)
    anomalies = series.with_anomaly(
        series.compute_monthly_means(observations), base_period
    )
    month_window = Window.partitionBy("id", F.month("month_start")).orderBy(
        F.year("month_start")
    )
    prior_year_mean = F.first("mean_tavg").over(month_window.rangeBetween(-1, -1))
    return anomalies.withColumn("yearly_change", F.col("mean_tavg") - prior_year_mean)


def daily_normals(
    spark: SparkSession, input_dir: str, base_period: tuple[int, int] = BASE_PERIOD
) -> DataFrame:
    """Compute each station's day-of-year normals over a centred 15-day window.

    Readings are pre-aggregated across years, so only the sums are exploded into 15 windows each.
    """
    daily_means = series.compute_daily_means(
        series.filter_year_range(read_observations(spark, input_dir), base_period)
    )
    tavg = F.col("tavg").cast("double")
    moment_columns = ["samples", "total", "squares"]
    daily_moments = (
        daily_means.repartition("id")
        .groupBy("id", F.dayofyear("date").alias("number"))
        .agg(F.count("*"), F.sum(tavg), F.sum(tavg * tavg))
        .toDF("id", "number", *moment_columns)
    )
    day_offsets = F.explode(F.sequence(F.lit(-SMOOTHING_DAYS), F.lit(SMOOTHING_DAYS)))
    target_day = F.pmod(F.col("number") + F.col("shift") - 1, DAYS_IN_LEAP_YEAR) + 1
    samples, total, sum_squares = (F.col(name) for name in moment_columns)
    variance = F.greatest(samples * sum_squares - total * total, F.lit(0)) / (
        samples * (samples - 1)
    )
    return (
        daily_moments.withColumn("shift", day_offsets)
        .groupBy("id", target_day.alias("day_of_year"))
        .agg(*(F.sum(name).alias(name) for name in moment_columns))
        .filter(samples >= MIN_SAMPLES_PER_NORMAL)
        .select(
            "id",
            "day_of_year",
            samples.cast("int").alias("samples"),
            (total / samples).alias("normal"),
            F.sqrt(variance).alias("stddev"),
        )
    )


def clipped_climatology(
    spark: SparkSession, input_dir: str, sigmas: float = CLIP_SIGMAS
) -> DataFrame:
    """Compute sigma-clipped statistics of each station's minima and maxima per calendar month."""
    monthly_samples = (
        series.pivot_daily_readings(
            read_observations(spark, input_dir), EXTREME_ELEMENTS
        )
        .groupBy("id", F.month("date").alias("month_actual"))
        .agg(F.collect_list("tmin").alias("tmin"), F.collect_list("tmax").alias("tmax"))
    )
    return (
        unpivot(monthly_samples, "element", "pool", EXTREME_ELEMENTS)
        .filter(F.size("pool") > 0)
        .withColumn("clipped", sigma_clip(F.col("pool"), sigmas))
        .select("id", "element", "month_actual", "clipped.*")
    )


def seasonal_cycle_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit one annual harmonic to the daily means of each station that covers all twelve months."""
    angle = 2 * math.pi * F.dayofyear("date") / DAYS_PER_YEAR
    daily_means = series.compute_daily_means(
        read_observations(spark, input_dir), plausible_only=True
    )
    features = daily_means.withColumns({"cos": F.cos(angle), "sin": F.sin(angle)})
    month_count = F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.month("date")))
    )
    fits = fit_least_squares(
        features, ["id"], ["cos", "sin"], "tavg", month_count.alias("months")
    )
    intercept, cos_term, sin_term = (F.col("coefficients")[index] for index in range(3))
    return fits.filter(F.col("months") == 12).select(
        "id",
        F.col("points").cast("int").alias("days"),
        intercept.alias("base"),
        cos_term.alias("cos_term"),
        sin_term.alias("sin_term"),
        F.hypot(cos_term, sin_term).alias("amplitude"),
        "rmse",
    )
