"""Long-term temperature change: trends, change points and combined country series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.robust import segment_by_level_shifts, seasonal_median_slope
from skyledger.functions.text import country_code
from skyledger.operators.regression import fit_two_way_effects
from skyledger.plans import series
from skyledger.plans.series import read_observations

MIN_PAIRS_PER_TREND = 12
YEARS_PER_DECADE = 10
# A split needs at least six months on each side and a gain above both 1 and ten times the variance.
SHORTEST_SEGMENT = 6
LEAST_GAIN = 1.0
GAIN_IN_VARIANCES = 10.0


def _read_monthly_means(spark: SparkSession, folder: str) -> DataFrame:
    monthly_df = series.compute_monthly_means(read_observations(spark, folder))
    return monthly_df.withColumns(
        {"year": F.year("month_start"), "month": F.month("month_start")}
    )


def station_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each station's warming per decade, by median slope and by least squares.

    Only means of the same calendar month are compared, which removes the seasonal cycle.
    """
    count = F.col("count")
    month_stats_df = (
        _read_monthly_means(spark, folder)
        .repartition("id")
        .groupBy("id", "month")
        .agg(
            F.count("*").alias("count"),
            F.covar_pop("year", "mean_tavg").alias("covariance"),
            F.var_pop("year").alias("variance"),
            F.collect_list(F.struct("month", "year", "mean_tavg")).alias("means"),
        )
    )
    station_stats_df = month_stats_df.groupBy("id").agg(
        F.sum(count).cast("int").alias("months"),
        F.shiftright(F.sum(count * (count - 1)), 1).alias("pairs"),
        F.sum(count * F.col("covariance")).alias("covariation"),
        F.sum(count * F.col("variance")).alias("variation"),
        F.flatten(F.collect_list("means")).alias("means"),
    )
    means = F.col("means")
    median_slope = seasonal_median_slope(
        means["month"], means["year"], means["mean_tavg"]
    )
    return station_stats_df.filter(F.col("pairs") >= MIN_PAIRS_PER_TREND).select(
        "id",
        "months",
        "pairs",
        (YEARS_PER_DECADE * median_slope).alias("median_trend"),
        (YEARS_PER_DECADE * F.col("covariation") / F.col("variation")).alias(
            "linear_trend"
        ),
    )


def series_breakpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each station's monthly anomalies at level shifts, e.g. after a station relocation."""
    monthly_df = series.compute_monthly_means(read_observations(spark, folder))
    station_series_df = (
        series.with_anomaly(monthly_df, base_period=None)
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("month_start", "anomaly"))).alias(
                "record"
            )
        )
    )
    segments = segment_by_level_shifts(
        F.col("record.anomaly"), SHORTEST_SEGMENT, LEAST_GAIN, GAIN_IN_VARIANCES
    )
    return station_series_df.select(
        "id", "record.month_start", F.inline(segments)
    ).select(
        "id",
        F.get("month_start", "start").alias("first_month"),
        F.get("month_start", F.col("start") + F.col("length") - 1).alias("last_month"),
        F.col("length").alias("months"),
        F.col("mean").alias("mean_anomaly"),
    )


def country_series_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Combine a country's short, overlapping station series into one monthly series.

    Each station gets its own offset per calendar month, so no common base period is needed.
    """
    monthly_df = _read_monthly_means(spark, folder).withColumn(
        "country_code", country_code("id")
    )
    return fit_two_way_effects(
        monthly_df, ["country_code", "month"], "id", "year", "mean_tavg"
    ).select(
        "country_code",
        F.make_date("year", "month", F.lit(1)).alias("month_start"),
        F.col("units").alias("stations"),
        F.col("linked").alias("linked_years"),
        "signal",
    )
