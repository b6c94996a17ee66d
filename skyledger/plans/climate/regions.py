"""Temperature reports by country, state and latitude band, from the flat view or the mart.

The data is skewed: one country can account for a third of the facts. Every report therefore
pre-aggregates or ranks within its input partitions before shuffling by country.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import week_start
from skyledger.functions.numbers import difference, floor_to
from skyledger.operators.reshape import distinct_keys, union_all
from skyledger.plans import series
from skyledger.plans.warehouse.mart import flat_temperatures
from skyledger.plans.warehouse.view import read_flat_view
from skyledger.schemas import INT, LONG, record
from skyledger.scratch import materialize
from skyledger.sources.inputs import create_literal_df, read_tables

RANKING_SIZE = 10


def country_period_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up the facts by country, year and quarter; `depth` is the number of grouped levels."""
    levels = ["country", "year_actual", "quarter_actual"]
    station_stats = (
        read_flat_view(spark, input_dir)
        .groupBy(*levels, "station_id")
        .agg(F.count("*"), F.sum("tavg"), F.min("tmin"), F.max("tmax"))
        .toDF(*levels, "station_id", "facts", "total", "lowest", "highest")
    )
    measures = {
        "facts": F.sum("facts"),
        "stations": F.count_distinct("station_id"),
        "mean_tavg": F.sum("total") / F.sum("facts"),
        "lowest": F.min("lowest"),
        "highest": F.max("highest"),
    }
    rollup = station_stats.rollup(*levels).agg(
        (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    # A rollup of empty input has no grand total row, so merge in a default with zero counts.
    default_total = create_literal_df(
        spark, [(0, 0, 0)], record(depth=INT, facts=LONG, stations=LONG)
    )
    grouped = union_all([rollup, default_total]).groupBy("depth", *levels)
    return grouped.agg(*(F.max(name).alias(name) for name in measures))


def country_extremes(
    spark: SparkSession, input_dir: str, top_n: int = RANKING_SIZE
) -> DataFrame:
    """Rank each country's hottest and coldest station-days, breaking ties by earliest date.

    Extremes for different days of the year come from different station-days, so a fact less extreme
    than `top_n` of them cannot rank. This prunes nearly all facts before any sort or shuffle.
    """
    dedup_keys = ["country", "kind", "station_id", "date"]
    facts = read_flat_view(spark, input_dir).select(
        "country", "station_id", "date", "tmin", "tmax"
    )
    # Negate minima so that a higher score is more extreme for both kinds.
    scores = (
        materialize(facts)
        .withColumns({"hottest": F.col("tmax"), "coldest": -F.col("tmin").cast("long")})
        .unpivot(
            ["country", "station_id", "date"], ["hottest", "coldest"], "kind", "score"
        )
    )
    rank_window = Window.partitionBy("country", "kind")
    thresholds = materialize(
        scores.groupBy("country", "kind", F.dayofyear("date"))
        .agg(F.max("score").alias("score"))
        .withColumn("place", F.row_number().over(rank_window.orderBy(F.desc("score"))))
        .filter(F.col("place") == top_n)
        .select("country", "kind", "score")
        .toDF("bar_country", "bar_kind", "bar")
    )
    below_threshold = [
        F.col("country").eqNullSafe(F.col("bar_country")),
        F.col("kind") == F.col("bar_kind"),
        F.col("score") < F.col("bar"),
    ]
    rank = F.row_number().over(
        rank_window.orderBy(F.desc("score"), "date", "station_id")
    )
    value = F.when(F.col("kind") == "hottest", F.col("score")).otherwise(
        -F.col("score")
    )
    return (
        scores.join(thresholds, below_threshold, "left_anti")
        .groupBy(*dedup_keys)
        .agg(F.max("score").alias("score"))
        .withColumns({"place": rank, "value": value.cast("int")})
        .filter(F.col("place") <= top_n)
        .select("country", "kind", "place", "station_id", "date", "value")
    )


def summarize_country_days(
    mart: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate the mart by country and date over an inclusive date range.

    Any year's file can contain any date, so partition pruning does not apply. However, the mart is
    sorted by date, so the scan can skip data using the min/max statistics in the file footers.
    """
    period_facts = mart.filter(
        F.col("date").between(start_date.isoformat(), end_date.isoformat())
    )
    daily_stats = period_facts.groupBy("country", "date").agg(
        F.count("*").alias("facts"),
        F.count_distinct("station_id").alias("stations"),
        F.avg("tavg").alias("mean_tavg"),
        F.min("tmin").cast("int").alias("lowest"),
        F.max("tmax").cast("int").alias("highest"),
    )
    return daily_stats.withColumn("date", F.col("date").cast("date"))


def mart_date_range(
    spark: SparkSession,
    input_dir: str,
    start_date: date = date(2020, 6, 1),
    end_date: date = date(2020, 12, 31),
) -> DataFrame:
    """Publish the mart and return each country's daily temperatures over a date range."""
    return summarize_country_days(
        flat_temperatures(spark, input_dir), start_date, end_date
    )


def latitude_band_climate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average the facts by latitude band, elevation band, decade and quarter."""

    def assign_band(name: str, valid_range: tuple[int, int], width: int) -> Column:
        value = F.col(name)
        return floor_to(F.when(value.between(*valid_range), value), width).alias(
            f"{name}_band"
        )

    return (
        read_flat_view(spark, input_dir)
        .groupBy(
            assign_band("latitude", (-90, 90), 10),
            assign_band("elevation", series.VALID_ELEVATION_RANGE, 500),
            floor_to(F.col("year_actual"), 10).alias("decade"),
            "quarter_actual",
        )
        .agg(
            F.count("*").alias("facts"),
            F.avg("tavg").alias("mean_tavg"),
            F.avg(difference(F.col("tmax"), F.col("tmin"))).alias("mean_range"),
        )
    )


def state_weekly_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average the daily means by ISO week for each state in the states table."""
    stations, states = read_tables(spark, input_dir, "stations", "states")
    state_names = states.groupBy(F.col("code").alias("state")).agg(
        F.min("name").alias("state_name")
    )
    station_states = materialize(
        distinct_keys(stations, ["id", "state"]).join(state_names, "state")
    )
    station_weeks = (
        series.compute_daily_means(series.read_observations(spark, input_dir))
        .groupBy("id", week_start(F.col("date")).alias("week_start"))
        .agg(F.count("*").alias("days"), F.sum("tavg").alias("total"))
    )
    thursday = F.date_add("week_start", 3)
    return (
        station_weeks.join(station_states, "id")
        .groupBy("state", "state_name", "week_start")
        .agg(
            F.year(thursday).alias("iso_year"),
            F.weekofyear("week_start").alias("week_of_year"),
            F.count("*").alias("stations"),
            F.sum("days").alias("station_days"),
            (F.sum("total") / F.sum("days")).alias("mean_tavg"),
        )
    )
