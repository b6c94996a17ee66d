"""Load reconciliation: counts of staged rows, loaded facts and imputed values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import Calendar
from skyledger.functions.text import country_code
from skyledger.operators.reshape import distinct_keys, union_all
from skyledger.plans import series
from skyledger.plans.series import MEASURES, TEMPERATURE_ELEMENTS, read_observations
from skyledger.plans.warehouse.view import read_flat_view
from skyledger.schemas import ARCHIVE_YEARS, BOOLEAN, STRING, record
from skyledger.sources.inputs import create_literal_df, read_tables


def count_rows_by_year(
    staged: DataFrame, facts: DataFrame, expected_years: Sequence[int] = ARCHIVE_YEARS
) -> DataFrame:
    """Count staged rows and facts for every year that is expected or present."""
    expected_rows = ((str(year), True) for year in expected_years)
    layers = [
        create_literal_df(
            staged.sparkSession, expected_rows, record(year=STRING, listed=BOOLEAN)
        ),
        staged.groupBy("file_year")
        .agg(F.count("*").alias("staged_rows"))
        .withColumn("year", F.col("file_year").cast("string")),
        facts.groupBy("year").agg(F.count("*").alias("fact_rows")),
    ]
    counts = (
        union_all(layers)
        .fillna({"listed": False, "staged_rows": 0, "fact_rows": 0})
        .groupBy("year")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("listed", "staged_rows", "fact_rows")
            )
        )
    )
    status = (
        F.when(F.col("staged_rows") == 0, "missing")
        .when(F.col("fact_rows") == 0, "staged")
        .otherwise("loaded")
    )
    return counts.withColumn("status", status)


def load_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report staging and fact row counts per year, and flag years whose file is missing."""
    return count_rows_by_year(
        read_observations(spark, input_dir), read_flat_view(spark, input_dir)
    )


def load_attrition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each year's rows by outcome: used in a fact, or the first matching drop reason."""
    observations, stations, countries = read_tables(
        spark, input_dir, "observations", "stations", "countries"
    )
    bits = (
        F.when(F.col("element") == name, 1 << bit)
        for bit, name in enumerate(TEMPERATURE_ELEMENTS)
    )
    element_bit = F.coalesce(*bits, F.lit(0))
    has_invalid_date = ~Calendar.of(spark).holds("date")
    # Some drop reasons take precedence over the station checks; the others apply after them.
    early_reason = F.when(element_bit == 0, "other_element").when(
        F.isnotnull("q_flag"), "flagged"
    )
    late_reason = F.when(has_invalid_date, "bad_date").when(
        F.isnull("value"), "null_value"
    )
    classified = observations.withColumns(
        {"before": early_reason, "after": late_reason}
    )

    # Null out the grouping keys that dropped rows no longer need, so they aggregate early.
    daily_counts = classified.groupBy(
        "file_year",
        "before",
        "after",
        F.when(F.isnull("before"), F.col("id")).alias("id"),
        F.when(F.isnull(F.coalesce("before", "after")), F.col("date")),
    ).agg(
        F.count("*").alias("rows"), F.bit_count(F.bit_or(element_bit)).alias("readings")
    )
    station_counts = daily_counts.groupBy("file_year", "before", "after", "id").agg(
        F.sum("rows").alias("rows"), F.sum("readings").alias("readings")
    )

    country_codes = distinct_keys(countries, ["code"])
    known_stations = (
        distinct_keys(stations, ["id"])
        .join(country_codes, country_code("id") == F.col("code"), "left")
        .select("id", F.isnotnull("code").alias("has_country"))
    )
    has_country = F.col("has_country")
    station_reason = F.when(has_country.isNull(), "unknown_station").when(
        ~has_country, "unknown_country"
    )
    drop_reason = F.coalesce("before", station_reason, "after")
    outcome_counts = (
        station_counts.join(known_stations, "id", "left")
        .select(
            "file_year",
            F.stack(
                F.lit(2),
                *(F.coalesce(drop_reason, F.lit("used")), "readings"),
                *(
                    F.coalesce(drop_reason, F.lit("superseded")),
                    F.col("rows") - F.col("readings"),
                ),
            ).alias("fate", "row_count"),
        )
        .filter(F.col("row_count") > 0)
        .groupBy("file_year", "fate")
        .agg(F.sum("row_count").alias("row_count"))
    )
    year_total = F.sum("row_count").over(Window.partitionBy("file_year"))
    return outcome_counts.withColumn("share", F.col("row_count") / year_total)


def fill_pattern_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each year's station-days by which temperatures were measured and which imputed."""
    measured_flags = {f"has_{name}": F.isnotnull(name) for name in MEASURES}
    station_days = series.pivot_daily_readings(
        read_observations(spark, input_dir), keys=("file_year", "id")
    )
    imputed = series.fill_temperatures(station_days.withColumns(measured_flags))
    return imputed.groupBy("file_year", *measured_flags).agg(
        F.count("*").alias("station_days"),
        F.count_distinct("id").alias("stations"),
        F.count_if(F.col("tmin") > F.col("tmax")).alias("inverted_days"),
        F.avg("tavg").alias("mean_tavg"),
    )


def inventory_reconcile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the inventory's declared year range with the observed one per station and element."""
    inventory, observations = read_tables(spark, input_dir, "inventory", "observations")
    keys = ["id", "element"]
    valid_inventory = inventory.dropna(subset=keys)
    declared = valid_inventory.groupBy(*keys).agg(
        F.min("firstyear").alias("declared_first"),
        F.max("lastyear").alias("declared_last"),
        F.count("*").alias("claims"),
    )
    valid_observations = series.filter_valid_dates(observations.dropna(subset=keys))
    observed = (
        series.build_day_bitmasks(valid_observations, keys)
        .groupBy(*keys)
        .agg(
            F.year(F.min("month_start")).alias("observed_first"),
            F.year(F.max("month_start")).alias("observed_last"),
            F.sum(F.bit_count("day_bits")).alias("observed_days"),
        )
    )
    first_year_matches = F.col("declared_first") == F.col("observed_first")
    last_year_matches = F.col("declared_last") == F.col("observed_last")
    status = (
        F.when(F.isnull("claims"), "undeclared")
        .when(F.isnull("observed_days"), "unobserved")
        .when(first_year_matches & last_year_matches, "equal")
        .otherwise("different")
    )
    reconciled = declared.join(observed, keys, "full").withColumn("status", status)
    return reconciled.drop("claims").fillna({"observed_days": 0})
