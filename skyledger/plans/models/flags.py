"""Score suspect temperatures with a classifier trained on the source's quality flags.

A logistic regression uses a value's log2-scaled distance from the surrounding days and whether it
is physically plausible. Features are derived only from values, never from flags.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import key_to_date
from skyledger.operators.regression import fit_logistic
from skyledger.operators.reshape import filter_elements
from skyledger.plans.models.evaluation import TrainingResult, split_by_day
from skyledger.plans.series import (
    MEASURES,
    PLAUSIBLE_TEMPERATURE_RANGE,
    TEMPERATURE_ELEMENTS,
    filter_valid_dates,
    read_observations,
)
from skyledger.scratch import materialize

SAMPLE_KEY = ["id", "date", "element", "value"]
CONTEXT_DAYS = 10
STRETCH_DAYS = 366
# Distances are binned on a log2 scale relative to two degrees, with the bin index capped at six.
ORDINARY_DISTANCE, DOUBLINGS = 20, 6


def train_flag_model(observations: DataFrame) -> TrainingResult:
    """Fit the probability of a quality flag on the training split and score each distinct value."""
    temperatures_df = filter_elements(observations, TEMPERATURE_ELEMENTS).dropna(
        subset=["id", "value"]
    )
    samples_df = (
        filter_valid_dates(temperatures_df)
        .groupBy(*SAMPLE_KEY)
        .agg((F.count_if(F.col("q_flag") != "") > 0).alias("flagged"))
        .withColumn("date", key_to_date("date"))
    )
    features = _build_features()
    features_df = materialize(
        _add_context_temperatures(samples_df)
        .withColumns({"split": split_by_day(), **features})
        .select(*SAMPLE_KEY, "flagged", "split", *features)
    )

    model = fit_logistic(
        features_df.filter(F.col("split") == "train"), list(features), "flagged"
    )
    score = 1 / (1 + F.exp(-model.predict()))
    predictions_df = features_df.select(
        *SAMPLE_KEY, "flagged", "split", score.alias("score")
    )
    metrics = _compute_roc_auc(predictions_df.filter(F.col("split") == "test"))
    return TrainingResult("quality flags", model, predictions_df, metrics)


def quality_flag_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each temperature value from 0 (valid) to 1 (suspect), and log the test ROC AUC."""
    return train_flag_model(read_observations(spark, folder)).reported()


def _add_context_temperatures(samples_df: DataFrame) -> DataFrame:
    """Add each sample's same-day temperatures and those of the previous and next reported days.

    To limit skew, each station's series is partitioned into time buckets padded by `CONTEXT_DAYS`
    on each side, so no single task has to sort all the values of a very large station.
    """
    day = F.col("day")
    primary_bucket, first_bucket, last_bucket = (
        F.floor((day + offset) / STRETCH_DAYS)
        for offset in (0, -CONTEXT_DAYS, CONTEXT_DAYS)
    )
    bucket_window = Window.partitionBy("id", "stretch").orderBy(day)
    plausible_value = F.when(
        F.col("value").between(*PLAUSIBLE_TEMPERATURE_RANGE), F.col("value")
    )
    same_day_window = bucket_window.rangeBetween(0, 0)
    same_day_columns = {
        name: F.avg(F.when(F.col("element") == element, plausible_value))
        .over(same_day_window)
        .cast("int")
        for element, name in zip(TEMPERATURE_ELEMENTS, MEASURES)
    }
    sides = (("before", F.last, -CONTEXT_DAYS, -1), ("after", F.first, 1, CONTEXT_DAYS))
    neighbour_columns = {
        f"{name}_{side}": agg_func(name).over(bucket_window.rangeBetween(*frame_bounds))
        for side, agg_func, *frame_bounds in sides
        for name in MEASURES
    }
    return (
        samples_df.withColumn("day", F.unix_date("date"))
        .withColumn("stretch", F.explode(F.sequence(first_bucket, last_bucket)))
        .withColumns(same_day_columns)
        .withColumns(neighbour_columns)
        .filter(F.col("stretch") == primary_bucket)
        .withColumn("date", F.date_from_unix_date(day))
    )


def _build_features() -> dict[str, Column]:
    value, element = F.col("value"), F.col("element")

    def distance_to(side: str) -> Column:
        neighbour_values = (
            F.when(element == code, F.col(f"{code.lower()}_{side}"))
            for code in TEMPERATURE_ELEMENTS
        )
        return F.abs(value.cast("long") - F.coalesce(*neighbour_values))

    def to_log2_bin(distance: Column) -> Column:
        ratio = F.greatest(distance / ORDINARY_DISTANCE, F.lit(1))
        return F.least(F.ceil(F.log2(ratio)), F.lit(DOUBLINGS))

    distance_before = distance_to("before")
    distance_after = distance_to("after")
    is_above_tmax = (element != "TMAX") & (value > F.col("tmax"))
    is_below_tmin = (element != "TMIN") & (value < F.col("tmin"))
    features = {
        "from_nearer": to_log2_bin(F.least(distance_before, distance_after)),
        "from_farther": to_log2_bin(F.greatest(distance_before, distance_after)),
        "alone": F.coalesce(distance_before, distance_after).isNull(),
        "out_of_order": F.coalesce(is_above_tmax | is_below_tmin, F.lit(False)),
        "impossible": ~value.between(*PLAUSIBLE_TEMPERATURE_RANGE),
    }
    return {name: feature.cast("int") for name, feature in features.items()}


def _compute_roc_auc(test_df: DataFrame) -> dict[str, float | None]:
    """Return the exact ROC AUC and the class counts.

    The features allow only a few hundred distinct scores, so collecting per-score counts is safe.
    """
    score_counts_df = test_df.groupBy("score").agg(
        F.count_if("flagged"), F.count_if(~F.col("flagged"))
    )
    u_statistic = total_positives = total_negatives = 0
    for _, positives, negatives in sorted(score_counts_df.collect()):
        u_statistic += positives * (total_negatives + negatives / 2)
        total_positives += positives
        total_negatives += negatives
    auc = (
        u_statistic / (total_positives * total_negatives)
        if total_positives and total_negatives
        else None
    )
    return {
        "test_flagged": total_positives,
        "test_unflagged": total_negatives,
        "area_under_roc": auc,
    }
