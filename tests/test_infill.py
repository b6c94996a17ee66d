"""Tests for neighbour-based infill: rows against reference SQL, and accuracy on held-out days."""

from pyspark.sql import functions as F

from skyledger.plans.definitions import prepend_shared_relations
from skyledger.plans.models.infill import infill, neighbour_infill
from skyledger.sources.inputs import read_tables
from tests.comparison import assert_same_rows, run_sql

DAYS_WITH_PEERS_SQL = """
WITH sound AS (
    SELECT * FROM readings WHERE element IN ('TMIN', 'TMAX') AND value BETWEEN -900 AND 600
), pooled AS (
    SELECT s.id, s.element, p.date, count(*) AS peers, median(p.value::DOUBLE) AS peer_median
    FROM (SELECT id, element, min(date) AS since, max(date) AS until FROM sound GROUP BY ALL) s
    JOIN distances d ON d.id = s.id AND distance_m <= 50000
    JOIN sound p ON p.id = d.other_id AND p.element = s.element AND p.date BETWEEN since AND until
    GROUP BY ALL
)
SELECT id, element, date, value, peers, peer_median,
       CASE WHEN value IS NULL THEN 'fill' WHEN day(date) >= 25 THEN 'test'
            ELSE 'train' END AS split
FROM pooled LEFT JOIN sound USING (id, element, date)
"""


def test_days_and_peers_match_all_pairs_reference_sql(spark, any_tables):
    infilled_df = neighbour_infill(spark, any_tables)
    expected = run_sql(prepend_shared_relations(DAYS_WITH_PEERS_SQL), any_tables)
    assert_same_rows(infilled_df.drop("predicted").toArrow(), expected)
    assert infilled_df.where("predicted IS NULL").isEmpty()


def test_model_outperforms_median_without_data_leakage(spark, data_dir):
    observations, stations = read_tables(
        spark, f"{data_dir}/sf0.01", "observations", "stations"
    )
    infilled_df = infill(observations, stations)
    test_pdf = infilled_df.where("split = 'test'").toArrow().to_pandas()
    mae = (
        test_pdf[["predicted", "peer_median"]].sub(test_pdf.value, axis=0).abs().mean()
    )
    assert mae.predicted < 0.9 * mae.peer_median

    is_target_station = F.col("id") == test_pdf.id.mode()[0]
    is_held_out = (
        is_target_station
        & (F.col("date") % 100 >= 25)
        & F.col("value").between(-900, 600)
    )
    perturbed_df = observations.withColumn(
        "value", F.when(is_held_out, 0).otherwise(F.col("value"))
    )
    before_df, after_df = (
        df.where(is_target_station).drop("value")
        for df in (infilled_df, infill(perturbed_df, stations))
    )
    assert_same_rows(after_df.toArrow(), before_df.toArrow())


def test_falls_back_to_median_without_training_data(spark, awkward):
    observations, stations = read_tables(spark, awkward, "observations", "stations")
    infilled_df = infill(observations.where("date % 100 >= 25"), stations)
    assert infilled_df.selectExpr("bool_and(predicted = peer_median)").first()[0]
