"""Regional heat events: clusters of concurrent heat waves at nearby stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components
from skyledger.operators.joins import force_sort_merge_join
from skyledger.operators.spatial import POSITION_COLUMNS, find_proximity_edges
from skyledger.plans import series
from skyledger.plans.climate.extremes import heat_waves
from skyledger.scratch import materialize, materialized
from skyledger.sources.inputs import read_table

EVENT_RADIUS_M = 200_000


def cluster_heat_waves(
    waves: DataFrame, positions: DataFrame, radius_m: int = EVENT_RADIUS_M
) -> DataFrame:
    """Transitively cluster heat waves that share a day and are within `radius_m` of each other.

    Each day's waves are connected by a sparse edge set rather than all pairs. A wave is keyed by
    start date and station id, and the minimum key in a connected component identifies the event.
    """
    exploded_date = F.explode(F.sequence("start_date", "end_date")).alias("date")
    with materialized(waves.withColumn("node", F.struct("start_date", "id"))) as nodes:
        with_positions = force_sort_merge_join(nodes).join(positions, "id")
        wave_days = with_positions.select(
            F.col("node").alias("id"), exploded_date, *POSITION_COLUMNS
        )
        components = connected_components(
            find_proximity_edges(wave_days, radius_m, by=["date"])
        )
        joined = force_sort_merge_join(nodes).join(components, "node", "left")
        event_key = F.coalesce("root", "node")
        event_waves = materialize(
            joined.withColumn("event", event_key).drop("root", "node")
        )

    totals = event_waves.groupBy("event").agg(
        F.max("end_date").alias("end_date"),
        F.count("*").alias("waves"),
        F.count_distinct("id").alias("stations"),
        F.sum("days").alias("station_days"),
        F.sum("excess").alias("excess"),
        F.max("peak").alias("peak"),
    )
    max_extent_date = F.min(F.struct(-F.col("count"), "date"))["date"]
    daily_counts = (
        event_waves.select("event", exploded_date).groupBy("event", "date").count()
    )
    max_extents = daily_counts.groupBy("event").agg(
        max_extent_date.alias("widest_date"), F.max("count").alias("widest_stations")
    )
    key_columns = "event.start_date", F.col("event.id").alias("first_id")
    return (
        force_sort_merge_join(totals)
        .join(max_extents, "event")
        .select(*key_columns, "*")
        .drop("event")
    )


def regional_heat_events(
    spark: SparkSession, folder: str, radius_m: int = EVENT_RADIUS_M
) -> DataFrame:
    """Identify regional heat events by clustering overlapping heat waves at nearby stations."""
    positions = series.get_station_positions(read_table(spark, folder, "stations"))
    return cluster_heat_waves(heat_waves(spark, folder), positions, radius_m)
