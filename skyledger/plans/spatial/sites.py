"""Nearest-neighbour search and grouping of co-located stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components
from skyledger.operators.joins import add_stage_boundary, force_sort_merge_join
from skyledger.operators.reshape import distinct_keys
from skyledger.operators.spatial import find_nearest_neighbours, find_proximity_edges
from skyledger.plans.series import get_station_positions
from skyledger.sources.inputs import read_table

NUM_NEIGHBOURS = 5
SAME_SITE_RADIUS_M = 1_000


def nearest_stations(
    spark: SparkSession, folder: str, count: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find each station's `count` nearest neighbours, with no distance limit."""
    return find_nearest_neighbours(
        get_station_positions(read_table(spark, folder, "stations")), count
    )


def colocated_station_groups(
    spark: SparkSession, folder: str, radius_m: int = SAME_SITE_RADIUS_M
) -> DataFrame:
    """Group stations into connected components, linked by proximity or a shared WMO id."""
    stations = read_table(spark, folder, "stations").dropna(subset=["id"])
    wmo_stations = distinct_keys(
        stations.filter(F.col("wmo_id") != ""), ["id", "wmo_id"]
    )
    hubs = add_stage_boundary(
        wmo_stations.groupBy("wmo_id").agg(F.min("id").alias("hub"))
    )
    wmo_edges = (
        force_sort_merge_join(wmo_stations).join(hubs, "wmo_id").select("id", "hub")
    )
    proximity_edges = find_proximity_edges(get_station_positions(stations), radius_m)

    non_root_nodes = connected_components(wmo_edges.union(proximity_edges)).toDF(
        "id", "group_id"
    )
    group_sizes = non_root_nodes.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        distinct_keys(stations, ["id"])
        .join(force_sort_merge_join(non_root_nodes), "id", "left")
        .withColumn("group_id", F.coalesce("group_id", "id"))
        .join(
            force_sort_merge_join(add_stage_boundary(group_sizes)), "group_id", "left"
        )
        .select("id", "group_id", "group_size")
        .fillna({"group_size": 1})
    )
