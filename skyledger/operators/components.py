"""Connected components of a graph represented as an edge list.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). A chain of n nodes takes about log n iterations and the edge count
never grows. Neighbours are only aggregated with `min`, so no task has to hold the adjacency list
of a high-degree node in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import avoid_broadcast_if_large, add_stage_boundary
from skyledger.scratch import Workspace


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no row of their own in the output.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    with Workspace() as workspace:
        edges = workspace.store(edges.filter(F.col("node") != F.col("root")).distinct())
        while not _has_converged(edges):
            edges = workspace.store(
                _small_star(_large_star(avoid_broadcast_if_large(edges))),
                replacing=edges,
            )
        return workspace.keep(edges)


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return add_stage_boundary(
        edges.groupBy("node").agg(F.min("root").alias("smallest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_smallest_neighbours(edges), "node")
    return joined.select(
        new_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = edges.select(F.posexplode(F.array("root", "node")).alias("is_leaf", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_leaf") == 1) & (F.col("links") > 1)).isEmpty()
