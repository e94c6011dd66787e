"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
takes about log n iterations even for a chain of n nodes, and never increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cluster.scratch import stage
from orderloom.operators.joins import lookup_dimension


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component.

    ``edges`` has two id columns. Root nodes have no row of their own in the result.
    """
    node_cols = edges.columns
    oriented = edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    graph = stage(oriented.where(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(graph):
        graph = stage(_small_star(stage(_large_star(graph))))
    return graph.toDF("node", "root")


def _with_min_neighbour(
    graph: DataFrame, node_col: str, neighbour_col: str
) -> DataFrame:
    min_neighbours = graph.groupBy("high").agg(F.min("low").alias("least"))
    return lookup_dimension(
        graph, F.col(node_col), min_neighbours, "high", spread_by=neighbour_col
    )


def _large_star(graph: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _with_min_neighbour(graph, "low", "high")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = _with_min_neighbour(graph, "high", "low")
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(node.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = graph.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.where((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
