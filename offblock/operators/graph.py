"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.skew import skew_safe_join
from offblock.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots have no row of their own.

    ``edges`` must have two columns. Uses the alternating large-star and small-star algorithm from Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, a long chain
    converges in roughly O(log n) iterations, and no step collects a node's neighbours in a single task.
    """
    src, dst = edges.columns
    parent_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    parent_edges = materialize(
        _small_star(parent_edges.filter(F.col("node") != F.col("root"))), "components"
    )
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)), "components")
    return parent_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return skew_safe_join(edges, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        skew_safe_join(edges, min_neighbours, ["node"])
        .select(child.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("links_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("links_down").alias("down"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("down") > 0) & (F.col("links") > 1)).isEmpty()
