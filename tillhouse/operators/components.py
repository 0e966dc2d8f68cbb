"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and the number of iterations is logarithmic in the path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Label each ``node`` with the minimum node ID of its ``component``. Nodes with only self-loops are omitted."""
    oriented_edges = input_edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionByName(
        members.select(F.col("component").alias("node"), "component").distinct()
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that node's minimum lower neighbour, if it has one."""
    joined = lookup_join(
        edges,
        _get_min_neighbours(edges).withColumnRenamed("high", "low"),
        "low",
        "left",
    )
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _get_min_neighbours(edges), "high")
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or(F.col("end") == "high").alias("is_leaf")
    )
    return nodes.filter(F.col("is_leaf") & (F.col("degree") > 1)).isEmpty()
