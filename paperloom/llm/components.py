"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.llm.frames import salted_group_totals, with_salt
from paperloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, given edges from ``node`` to a smaller ``root``.

    The smallest node itself has no output row. Each iteration makes a node's smallest neighbour its parent, moves its
    other edges to that parent and applies path halving (Liu and Tarjan 2019). The edge count never grows, and no step
    collects all the edges of a single node.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_compress_paths(edges))
    return edges


def _compress_paths(edges: DataFrame) -> DataFrame:
    salted_edges = with_salt(edges, "node", "root")
    endpoints = salted_edges.select(
        F.explode(F.array("node", "root")).alias("node"), "root", "salt"
    )
    # A node without a smaller neighbour is its own parent.
    parents = salted_group_totals(endpoints, "node", F.min("root").alias("parent"))
    edges_with_parents = salted_edges.join(parents, ["node", "salt"]).join(
        parents.toDF("root", "beyond", "salt"), ["root", "salt"]
    )
    src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
        F.col("parent")
    )
    dst = F.col("beyond")
    new_edges = edges_with_parents.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "end")
    )
    endpoint_stats = endpoints.groupBy("end").agg(
        F.min("is_root").alias("only_root"), F.count("*").alias("links")
    )
    return endpoint_stats.filter(
        (F.col("only_root") == 0) & (F.col("links") > 1)
    ).isEmpty()
