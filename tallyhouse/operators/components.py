"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import join_aggregate
from tallyhouse.runtime import materialize_as_table


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to ``root``, the smallest node in its component.

    Roots get no row of their own. Every step is an aggregation or a join keyed on one node, so a
    high-degree node's edges are never collected in one task. Edges that already form stars need
    at most one iteration, and a chain needs a logarithmic number.
    """
    oriented = input_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = materialize_as_table(oriented.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize_as_table(_small_star_step(_large_star_step(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge, the one to its root."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    has_extra_edges = (F.max("is_leaf") == 1) & (F.count("*") > 1)
    return (
        not endpoints.groupBy("end")
        .agg(has_extra_edges.alias("crowded"))
        .filter("crowded")
        .count()
    )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = join_aggregate(
        edges,
        _min_root_per_node(edges).withColumnRenamed("node", "root"),
        "root",
        "left",
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_aggregate(edges, _min_root_per_node(edges), "node", "inner")
    return joined.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()
