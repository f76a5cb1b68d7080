"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, component) rows for an edge list of two id columns.

    Each component is labelled by its smallest node, which has no row of its own. Long paths shrink geometrically, and
    the edge count never grows. Neighbours are only aggregated or joined, never collected, so high-degree nodes are
    safe. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = edge_list.toDF("a", "b").where("a != b")
    edges = materialize(
        valid_edges.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return edges.join(_min_neighbours(edges, "low"), "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(is_high) = 1 AND count(*) > 1 AS inner"))
        .where("inner")
        .isEmpty()
    )
