"""Distributed connected components for graphs too large for a single machine (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from tillhouse.llm.staging import settle
from tillhouse.operators.frames import fan_out
from tillhouse.operators.lookup import lookup


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Given ``(node, other)`` edges, return each ``node`` with its component's minimum node as ``other``.

    The minimum nodes themselves are omitted. Large-star and small-star steps alternate until every component
    is a star; the number of iterations is logarithmic in the longest path length. Minima are aggregated
    and high-degree nodes are salted, so no task ever holds all neighbours of a node.
    """
    edges = _canonicalize_edges(raw_edges)
    while not _is_star_forest(edges):
        min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
        large_star_df = lookup(edges, {"other": min_neighbours}, "left")
        edges = _canonicalize_edges(
            large_star_df.select("node", coalesce("lowest", "other").alias("other"))
        )
        small_star_df = lookup(edges, {"node": _min_neighbours(edges)})
        rewired_edges = (
            {"node": col(endpoint), "other": col("lowest")}
            for endpoint in ("node", "other")
        )
        edges = _canonicalize_edges(small_star_df.select(fan_out(rewired_edges)))
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its higher to its lower node, and deduplicate."""
    non_loop_edges = edges.filter(col("node") != col("other"))
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return settle(non_loop_edges.select(*endpoints).distinct())


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        fan_out(
            [{"end": col("node"), "upper": True}, {"end": col("other"), "upper": False}]
        )
    )
    return (
        not endpoints.groupBy("end")
        .agg((F.max("upper") & (count("*") > 1)).alias("inner"))
        .filter("inner")
        .count()
    )
