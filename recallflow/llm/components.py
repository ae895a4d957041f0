"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallflow.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: node, component. Nodes without an edge are absent.

    ``edges`` holds two long columns, a and b, in any order, with repeats and
    loops allowed. Every round links each node's larger neighbours, then its
    smaller ones, to the smallest node it knows, until only stars are left. A
    node of many edges is joined, not collected. Rounds grow with the logarithm
    of the longest path and are cut by checkpoints.
    """
    shared_root(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = links.checkpoint(), None
    while (state := _state(links)) != before:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = small.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
