"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.llm.tables import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; the result has one row
    (``node``, ``root``) per node with a link to another node.  The large-star
    and small-star steps are alternated, which ends after a number of rounds
    that grows with the logarithm of the graph.  Each round is checkpointed.
    """
    edges = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while True:
        edges = checkpointed(_small_star(_large_star(edges)))
        # Order-free digest of the edges; decimal sums cannot overflow.
        now = edges.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or itself."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("low"))
    return (
        both.where("v > u")
        .join(lowest, F.col("u") == F.col("node"))
        .select(F.col("v").alias("u"), F.least("node", "low").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    lowest = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("low"))
    moved = (
        edges.join(lowest, F.col("u") == F.col("node"))
        .where("v <> low")
        .select(F.col("v").alias("u"), F.col("low").alias("v"))
    )
    return moved.unionByName(lowest.select(F.col("node").alias("u"), F.col("low").alias("v"))).distinct()
