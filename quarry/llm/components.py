"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return (
        both.where("v > u")
        .join(least, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Least reachable node of every node that has a link.

    ``edges`` has two integer columns, ``u`` and ``v``; self-links, repeats and
    either direction are fine, rows with a null end are ignored.  The result
    has one row per linked node: ``node``, ``component``.  A node without links
    to others is absent.

    Each step aggregates minima before it shuffles, so a node with very many
    neighbours is reduced where its links lie.  The steps repeat until every
    link points at the least node of its component, which takes a number of
    steps that grows with the logarithm of the longest path.
    """
    edges = edges.select("u", "v").where("u <> v").distinct()
    before = None
    while True:
        edges = saved(_small_star(_large_star(edges)), "components")
        # Stars have settled once a step leaves the set of links as it was.
        now = edges.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if now == before:
            return edges.select(
                F.col("u").alias("node"), F.col("v").alias("component")
            )
        before = now
