"""Connected components of an undirected graph, as repeated joins.

Each round rewires the links with the large-star and small-star steps, which
keep the components and move every node closer to the smallest node of its
component, until the links form one star per component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logatlas.sources.storage import freeze


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node `a` to the smallest node next to it.

    The minima are combined before the shuffle and frozen, so the join reads
    two plain shuffles and a node with very many links can be split.
    """
    lowest = freeze(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
    near = links.join(lowest, "a")
    if larger_only:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links(a, b)`, where component is the
    smallest node reachable.  Self-links and repeated links change nothing."""
    links = freeze(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = freeze(_star(both, larger_only=True))
        rewired = freeze(_star(stars, larger_only=False))
        # Finished when every node has one link, and no node is both centre and leaf.
        leaves = rewired.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        open_ends = leaves.where("n > 1").select("a").unionByName(
            rewired.select(F.col("b").alias("a")).distinct().join(leaves, "a", "left_semi"))
        links = rewired
        if open_ends.isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
