"""Connected components of a link table that never gathers the links in one place.

The large-star and small-star steps are repeated until nothing changes: each
replaces links by links to the smallest known neighbour, first of larger
nodes, then of smaller ones. A component ends as a star around its smallest
node. Each step is one aggregation, combined before its shuffle, and one join
whose hot keys adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.least("least", "node").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable from it.

    Links to oneself and repeated links change nothing; nodes without another
    node to link to are not returned, and an empty table gives an empty one.
    """
    links = stored(links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        links = stored(_small_star(_large_star(links)).where("a <> b").distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
