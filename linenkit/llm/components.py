"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linenkit.llm.tables import stored


def _to_smallest(links: DataFrame, keep: str) -> DataFrame:
    """Ties the neighbours `b` of each node `a` that meet the condition `keep` to its smallest neighbour, or to itself if smaller."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(smallest, "a").where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node, `root`, of every `node` that has a link. `links`: two columns of integers, in either order.

    Each step ties larger neighbours to the smallest one, then smaller ones, until nothing
    changes; the steps grow with the logarithm of the number of nodes, and none gathers a node's
    neighbours in one place. Links of a node to itself count as none.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    before = None
    while True:
        links = stored(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = now
        both = links.union(links.select("b", "a"))
        links = _to_smallest(both, "b > a").where("a > b").distinct()
        lows = links.groupBy("a").agg(F.min("b").alias("b"))
        links = _to_smallest(links, "b > low").union(lows).distinct()
