"""Connected components of links, on Spark throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.llm.arrow_batches import stored

# The smallest neighbours are stored, so that Spark can split the join where one node has very many links.


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    lowest = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = stored(down.groupBy("a").agg(F.min("b").alias("low")))
    return down.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest)


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``component``.

    Takes links ``a``, ``b`` in any direction.  Large and small stars take
    turns until nothing changes; the number of turns grows with the logarithm
    of the longest chain.  Nodes without links, and links of a node to itself
    or to null, aren't in the result.
    """
    links = stored(links.select("a", "b").where("a != b").distinct())
    known = None
    while True:
        links = stored(_small_star(_large_star(links)).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == known:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        known = now
