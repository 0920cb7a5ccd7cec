"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.session import ensure_checkpoint_dir


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """For each node of column a: itself or its lowest neighbour in b."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: columns node and component.

    `links` has integer columns a and b. Links are moved towards the lowest
    node in sight, first those to higher neighbours, then those to lower ones,
    until every component is a star around its lowest node; the number of
    rounds grows with the logarithm of the longest path. Nodes whose links all
    lead to themselves are left out.
    """
    ensure_checkpoint_dir(links.sparkSession)
    down = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    down, before = down.distinct().checkpoint(), None
    while True:
        state = down.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        far = both.where("b > a").join(_lowest_neighbour(both), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        far = far.distinct()
        near = far.join(_lowest_neighbour(far), "a")
        moved = near.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        down = moved.select("link.*").where("a > b").distinct().checkpoint()
