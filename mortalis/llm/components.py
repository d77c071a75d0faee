"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortalis.llm.corpus import saved


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node of its component, for every node of
    the links ``a``, ``b`` that is not itself the smallest.

    Alternates two steps until nothing changes: each node's larger neighbours, then its
    smaller ones, are linked to the smallest neighbour instead.  The number of links
    never grows, and a node with many of them is reduced before it is shuffled.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a != b").distinct())
    state = _state(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = saved(links.join(lowest, "a")
                      .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
                      .select("l.*").where("a != b").distinct())
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(links: DataFrame) -> tuple:
    """Number of links and a checksum of them."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
