"""Connected groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstream.llm.common import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = saved(both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least")), "least")
    return (both.where("low > high").join(least, "high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = saved(edges.groupBy("high").agg(F.min("low").alias("least")), "least")
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"),
                                                                 F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low")))


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every linked id but
    the smallest itself.

    Alternates two steps that keep or lower the number of links until each
    component is a star around its smallest id; the number of rounds grows
    with the logarithm of the longest chain.  Each round is a stored table, and
    a hub's links are split over tasks.  Links of an id to itself and null ids
    are ignored.
    """
    edges = saved(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
        state = now
        edges = saved(_small_star(saved(_large_star(edges).distinct(), "links")).distinct(), "links")
