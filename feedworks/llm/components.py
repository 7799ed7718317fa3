"""Connected components of a graph given as links, for graphs of any size.

Links are contracted towards their smallest member: in turn, every vertex
hands its smallest neighbour to its larger neighbours, and to its smaller
ones.  The number of rounds grows with the logarithm of the graph.  Each
round is stored under the session's checkpoint folder, so a lost executor
repeats one round at most and plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")).select("l.*")


def _hand_over(links: DataFrame, larger: bool) -> DataFrame:
    """Links every neighbour on one side of a vertex to the smallest vertex around it."""
    around = _both_ways(links) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = around.join(least, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = least.select("a", F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``component`` (its smallest vertex) for links between columns ``a`` and ``b``.

    Self-links, repeated links and links with a null end add nothing; a vertex
    without any other link is not listed.
    """
    links = links.select("a", "b").where("a != b").distinct().checkpoint()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = None
    while (now := state(links)) != before:
        before = now
        links = _hand_over(_hand_over(links, larger=True), larger=False).checkpoint()
    stars = links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return stars.union(links.select(F.col("b"), F.col("b")).distinct())
