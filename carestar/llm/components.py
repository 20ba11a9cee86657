"""Connected components of links that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.session import checkpoint_root


def _lowest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the lowest neighbour of u, or u itself if that is lower."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(low, "u").select("u", "v", F.least("u", "low").alias("low"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)`` that has a link; root is the lowest node it can reach.

    Alternates two rewirings until nothing moves: every node hands its higher neighbours, then its lower ones, to
    its lowest neighbour.  Long chains shrink by a constant factor each time.  Each round ends in a checkpoint in
    the shared folder, so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct().checkpoint()
    before = _state(edges)
    while before[0]:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        up = _lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        moved = _lowest(up)
        edges = (moved.select("v", "low").union(moved.select("u", "low")).toDF("u", "v")
                 .where("u > v").distinct().checkpoint())
        before, state = _state(edges), before
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
