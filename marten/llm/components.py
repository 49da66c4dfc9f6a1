"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marten.session import checkpoint_root


def _lowest(edges: DataFrame, key: str, other: str) -> DataFrame:
    return edges.groupBy(key).agg(F.min(other).alias("low"))


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected with) for every node of ``edges``.

    ``edges`` has two columns of one orderable type. Self-links, repeated edges
    and either direction are fine; edges with a null are left out. Rounds grow with the logarithm of the
    longest path. Each is checkpointed, and no group is ever collected: only
    minima are, which combine before the shuffle.
    """
    checkpoint_root(edges.sparkSession)
    u, v = (F.col(c) for c in edges.columns)
    pairs = edges.where(u.isNotNull() & v.isNotNull()).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))
    pairs = pairs.distinct().checkpoint()
    seen = _state(pairs)
    while True:
        # Large star: higher neighbours move to the lowest neighbour.
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = _lowest(both, "u", "v").select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.union(pairs.where("u = v")).distinct()
        # Small star: lower neighbours, and the node, move to the lowest one.
        lowest = _lowest(large, "u", "v")
        linked = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v")
        pairs = linked.union(lowest.select("u", F.col("low").alias("v"))).distinct().checkpoint()
        state = _state(pairs)
        if state == seen:
            break
        seen = state
    members = pairs.groupBy("u").agg(F.min("v").alias("component")).select(F.col("u").alias("node"), "component")
    centres = pairs.where("u != v").select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.unionByName(centres).groupBy("node").agg(F.min("component").alias("component"))
