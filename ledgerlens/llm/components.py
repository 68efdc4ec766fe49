"""Connected components of a link table, by alternating star contraction.

Each round points every node at the smallest node that it or a neighbour knows, first
through larger and then through smaller neighbours. Links stay linear in number, and the
rounds needed grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.stages import store


def _smallest(pairs: DataFrame) -> DataFrame:
    """Every pair (u, v) with the smallest v of its u."""
    low = pairs.groupBy("u").agg(F.min("v").alias("low"))
    return pairs.join(low, "u")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link to another.

    Links with a null end and links of a node to itself are ignored; repeated links count once.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    edges, before = store(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if not state[0] or state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        large = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.least("low", "u").alias("v")).union(
            edges.groupBy("u").agg(F.min("v").alias("v"))).distinct()
        small = _smallest(large)
        edges = store(small.select("u", F.col("low").alias("v")).union(
            small.where("v > low").select(F.col("v"), F.col("low"))).distinct(), "links")
