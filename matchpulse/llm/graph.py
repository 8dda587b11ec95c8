"""Connected components of a large graph by alternating star contraction.

Every round hooks each node's neighbours to the smallest one it knows (Kiveris et al., 2014).
Neighbours are never gathered in one place: a round is two minimum aggregates and two joins,
so a hub with a third of all links is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchpulse.llm.common import stored


def _hook(links: DataFrame, node: str, other: str) -> DataFrame:
    """Each link with the smallest neighbour of its ``node``."""
    lowest = links.groupBy(F.col(node).alias("_node")).agg(F.min(other).alias("low"))
    return links.join(lowest, F.col(node) == F.col("_node")).drop("_node")


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node it can reach.

    Direction, repeats and self-links don't matter; links with a null end are left out.
    """
    links = stored(links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("root")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "root").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("high").alias("node"), F.col("root").alias("component")).unionByName(
                links.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct())
        state = now
        both = links.select(F.col("high").alias("u"), F.col("root").alias("v")).unionByName(
            links.select(F.col("root").alias("u"), F.col("high").alias("v")))
        large = _hook(both, "u", "v").filter("v > u").select(
            F.col("v").alias("high"), F.least("u", "low").alias("root")).distinct()
        small = _hook(large, "high", "root")
        links = stored(small.select("high", F.col("low").alias("root")).unionByName(
            small.filter("root != low").select(F.col("root").alias("high"), F.col("low").alias("root"))).distinct(),
            "links")
