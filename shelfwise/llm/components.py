"""Connected components of a graph of links, by alternating large-star and small-star steps.

Each step keeps the components and brings every node nearer to the smallest node of its own; the number of steps grows
with the logarithm of the longest chain. No node gathers its neighbours: a step is a minimum per node and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.stages import cut


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node of ``links`` (a, b); self-links are ignored."""
    edges = cut(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct())
    before = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != before:
        before = now
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        low = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = cut(small.union(low.toDF("u", "v")).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .union(edges.select("v", "v").distinct())
