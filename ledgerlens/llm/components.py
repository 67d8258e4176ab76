"""Connected components of a graph of links, by alternating star contractions.

Each round ties every node to the smallest node around it, first among larger
neighbours, then among smaller ones.  The depth of the graph shrinks quickly, so
a few rounds suffice.  Rounds are checkpointed, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of links (a, b)."""
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct()
    before, pairs = None, pairs.checkpoint()
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.filter("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u")
        pairs = (joined.select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u != v")
                 .union(least.select("u", F.col("m").alias("v"))).distinct().checkpoint())
    top = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return top.union(top.select(F.col("component").alias("node"), "component").distinct())
