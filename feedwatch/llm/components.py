"""Connected components of an edge table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the long pairs ``a, b``; root is the component's least node.

    Edges to itself and repeated edges change nothing.  Nodes without an edge
    to another node are not returned.  Each pass is written to the shared
    folder; the passes needed grow with the logarithm of the longest chain.  Sums
    combine before their shuffle and adaptive execution splits joins on hubs.
    """
    links = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = state
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            links.select(F.col("b").alias("u"), F.col("a").alias("v")))
        # Large star: a node's greater neighbours move to the least node around it.
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        lower = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        # Small star: a node and its lesser neighbours move to the least of them.
        least = lower.groupBy("u").agg(F.min("v").alias("m"))
        links = stored(lower.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
                       .union(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
                       .where("a <> b").distinct(), "edges")
