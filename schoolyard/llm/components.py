"""Connected components of an edge list by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) for all nodes of the columns ``a`` and ``b``.

    Each step links every node's larger, then its smaller neighbours to its smallest one,
    which keeps the components and shortens the paths. It ends, after about log n steps,
    when every node hangs from the smallest node of its component.
    """
    links = edges.select("a", "b").where("a != b").distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = larger.distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("m"))
        smaller = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        links = smaller.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
