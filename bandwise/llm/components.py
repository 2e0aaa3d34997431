"""Connected components of a link table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwise.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns ``a``, ``b``) to the smallest node it can reach.

    Returns ``node`` and ``root``, one row per node. Each pass ties every node's larger
    neighbours, then its smaller ones, to its smallest neighbour. Passes repeat until nothing
    changes; their number grows with the logarithm of the longest chain. Minima are combined
    before each shuffle, so a node with very many links is no hot spot. The joins are merge joins:
    a broadcast would gather each pass's nodes on the driver, where earlier ones may still be held.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least.hint("merge"), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        links = stored(small.where("a <> b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
