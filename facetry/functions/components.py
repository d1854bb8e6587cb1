"""Connected components of a large graph by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.functions.storage import materialise


def _to_smallest(pairs: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours of each node (or only the larger ones) to the smallest node around it."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    linked = pairs.join(least, "a")
    if keep_larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
    own = least.where("a > m").select("a", F.col("m").alias("b"))
    return linked.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(own).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (columns ``a``, ``b``); a component is its smallest node.

    Each round links the neighbours of a node to the smallest of them, first the larger ones, then the smaller ones,
    until every node is linked to the smallest of its component alone. The number of rounds grows with the logarithm
    of the longest chain. Every round is written to the shared folder; only two numbers per round reach the driver.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = materialise(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen = state
        both = links.union(links.select("b", "a"))
        links = materialise(_to_smallest(_to_smallest(both, keep_larger=True), keep_larger=False), "links")
