"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ravelin.session import scratch_root


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of `links` (a, b: long) the smallest node that it is connected with: node, component.

    Each round turns neighbourhoods into stars around their smallest node, first among larger and then
    among smaller neighbours, until nothing changes; the number of rounds grows with the logarithm of the
    longest chain. Neighbours are only ever aggregated to their minimum, so a node with very many links
    needs no room in one task. Links with a null end and loops are ignored. Rounds are cut off by
    checkpoints in the session's shared folder.
    """
    scratch_root(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        # Every node's larger neighbours move to the smallest node near it.
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Then its smaller neighbours, and the node itself.
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        edges = small.checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
