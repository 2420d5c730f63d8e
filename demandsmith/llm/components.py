"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsmith.llm.storage import stored


def _toward_minimum(edges: DataFrame, larger: bool) -> DataFrame:
    """Relinks each node's neighbours to the smallest node among them.

    ``larger``: only neighbours above the node move; otherwise only those below it, and the node.
    """
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    seen = both if larger else both.where("b < a")
    least = seen.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = (both.where("b > a") if larger else seen).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        moved = moved.union(least)
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach.

    ``edges``: two columns of longs, one row per link, in any order and direction; repeated links,
    links with nulls and links of a node to itself are harmless. Returns (node, root); nodes
    without a link to another node are absent. Each round stores its links, so that lineage stays short.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        links = stored(_toward_minimum(_toward_minimum(links, True), False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
        state = now
