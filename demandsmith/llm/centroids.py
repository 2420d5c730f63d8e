"""Clusters of vectors around centroids, in Spark's own expressions.

Centroids are literal arrays in the plan: no vector leaves the JVM. ``zip_with`` and ``aggregate`` give the squared distance to a centroid, and the
least pair of distance and number is the nearest one. New centroids are column sums by cluster, which Spark combines before it shuffles.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsmith.llm.storage import stored
from demandsmith.llm.vectors import whole_vectors


def _product(one: Column, other: Column) -> Column:
    return F.aggregate(F.zip_with(one, other, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)


def _nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """Struct (excess, cluster) of the nearest centroid, the smaller number on ties.

    The squared distance of x and c is x·x + c·c - 2 x·c. ``excess`` leaves out x·x, which is the same for all centroids.
    """
    # A NumPy array becomes one literal; a list would become an expression for every component.
    table = F.array(*(F.struct(F.lit(np.array(c, np.int64)).alias("at"), F.lit(sum(x * x for x in c)).cast("long").alias("square")) for c in centroids))
    return F.array_min(F.transform(table, lambda c, number: F.struct((c["square"] - 2 * _product(vector, c["at"])).alias("excess"), number.alias("cluster"))))


def checksum(centroid: list[int]) -> str:
    """SHA-256 of the components as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()


def assign(whole: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``id``, number of the nearest centroid (``cluster``) and squared ``distance`` for each row of a stored table of whole vectors; no rows without centroids."""
    if not centroids:
        return whole.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0)
    near = whole.select("id", _product(F.col("v"), F.col("v")).alias("square"), _nearest(F.col("v"), centroids).alias("near"))
    return near.select("id", "near.cluster", (F.col("square") + F.col("near.excess")).alias("distance"))


def cluster(rows: DataFrame, dims: int, clusters: int = 40, rounds: int = 5, seed: int = 2, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """Clusters all usable vectors (see ``whole_vectors``): the rows of ``assign``, and the centroids.

    Centroids start as the vectors that a hash of seed and id chooses (all, if there are fewer than ``clusters``). A round gives every vector to
    its nearest centroid and moves each centroid to its vectors' mean, rounded down; centroids without vectors stay. The driver holds
    the centroids alone. Of vectors with equal ids, the one with the smaller components comes first, and each gets a row.
    """
    # Stored, as Spark would otherwise work out the whole components anew for every centroid.
    whole = stored(whole_vectors(rows, id_col, vector_col, dims), "whole-vectors")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = [list(r.v) for r in whole.orderBy(place, "v").limit(clusters).collect()]
    for _ in range(rounds if centroids else 0):
        given = whole.select("v", _nearest(F.col("v"), centroids)["cluster"].alias("cluster"))
        sums = given.groupBy("cluster").agg(F.count("*").alias("n"), *(F.sum(F.col("v")[k]).alias(f"c{k}") for k in range(dims)))
        for number, n, *total in sums.collect():
            centroids[number] = [c // n for c in total]
    return assign(whole, centroids), centroids
