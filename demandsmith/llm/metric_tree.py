"""Exact search for the vectors with the highest inner products, through M-trees.

An M-tree keeps vectors in pages. Each node has a pivot, which is one of the vectors below it, the radius around the pivot that covers all of them,
and the distance from its pivot to its parent's. A search follows the node that may hold the nearest vector first. By the triangle inequality the stored
distances rule out nodes and vectors before any distance to them is computed.

An inner product is no distance, but it orders vectors as one does: with one more component, which gives all vectors the length of the
longest, the highest inner product with a query belongs to the nearest vector. Distances only rule out what can't
be among the results; the scores are inner products of whole numbers and exact.

The table is kept as a forest of trees of bounded size. A task takes a block of queries and reads the trees one by one; the best scores so far
limit the search in the next tree.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsmith.llm.storage import open_store
from demandsmith.llm.vectors import matrix, whole_vectors
from demandsmith.session import fresh_folder, ship_package

#: Vectors in a page, nodes below a node, vectors in a tree, and queries that one task answers.
PAGE, FANOUT, TREE, QUERIES = 128, 16, 1 << 15, 2_048


def _by_nearness(points: np.ndarray) -> np.ndarray:
    """An order of the rows in which every page, and every node's pages, hold rows that lie close together.

    Rows are halved again and again, at the middle of the line between two that lie far apart.
    """
    order, todo = np.arange(len(points)), [(0, len(points))]
    while todo:
        a, b = todo.pop()
        if b - a <= PAGE:
            continue
        part = points[order[a:b]]
        one = part[np.argmax(((part - part[0]) ** 2).sum(1))]
        other = part[np.argmax(((part - one) ** 2).sum(1))]
        order[a:b] = order[a:b][np.argsort(part @ (other - one), kind="stable")]
        # Halves end where a page ends and, while there are several, where a node of pages ends.
        unit = PAGE * FANOUT if b - a > PAGE * FANOUT else PAGE
        middle = a + ceil((b - a) / unit) // 2 * unit
        todo += [(a, middle), (middle, b)]
    return order


@dataclass
class Level:
    """Nodes of one level: the rows of their pivots, their covering radii, and the distances of all members (vectors or lower pivots) to their node's pivot."""

    pivots: np.ndarray
    radii: np.ndarray
    to_pivot: np.ndarray


class Tree:
    """An M-tree over ``vectors`` (whole numbers); ``length2`` is the square of the length that all of them are given.

    ``levels`` go from the pages up to the root. Node k of a level has the nodes (or vectors) from k times the fan-out (or the page size) on below it.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length2: float):
        points = np.c_[vectors, np.sqrt(np.maximum(0, length2 - (vectors.astype(float) ** 2).sum(1)))]
        order = _by_nearness(points)
        self.ids, self.vectors, points = ids[order], vectors[order].astype(float), points[order]
        self.levels: list[Level] = []
        members, step, span = np.arange(len(points)), PAGE, PAGE
        while not self.levels or len(members) > 1:
            pivots, radii, to_pivot = [], [], []
            for start in range(0, len(members), step):
                mine = members[start:start + step]
                under = points[len(pivots) * span:(len(pivots) + 1) * span]
                pivot = mine[np.argmin(((points[mine] - under.mean(0)) ** 2).sum(1))]
                to_pivot.append(np.sqrt(((points[mine] - points[pivot]) ** 2).sum(1)))
                radii.append(np.sqrt(((under - points[pivot]) ** 2).sum(1).max()))
                pivots.append(pivot)
            self.levels.append(Level(np.array(pivots), np.array(radii), np.concatenate(to_pivot)))
            members, step, span = self.levels[-1].pivots, FANOUT, span * FANOUT

    def search(self, query: np.ndarray, own: int, k: int, length2: float, best: list[tuple[int, int]]) -> None:
        """Puts the vectors with the highest scores into ``best``, a heap of at most ``k`` pairs (score, -id); ``own`` is passed over."""
        length = np.sqrt(length2)
        scale = length / max(1e-9, np.sqrt(query @ query))
        slack = 1e-6 * (1 + length)

        def away(rows: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(0, 2 * length2 - 2 * scale * (self.vectors[rows] @ query)))

        def limit() -> float:
            """Nothing further away than this can be among the results."""
            return np.inf if len(best) < k else np.sqrt(max(0.0, 2 * length2 - 2 * scale * best[0][0])) + slack

        top = len(self.levels) - 1
        gap = float(away(self.levels[top].pivots)[0])
        waiting = [(gap - self.levels[top].radii[0], top, 0, gap)]
        while waiting:
            least, level, node, gap = heapq.heappop(waiting)
            if least > limit():
                return
            step = FANOUT if level else PAGE
            near = np.abs(gap - self.levels[level].to_pivot[node * step:(node + 1) * step])
            if level:
                under = self.levels[level - 1]
                kept = node * step + np.flatnonzero(near - under.radii[node * step:(node + 1) * step] <= limit())
                for child, far in zip(kept.tolist(), away(under.pivots[kept]).tolist()):
                    heapq.heappush(waiting, (far - under.radii[child], level - 1, child, far))
                continue
            rows = node * step + np.flatnonzero(near <= limit())
            scores = self.vectors[rows] @ query
            if len(best) == k:
                good = scores >= best[0][0]
                rows, scores = rows[good], scores[good]
            for row, score in zip(self.ids[rows].tolist(), scores.tolist()):
                if row != own:
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (int(score), -row))


FOREST = "ids binary, vectors binary, levels array<struct<pivots:binary,radii:binary,to_pivot:binary>>"


def _stored_tree(tree: Tree) -> pa.RecordBatch:
    levels = [{"pivots": x.pivots.astype("<i8").tobytes(), "radii": x.radii.tobytes(), "to_pivot": x.to_pivot.tobytes()} for x in tree.levels]
    kind = pa.list_(pa.struct([("pivots", pa.binary()), ("radii", pa.binary()), ("to_pivot", pa.binary())]))
    return pa.record_batch([pa.array([tree.ids.astype("<i8").tobytes()]), pa.array([tree.vectors.astype("<i4").tobytes()]), pa.array([levels], kind)], ["ids", "vectors", "levels"])


def _loaded_tree(row: dict) -> Tree:
    tree = Tree.__new__(Tree)
    tree.ids = np.frombuffer(row["ids"], "<i8")
    tree.vectors = np.frombuffer(row["vectors"], "<i4").reshape(len(tree.ids), -1).astype(float)
    tree.levels = [Level(np.frombuffer(x["pivots"], "<i8"), np.frombuffer(x["radii"]), np.frombuffer(x["to_pivot"])) for x in row["levels"]]
    return tree


def _trees(folder: str) -> Iterator[Tree]:
    """All trees of a stored forest, one at a time."""
    store, base = open_store(folder)
    for file in store.get_file_info(fs.FileSelector(base)):
        if file.path.endswith(".parquet"):
            with store.open_input_file(file.path) as opened:
                for batch in pq.ParquetFile(opened).iter_batches(batch_size=1):
                    yield from map(_loaded_tree, batch.to_pylist())


def highest_products(rows: DataFrame, queries: DataFrame, k: int, dims: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner products for each query: (query_id, rank from 1, id, score).

    ``queries`` has the same columns as ``rows``. Both are used in whole components, and only where usable (see ``whole_vectors``). Rows with the
    query's id are passed over; ties go to the smaller id. A query gets fewer rows if there are fewer, and repeated queries each get their own.
    """
    spark = rows.sparkSession
    ship_package(spark)
    given, asked = (whole_vectors(x, id_col, vector_col, dims) for x in (rows, queries))
    square = F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + x * x)
    count, longest = given.agg(F.count("*"), F.max(square)).first()
    number = asked.count()

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column("id").to_numpy(), matrix(b.column("v"), dims)) for b in batches if b.num_rows]
        if held:
            ids, vectors = (np.concatenate(x) for x in zip(*held))
            for start in range(0, len(ids), TREE):
                yield _stored_tree(Tree(ids[start:start + TREE], vectors[start:start + TREE], float(longest)))

    folder = fresh_folder(spark, "metric-trees")
    # Rows are dealt out evenly and not by a key, so trees are equally large whatever the ids are.
    given.repartition(max(1, ceil(count / TREE))).mapInArrow(plant, FOREST).write.parquet(folder)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(i, q) for b in batches for i, q in zip(b.column("id").to_pylist(), matrix(b.column("v"), dims).astype(float))]
        best: list[list[tuple[int, int]]] = [[] for _ in held]
        for tree in _trees(folder) if held else ():
            for (own, query), found in zip(held, best):
                tree.search(query, own, k, float(longest), found)
        out = [(own, rank, -i, score) for (own, _), found in zip(held, best) for rank, (score, i) in enumerate(sorted(found, reverse=True), 1)]
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 4, kinds)], ["query_id", "rank", "id", "score"])

    tasks = max(ceil(number / QUERIES), min(number, spark.sparkContext.defaultParallelism), 1)
    return asked.repartition(tasks).mapInArrow(answer, "query_id long, rank int, id long, score long")
