"""Vector codes, highest inner products and clusters against plain versions, on made-up vectors."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandsmith.llm import centroids, metric_tree, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, id string, v int"
DIMS = 8


def table(spark, extra=()):
    """Clusters, equal vectors and vectors that can't be used; some columns have the names that the operators use inside."""
    draw = np.random.default_rng(3)
    rows = [(i, (draw.normal(0, 0.1, DIMS) + i % 5).tolist(), i % 3 or None, "x", 1) for i in range(400)]
    rows += [(i, [0.25] * DIMS, 1, None, None) for i in range(400, 600)]
    odd = [(600, None), (601, [None] + [0.0] * 7), (602, [math.nan] * DIMS), (603, [math.inf] * DIMS), (604, [1.0] * 7), (None, [0.0] * DIMS), (605, [])]
    return spark.createDataFrame([*rows, *((i, v, 1, "x", 1) for i, v in odd), *extra], SCHEMA).repartition(5)


def whole(df):
    good = [(r.vec_id, np.floor(np.array(r.embedding) * 256).astype(int)) for r in df.collect() if r.vec_id is not None and r.embedding is not None
            and len(r.embedding) == DIMS and all(x is not None and math.isfinite(x) for x in r.embedding)]
    good.sort(key=lambda r: (r[0], r[1].tolist()))
    return [i for i, _ in good], np.array([v for _, v in good])


def nearest(points, centres):
    gaps = ((points[:, None] - centres[None]) ** 2).sum(2)
    return gaps.argmin(1), gaps.min(1)


@pytest.mark.parametrize("size", [1, 2, 64])
def test_equal_average_search_finds_the_first_of_the_nearest(size):
    draw = np.random.default_rng(size)
    parts, entries = draw.integers(-9, 9, (3000, 4)), draw.integers(-9, 9, (size, 4))
    for found, expected in zip(vector_codes.nearest_entries(parts, entries), nearest(parts, entries)):
        assert found.tolist() == expected.tolist()


def test_codes_equal_those_of_a_plain_version(spark):
    rows = table(spark)
    ids, points = whole(rows)
    cut = points.reshape(len(points), 4, 2)
    books = cut[:16].transpose(1, 0, 2).copy()
    for _ in range(2):
        for p, book in enumerate(books):
            given = nearest(cut[:, p], book)[0]
            for e in set(given):
                book[e] = cut[given == e, p].sum(0) // (given == e).sum()
    found = vector_codes.train(rows, DIMS, parts=4, entries=16, rounds=2)
    assert found.entries.tolist() == books.tolist()
    assert found.sha256() == hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    last = [nearest(cut[:, p], book) for p, book in enumerate(books)]
    expected = [(i, "".join(f"{n[k]:02x}" for n, _ in last), sum(d[k] for _, d in last)) for k, i in enumerate(ids)]
    assert sorted(map(tuple, vector_codes.encode(rows, found).collect())) == expected


def test_highest_products_equal_those_of_all_pairs(spark, monkeypatch):
    # Small pages, so that trees have three levels; trees are planted in this process.
    for name, size in (("PAGE", 4), ("FANOUT", 3)):
        monkeypatch.setattr(metric_tree, name, size)
    ids, points = whole(table(spark))
    longest = float((points**2).sum(1).max())
    order = np.random.default_rng(1).permutation(len(ids))
    trees = [metric_tree.Tree(np.array(ids)[part], points[part], longest) for part in np.array_split(order, 3)]
    assert len(trees[0].levels) >= 3
    for own, query in [*zip(ids, points)][::7]:
        best = []
        for tree in trees:
            tree.search(query.astype(float), own, 5, longest, best)
        assert sorted(best, reverse=True) == sorted(((int(p @ query), -i) for i, p in zip(ids, points) if i != own), reverse=True)[:5]


def test_a_search_passes_over_distant_pages():
    draw = np.random.default_rng(5)
    points = np.concatenate([draw.integers(-9, 9, (metric_tree.PAGE, DIMS)) + 900 * np.eye(DIMS, dtype=int)[k] for k in range(DIMS)])
    longest = float((points**2).sum(1).max())
    tree, best = metric_tree.Tree(np.arange(len(points)), points, longest), []
    seen = []
    ids = tree.ids
    tree.ids = type("Counted", (), {"__getitem__": lambda self, rows: (seen.append(len(rows)), ids[rows])[1]})()
    tree.search(points[5].astype(float), 5, 5, longest, best)
    assert len(best) == 5 and sum(seen) < 2 * metric_tree.PAGE


def test_highest_products_of_a_table(spark):
    rows = table(spark, [(7, [0.5] * DIMS, 1, "x", 1)])
    ids, points = whole(rows)
    expected = []
    for own, query in zip(ids, points):
        if own % 50 == 7:
            found = sorted(((-int(p @ query), i) for i, p in zip(ids, points) if i != own))[:5]
            expected += [(own, rank, i, -score) for rank, (score, i) in enumerate(found, 1)]
    found = metric_tree.highest_products(rows, rows.where("vec_id % 50 = 7"), 5, DIMS)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_clusters_equal_those_of_a_plain_version(spark):
    rows = table(spark)
    ids, points = whole(rows)
    first = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"2:{ids[k]}".encode()).hexdigest())[:12]
    middles = points[first].copy()
    for _ in range(3):
        given = nearest(points, middles)[0]
        for c in set(given):
            middles[c] = points[given == c].sum(0) // (given == c).sum()
    found, centres = centroids.cluster(rows, DIMS, clusters=12, rounds=3)
    assert centres == middles.tolist()
    assert sorted(map(tuple, found.collect())) == [(i, *map(int, x)) for i, *x in zip(ids, *nearest(points, middles))]


def test_tables_without_usable_vectors(spark):
    for rows in (table(spark).limit(0), table(spark).where("vec_id >= 600")):
        assert vector_codes.encode(rows, vector_codes.train(rows, DIMS, 4)).count() == 0
        assert metric_tree.highest_products(rows, rows, 5, DIMS).count() == 0
        found, centres = centroids.cluster(rows, DIMS)
        assert found.count() == 0 and centres == []


def test_fewer_vectors_than_asked_for(spark):
    rows = table(spark).where(F.col("vec_id").isin(1, 2, 600))
    assert sorted(map(tuple, metric_tree.highest_products(rows, rows, 5, DIMS).select("query_id", "rank", "id").collect())) == [(1, 1, 2), (2, 1, 1)]
    assert vector_codes.encode(rows, vector_codes.train(rows, DIMS, 4)).where("error = 0").count() == 2
    assert centroids.cluster(rows, DIMS)[0].where("distance = 0").count() == 2
