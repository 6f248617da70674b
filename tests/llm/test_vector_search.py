"""Nearest vectors against brute force, on vectors made up for the test."""

from __future__ import annotations

import numpy as np

from kestrel.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, query_id, k):
    query = next(v for i, v in rows if i == query_id)
    scores = sorted((-float(np.dot(np.float64(v), np.float64(query))), i) for i, v in set(
        (i, tuple(v)) for i, v in rows) if i != query_id)
    return [i for _, i in scores[:k]]


def search(spark, rows, k=5):
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    got = {}
    for r in vector_search.nearest_vectors(table, table.filter("vec_id % 20 = 0"), k).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    return got


def test_finds_nearly_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 300)
    rng = np.random.default_rng(1)
    hubs = rng.normal(size=(30, 24))
    usable = [(i, (hubs[i % 30] + rng.normal(size=24) * 0.4).astype(np.float32).tolist()) for i in range(1000)]
    # A long vector that a third of the rows share, one of them repeated.
    usable[0] = (0, [3 * x for x in usable[0][1]])
    usable += [(i, usable[0][1]) for i in range(1000, 1500)] + [usable[0]]
    odd = [(1500, None), (1520, [0.0] * 24), (1540, [float("nan")] * 24), (1560, [None] * 24), (1580, [1.0, 2.0]),
           (1600, [float("inf")] * 24), (1620, [])]
    got = search(spark, usable + odd)
    assert sorted(got) == list(range(0, 1500, 20))
    assert all(sorted(found) == [1, 2, 3, 4, 5] for found in got.values())
    hits = [len({i for i, _ in found.values()} & set(brute_force(usable, q, 5))) for q, found in got.items()]
    assert np.mean(hits) >= 0.9 * 5
    # All rows that share the vector tie, so the smallest ids win.
    assert [got[1200][r][0] for r in range(1, 6)] == [0, 1000, 1001, 1002, 1003]


def test_few_rows_are_all_found(spark):
    rows = [(0, [1.0, 0.0]), (1, [-3.0, 0.5]), (2, [0.0, -1.0]), (20, [0.5, 0.5])]
    got = search(spark, rows)
    assert [got[0][r][0] for r in sorted(got[0])] == [20, 2, 1]
    assert got[0][1][1] == 0.5 and len(got[20]) == 3
    assert search(spark, rows[:1]) == {} and search(spark, []) == {}
