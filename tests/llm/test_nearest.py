"""Nearest neighbours against brute force, with odd vectors among them."""

from __future__ import annotations

import numpy as np

from flowsentry.llm.nearest import nearest_neighbours


def test_neighbours(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(3000, 12)) * draw.uniform(0.5, 2, (3000, 1))
    vectors[100:140] = vectors[60]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] * 12), (5003, [None] * 12), (5004, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(df, df.where("vec_id % 50 = 10 or vec_id >= 5000")).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    hits = 0
    for q in range(10, 3000, 50):
        scores = (vectors * vectors[q]).sum(1)
        scores[q] = -np.inf
        want = np.lexsort((np.arange(3000), -scores))[:20]
        assert [rank for rank, _ in sorted(found[q])] == list(range(1, 21))
        hits += len({v for _, v in found[q]} & set(want.tolist()))
    assert hits >= 0.9 * 20 * len(found) and len(found) == 60


def test_few_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.0]), (3, [0.5, 0.0])], "vec_id long, embedding array<double>")
    rows = sorted(map(tuple, nearest_neighbours(df, df.where("vec_id = 1")).collect()))
    assert rows == [(1, 1, 2, 0.5), (1, 2, 3, 0.5)]
    assert nearest_neighbours(df.limit(0), df).count() == 0
