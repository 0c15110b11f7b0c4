"""Vector codes against the same rounds with every distance computed."""

from __future__ import annotations

import numpy as np
import pytest

from flowsentry.llm.vector_codes import compress_vectors, distances, far_apart, nearest_entries


def plain_codes(vectors, parts, rounds, entries=16):
    """Codes, errors and codebooks of vectors in vec_id order."""
    whole = np.floor(np.array(vectors) * 4096).astype(np.int64)
    whole = whole.reshape(len(whole), parts, -1)
    books = whole[:entries].swapaxes(0, 1).copy()
    for step in range(rounds + 1):
        apart = ((whole[:, :, None] - books[None]) ** 2).sum(3)
        codes = apart.argmin(2)
        if step < rounds:
            for p in range(parts):
                for e in set(codes[:, p].tolist()):
                    own = whole[codes[:, p] == e, p]
                    books[p, e] = [sum(c) // len(own) for c in own.T.tolist()]
    return ["".join(f"{c:02x}" for c in row) for row in codes], apart.min(2).sum(1).tolist(), books


def test_pruning_keeps_the_nearest_and_the_first_of_ties():
    draw = np.random.default_rng(1)
    entries = draw.integers(-9, 9, (16, 3))
    entries[9] = entries[4]
    parts = draw.integers(-12, 12, (5000, 3))
    pivots = far_apart(entries, 4)
    found, best = nearest_entries(parts, distances(parts, pivots).astype(np.float32), pivots, entries)
    apart = ((parts[:, None] - entries) ** 2).sum(2)
    assert (found == apart.argmin(1)).all() and (best == apart.min(1)).all()


@pytest.mark.parametrize("n", [700, 5])
def test_codes(spark, n):
    draw = np.random.default_rng(n)
    vectors = (draw.normal(size=(n, 16)) / 4).astype(np.float32)
    vectors[n // 2:n // 2 + n // 4] = vectors[1]
    odd = [(9000, None, 1), (9001, [None] * 16, 1), (9002, [float("nan")] * 16, None), (9003, [1.0], 2), (9004, [], 2), (9005, [float("inf")] * 16, 2), (9006, [1e30] * 16, 2)]
    df = spark.createDataFrame([(i, v.tolist(), i % 3 or None) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>, label int").repartition(5)
    codes, books = compress_vectors(df)
    want, errors, wanted_books = plain_codes(vectors, 8, 6)
    assert {r.vec_id: (r.label, r.code, r.error) for r in codes.collect()} == {i: (i % 3 or None, c, e) for i, (c, e) in enumerate(zip(want, errors))}
    assert (books == wanted_books).all()


def test_no_vectors(spark):
    df = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    codes, books = compress_vectors(df)
    assert codes.count() == 0 and books.size == 0
