"""Vector operators against brute force, with ties, repeated rows and unusable vectors."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from touchcredit.llm import centroids, codes
from touchcredit.llm.vectors import is_usable

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _rows(n: int, size: int, seed: int, spread: int = 3):
    """Vectors of few different components, so many distances tie."""
    pick = random.Random(seed)
    return [(i, [pick.randint(-spread, spread) / 1024 for _ in range(size)], pick.choice([1, 2, None]), "x") for i in range(n)]


ODD = [(1000, None, 1, None), (1001, [0.0] * 3, None, None), (1002, [float("nan")] * 4, 1, None), (1003, [None, 0.0, 0.0, 0.0], 1, None), (1004, [float("inf")] * 4, 1, None)]


def _integers(rows):
    return np.floor(np.array([r[1] for r in rows], np.float64) * 1024).astype(np.int64)


@pytest.mark.parametrize("n,k,seed", [(300, 8, 1), (300, 20, 2), (5, 8, 3), (40, 1, 4)])
def test_clusters_equal_brute_force(spark, n, k, seed):
    rows = _rows(n, 4, seed)
    rows += rows[:3]
    points = _integers(rows)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"s:{rows[i][0]}".encode()).hexdigest())
    means = points[order[:k]].copy()
    for turn in range(6):
        squares = ((points[:, None] - means[None]) ** 2).sum(axis=2)
        nearest = squares.argmin(axis=1)
        if turn < 5:
            for c in set(nearest.tolist()):
                means[c] = points[nearest == c].sum(axis=0) // (nearest == c).sum()
    found, final = centroids.clustered(spark, spark.createDataFrame(rows + ODD, SCHEMA), size=4, k=k, rounds=5, salt="s")
    want = sorted((r[0], int(c), int(s[c])) for r, c, s in zip(rows, nearest, squares))
    assert sorted(map(tuple, found.collect())) == want
    assert (final == means).all()


def test_no_vectors_make_no_clusters(spark):
    found, final = centroids.clustered(spark, spark.createDataFrame(ODD, SCHEMA), size=4, k=8, rounds=2, salt="s")
    assert found.collect() == [] and len(final) == 0


@pytest.mark.parametrize("spread", [2, 400])
def test_equal_average_search_equals_brute_force(spread):
    pick = np.random.default_rng(spread)
    parts, entries = pick.integers(-spread, spread, (700, 5)), pick.integers(-spread, spread, (90, 5))
    entries[40:50] = entries[:10]
    squares = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    index, best = codes.nearest_entries(parts, entries)
    assert (index == squares.argmin(axis=1)).all() and (best == squares.min(axis=1)).all()


def test_codes_stand_for_their_entries(spark):
    rows = _rows(200, 8, 5, spread=500)
    vectors = spark.createDataFrame(rows + [(1000, None, 1, None)], SCHEMA)
    vectors = vectors.where(is_usable(vectors.embedding))
    books = codes.trained_codebooks(vectors, n_parts=4, n_entries=16, rounds=3)
    encoded = codes.encode(vectors, books)
    assert encoded.columns == ["vec_id", "label", "code", "error"]
    points = dict(zip([r[0] for r in rows], _integers(rows)))
    for r in encoded.collect():
        stands_for = np.concatenate([books[p][b] for p, b in enumerate(bytes.fromhex(r.code))])
        assert ((points[r.vec_id] - stands_for) ** 2).sum() == r.error
    assert codes.trained_codebooks(vectors.limit(0), 4, 16, 3).size == 0
