"""Clusters equal those of a plain reading of the rules with Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from featherlens.llm.clusters import Search, cluster_vectors

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, second string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_clusters(rows, k, rounds, dims):
    kept = [
        (i, [math.floor(64 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda r: (r[0] is None, sha(f"1:{r[0]}"), r[1]))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for c, own in groups.items():
            centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, nearest(v)[1], nearest(v)[0]) for i, v in kept]
    sums = {}
    for _, c, d in found:
        sums[c] = sums.get(c, 0) + d
    digests = [sha(",".join(map(str, c))) for c in centroids]
    return sorted(((i, c, d, sums[c], sum(sums.values()), digests[c]) for i, c, d in found), key=str)


def made_up_vectors(n, dims, seed, spread):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(9, dims))
    return [
        (i, [float(x) for x in (centers[i % 9] + spread * rng.normal(size=dims)).astype(np.float32)]) for i in range(n)
    ]


def check(spark, rows, dims, k=16, rounds=3):
    df = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA).repartition(3)
    got = sorted((tuple(r) for r in cluster_vectors(df, k, rounds, dims).collect()), key=str)
    assert got == plain_clusters(rows, k, rounds, dims)
    return got


def test_clusters_equal_plain_ones(spark):
    check(spark, made_up_vectors(700, 64, 1, 0.3), 64)
    check(spark, made_up_vectors(600, 8, 2, 1.0), 8, rounds=6)


def test_ties_and_copies(spark):
    grid = [(i, [float(x) / 64 for x in divmod(i * 7 % 36, 6)]) for i in range(300)]
    got = check(spark, grid, 2)
    assert len({r[1] for r in got}) < 17
    check(spark, [(i, [0.5, -0.5]) for i in range(50)], 2)


def test_odd_vectors(spark):
    good = made_up_vectors(5, 4, 3, 1.0)
    odd = [(10, None), (11, []), (12, [1.0, None, 1.0, 1.0]), (13, [float("nan")] * 4), (14, [float("inf")] * 4)]
    odd += [(15, [1.0] * 5), (None, [0.1, 0.2, 0.3, 0.4]), good[0], (4, [9.0, 9.0, 9.0, 9.0])]
    assert len(check(spark, good + odd, 4)) == 8
    assert check(spark, odd[:6], 4) == []
    assert check(spark, [], 4) == []


def test_search_equals_a_full_one():
    """Bounds and balls change nothing in the result of a search, whatever is remembered."""
    rng = random.Random(4)
    centroids = np.array([[rng.randint(0, 9), rng.randint(0, 9)] for _ in range(12)])
    vectors = np.array([[x, y] for x in range(10) for y in range(10)])
    cluster = np.array([rng.randrange(12) for _ in vectors], np.int32)
    second = np.array([rng.randrange(12) for _ in vectors], np.int32)
    upper, lower = np.full(100, np.inf), np.zeros(100)
    Search.over(centroids).update(vectors, cluster, second, upper, lower)
    squared = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    assert (cluster == squared.argmin(1)).all()
    assert np.allclose(lower, np.sqrt(np.sort(squared, 1)[:, 1]))
