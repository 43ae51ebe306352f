"""Clusters against plain Lloyd rounds in whole numbers; how far the bounds spare comparisons."""

import hashlib
import math
import random

import numpy as np
import pytest

from bokslut.llm.clusters import clusters, may_change, squared_distances

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def lloyd(rows, k, rounds, size, scale, seed):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)[:k]
    centroids = [v for _, v in start]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for n in range(len(centroids)):
            members = [v for (_, v), c in zip(kept, own) if c == n]
            if members:
                centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    return sorted(((i, *reversed(nearest(v))) for i, v in kept), key=str), centroids


@pytest.mark.parametrize("size, k, scale", [(4, 8, 1024), (3, 5, 2), (2, 40, 1000)])
def test_same_clusters_as_plain_rounds(spark, size, k, scale):
    rng = random.Random(size)
    middles = [[rng.uniform(-2, 2) for _ in range(size)] for _ in range(6)]
    rows = [(i, [rng.gauss(m, 0.4) for m in middles[i % 5]], "x") for i in range(300)]
    rows += [(900 + i, [0.5] * size, "copy") for i in range(60)] + [(None, [0.25] * size, None)]
    rows += [(1000, None, ""), (1001, [], ""), (1002, [1.0] * (size + 1), ""), (1003, [None] + [1.0] * (size - 1), ""),
             (1004, [float("nan")] * size, ""), (1005, [float("inf")] * size, ""), (1006, [9000.0] * size, "far off")]
    vectors, places = clusters(spark.createDataFrame(rows, SCHEMA).repartition(5), k=k, rounds=6, size=size, scale=scale)
    expected, centroids = lloyd(rows, k, 6, size, scale, 3)
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in vectors.collect()), key=str) == expected
    found = {r.cluster: r for r in places.collect()}
    assert [found[n].centroid for n in range(len(centroids))] == centroids
    assert [found[n].inertia for n in range(len(centroids))] == [
        sum(d for _, c, d in expected if c == n) for n in range(len(centroids))]


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(7, [1.0, 2.0], "only"), (7, [1.0, 2.0], "only")]])
def test_few_or_no_vectors(spark, rows):
    vectors, places = clusters(spark.createDataFrame(rows, SCHEMA), size=2)
    assert {(r.vec_id, r.distance) for r in vectors.collect()} == ({(7, 0)} if len(rows) == 2 else set())
    assert places.count() == len(rows) * (len(rows) == 2)


def test_bounds_settle_most_vectors_and_miss_none():
    rng = np.random.default_rng(1)
    middles = rng.integers(-5000, 5000, (6, 16))
    vectors = middles[rng.integers(0, 6, 3000)] + rng.integers(-900, 900, (3000, 16))
    history = np.cumsum(np.stack([middles, *rng.integers(-60, 60, (5, 6, 16))]), axis=0)
    first, last = (squared_distances(vectors, c) for c in (history[0], history[-1]))
    changed = may_change(first.argmin(axis=1), np.zeros(3000, np.int16), np.sqrt(first).astype(np.float32), history)
    assert not (~changed & (first.argmin(axis=1) != last.argmin(axis=1))).any()
    assert changed.mean() < 0.2
