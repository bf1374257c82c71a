"""Clusters against rounds that measure every distance."""

import hashlib
import math
import random

import numpy as np
import pytest

from taskspark.llm import clusters

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def expected(rows, size, count, rounds):
    kept = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows
            if v is not None and len(v) == size and all(x is not None and abs(x) < clusters.MAX_VALUE for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:count]
    centroids = [kept[i] for i in first]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((far(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for v in kept.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(x) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    placed = {i: nearest(v) for i, v in kept.items()}
    inertia = {}
    for d, n in placed.values():
        inertia[n] = inertia.get(n, 0) + d
    name = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, n, d, inertia[n], sum(inertia.values()), name[n]) for i, (d, n) in placed.items()}


@pytest.mark.parametrize("count,rounds,spread", [(8, 10, 0.3), (5, 4, 0.01), (3, 0, 1.0)])
def test_clusters(spark, count, rounds, spread):
    """Vectors around a few centres, many of them equal, and odd ones."""
    rng = np.random.default_rng(count)
    near = np.round(rng.standard_normal((6, 4))[rng.integers(0, 6, 700)] + spread * rng.standard_normal((700, 4)), 2)
    rows = [(i, v, "x") for i, v in enumerate(near.astype(np.float32).tolist())]
    rows += [(i + 1000, rows[i][1], "x") for i in range(50)]
    rows += [(2000, None, "x"), (2001, [], "x"), (2002, [1.0, 2.0], "x"), (2003, [1.0, None, 2.0, 3.0], "x"),
             (2004, [math.nan] * 4, "x"), (2005, [math.inf, 0.0, 0.0, 0.0], "x"), (2006, [0.0] * 4, "x"), (2007, [1e30] * 4, "x"),
             (2008, [100_000.0, 0.0, 0.0, -100_000.0], "x")]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = clusters.cluster_vectors(vectors, size=4, clusters=count, rounds=rounds)
    assert {tuple(r) for r in found.collect()} == expected(rows, 4, count, rounds)


def test_few_vectors_and_empty_tables(spark):
    vectors = spark.createDataFrame([(1, [0.5], "x"), (2, [0.25], "x")], SCHEMA)
    assert {(r.vec_id, r.distance) for r in clusters.cluster_vectors(vectors, size=1).collect()} == {(1, 0), (2, 0)}
    assert clusters.cluster_vectors(vectors.limit(0)).count() == 0


def test_most_distances_are_not_measured():
    """Settled vectors are measured against their own centroid only."""
    rng, now = np.random.default_rng(1), np.array([[0, 0], [10_000, 0], [0, 10_000]], np.int64)
    vectors = now[rng.integers(0, 3, 300)] + rng.integers(-50, 50, (300, 2))
    known, measured = np.zeros((300, 3)), np.zeros((300, 3), np.int16)
    cluster, _ = clusters.nearest_centroids(vectors, np.zeros(300, int), known, measured, now[None])
    again, _ = clusters.nearest_centroids(vectors, cluster, known, measured, np.stack([now, now + 3]))
    assert (again == cluster).all() and (measured.sum(axis=1) == 1).all()
