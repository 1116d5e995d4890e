"""Clusters equal plain k-means in whole numbers, and pivots rule out only what is farther."""

import hashlib
import math
import random

import numpy as np

from restock.llm.clustering import cluster_vectors, lower_bounds, nearest, squared


def slow_clusters(vectors, k, rounds, scale, salt):
    rows = {i: [math.floor(scale * x) for x in v] for i, v in vectors}
    seeds = sorted(rows, key=lambda i: hashlib.sha256(f"{salt}{i}".encode()).hexdigest())[:k]
    centroids = [rows[i] for i in seeds]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in rows.items()}

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            members = [rows[i] for i, (_, c) in found.items() if c == n]
            if members:
                centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    return assign(), centroids


def test_matches_plain_k_means(spark):
    rng = random.Random(5)
    middles = [[rng.uniform(-3, 3) for _ in range(4)] for _ in range(6)]
    vectors = [(i, [rng.gauss(m, 0.4) for m in rng.choice(middles)]) for i in range(400)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(200)] + [(2000 + i, [float(i % 2), 0.0, 0.0, 0.0]) for i in range(20)]
    odd = [(3000, None), (3001, [1.0]), (3002, [1.0, None, 1.0, 1.0]), (3003, [1.0, float("nan"), 1.0, 1.0]),
           (3004, [1.0, float("-inf"), 1.0, 1.0])]
    frame = spark.createDataFrame([(i, v, 0, 7) for i, v in vectors + odd],
                                  "vec_id long, embedding array<double>, cluster int, v int").repartition(5)
    for k, rounds in ((7, 3), (5, 30)):
        got = {r.vec_id: r for r in cluster_vectors(frame, k, rounds=rounds, dims=4, scale=50, salt="s:").collect()}
        want, centroids = slow_clusters(vectors, k, rounds, 50, "s:")
        assert {i: (r.distance, r.cluster) for i, r in got.items()} == want
        assert all(r.centroid == centroids[r.cluster] for r in got.values())
        total = sum(d for d, _ in want.values())
        inside = {c: sum(d for d, n in want.values() if n == c) for _, c in want.values()}
        assert all((r.cluster_inertia, r.inertia) == (inside[r.cluster], total) for r in got.values())


def test_bounds_never_exceed_distances_and_spare_most():
    rng = np.random.default_rng(3)
    middles = rng.integers(-4000, 4000, (20, 8))
    rows = middles[rng.integers(0, 20, 3000)] + rng.integers(-50, 50, (3000, 8))
    pivots = middles[:4]
    near = np.sqrt([squared(rows, p) for p in pivots]).T
    exact = np.array([squared(rows, c) for c in middles]).T
    assert (lower_bounds(near, middles, pivots) <= exact).all()
    cluster, distance, measured = nearest(rows, near, middles, pivots)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert measured < exact.size / 4


def test_few_repeated_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [5.0, 5.0])], "vec_id long, embedding array<float>")
    rows = cluster_vectors(frame, 8, dims=2).collect()
    assert len(rows) == 3 and {r.distance for r in rows} == {0} and {r.inertia for r in rows} == {0}
    assert len({r.cluster for r in rows if r.vec_id == 1}) == 1
    assert cluster_vectors(frame.limit(0), 8, dims=2).count() == 0
