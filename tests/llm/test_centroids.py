"""Centroid clustering, compared with direct integer arithmetic."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from lendscope.llm.centroids import cluster_vectors, nearest_centroids


def clustered(ids, points, clusters, rounds):
    """(cluster, distance) of each point and the final centroids."""
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"2:{'' if ids[i] is None else ids[i]}".encode()).hexdigest(), points[i].tolist()))
    centroids = points[order[:clusters]].copy()
    for round_ in range(rounds + 1):
        distance = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        for k in set(nearest) if round_ < rounds else ():
            members = points[nearest == k]
            centroids[k] = members.sum(axis=0) // len(members)
    return nearest, distance.min(axis=1), centroids


@pytest.mark.parametrize(("n", "clusters"), [(200, 7), (5, 7)])
def test_equals_direct_arithmetic(spark, n, clusters):
    rng = np.random.default_rng(n)
    vectors = np.round(rng.normal(size=(n, 3)), 2).astype(np.float32)
    vectors[1] = vectors[0]  # a tie
    vectors[2] = 0
    ids = [None if i == 3 else 5 if i in (5, 6) else (1 << 60) + i for i in range(n)]
    odd = [None, [], [1.0, 2.0], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 0.0, 0.0], [1e30, 0.0, 0.0]]
    rows = [(i, v.tolist(), "x") for i, v in zip(ids, vectors, strict=True)] + [(-1, v, "x") for v in odd]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string").repartition(3)
    got = cluster_vectors(df, clusters=clusters, rounds=3, dimensions=3).collect()

    points = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    nearest, distance, centroids = clustered(ids, points, clusters, 3)
    key = lambda r: (str(r[0]), r[1], r[2])
    assert sorted(((r["vec_id"], r["cluster"], r["distance"]) for r in got), key=key) == sorted(
        zip(ids, nearest.tolist(), distance.tolist(), strict=True), key=key
    )
    for r in got:
        assert r["inertia"] == distance.sum() and r["cluster_inertia"] == distance[nearest == r["cluster"]].sum()
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]].tolist())).encode()).hexdigest()


def test_largest_distances_fit():
    end = (1 << 27) - 1
    cluster, distance = nearest_centroids(np.full((1, 64), end), np.full((2, 64), -end))
    assert cluster[0] == 0 and distance[0] == 64 * (2 * end) ** 2


def test_no_vectors(spark):
    got = cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"] and got.count() == 0
