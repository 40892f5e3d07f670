"""Clusters of vectors, against comparing every vector with every centroid."""

import hashlib
import math

import numpy as np
import pytest

from stockflow.llm.centroids import LARGEST, CentroidLists, centroid_clusters, clustered


@pytest.mark.parametrize("k, dims, spread", [(1, 3, 9), (2, 1, 2), (16, 64, 30), (40, 5, 3), (7, 2, LARGEST)])
def test_nearest_equals_comparing_all(k, dims, spread):
    draw = np.random.default_rng(k)
    centroids, vectors = draw.integers(-spread, spread + 1, (k, dims)), draw.integers(-spread, spread + 1, (3000, dims))
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    best, distance = CentroidLists(centroids).nearest(vectors)
    assert (best == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def brute(rows):
    kept = {i: [max(-LARGEST, min(LARGEST, math.floor(64 * x))) for x in v] for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:16]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(3):
        own = {}
        for v in kept.values():
            own.setdefault(nearest(v)[1], []).append(v)
        for n, members in own.items():
            centroids[n] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    found = {i: nearest(v) for i, v in kept.items()}
    total = {n: sum(d for d, m in found.values() if m == n) for _, n in found.values()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (n, d, total[n], sum(total.values()), digest[n]) for i, (d, n) in found.items()}


def test_clusters_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(i % 5, 0.4, 64).tolist()) for i in range(150)]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [0.0] * 63, [math.nan] + [0.0] * 63, [-math.inf] + [0.0] * 63, [1e30] + [0.0] * 63]
    rows += [*((200 + i, v) for i, v in enumerate(odd)), (300, rows[0][1]), (301, rows[0][1])]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id bigint, embedding array<float>, cluster int, id int")
    exact = [(r.vec_id, r.embedding) for r in table.collect()]
    assert {r.vec_id: tuple(r)[1:] for r in centroid_clusters(table).collect()} == brute(exact)
    assert {r.vec_id: tuple(r)[1:] for r in centroid_clusters(table.filter("vec_id < 4")).collect()} == brute(exact[:4])
    assert centroid_clusters(table.filter("vec_id = 200")).count() == 0


def test_own_number_of_clusters(spark):
    vectors = spark.createDataFrame([(i, [10 * (i % 3), i % 3]) for i in range(30)], "id bigint, vector array<int>")
    found, centroids = clustered(vectors, k=8)
    assert centroids.shape == (8, 2) and found.agg({"distance": "sum"}).first()[0] == 0
