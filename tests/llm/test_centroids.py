"""Centroid clustering against plain loops, on vectors made up for the test."""

import hashlib
import math
import random

import numpy as np

from agroweather.llm.centroids import cluster_vectors, nearest_centroids, with_inertia

SHAPE = "vec_id long, embedding array<float>, id string, vector int, cluster string"


def plain(rows, count, length, rounds=3):
    kept = []
    for vec_id, vector in rows:
        if vector is not None and len(vector) == length and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((vec_id, [math.floor(64 * float(np.float32(x))) for x in vector]))

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    starts = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in starts[:count]]
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, members in groups.items():
            centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    return [(i, *reversed(nearest(v))) for i, v in kept], centroids


def test_nearest_centroid_with_ties():
    random = np.random.default_rng(1)
    for length, spread in ((1, 3), (2, 4), (5, 2), (64, 50)):
        vectors, centroids = random.integers(-spread, spread, (3000, length)), random.integers(-spread, spread, (9, length))
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        number, distance = nearest_centroids(vectors, centroids)
        assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_equals_plain_loops(spark):
    random.seed(4)
    rows = [(i, [random.gauss(i % 5, 0.4) for _ in range(6)]) for i in range(400)]
    rows += [(7, rows[7][1])] * 150 + [(500, None), (501, []), (502, [1.0] * 5), (503, [None] + [1.0] * 5),
                                       (504, [math.nan] + [1.0] * 5), (505, [-math.inf] + [1.0] * 5), (None, [0.5] * 6)]
    df = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SHAPE).repartition(5)
    members, centroids = cluster_vectors(df, count=7, length=6)
    expected, expected_centroids = plain(rows, 7, 6)
    found = with_inertia(members).collect()
    order = lambda r: (r[0] is None, r)
    assert sorted(((r.id, r.cluster, r.distance) for r in found), key=order) == sorted(expected, key=order)
    assert centroids.tolist() == expected_centroids
    assert {r.inertia for r in found} == {sum(r[2] for r in expected)}
    for r in found:
        assert r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0], "", 0, ""), (2, [3.0, 4.0], "", 0, "")], SHAPE)
    assert {r.distance for r in cluster_vectors(few, length=2)[0].collect()} == {0}
    members, centroids = cluster_vectors(few.limit(0), length=2)
    assert with_inertia(members).count() == 0 and not len(centroids)
