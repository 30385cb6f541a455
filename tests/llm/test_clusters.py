"""Clusters against measuring every distance in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np

from runway.llm.bisector_clusters import Bisectors, cluster_vectors


def nearest(vector, centroids):
    distances = [sum((x - c) ** 2 for x, c in zip(vector, centroid)) for centroid in centroids]
    return distances.index(min(distances)), min(distances)


def plain_clusters(rows, k, rounds, seed):
    order = sorted(rows, key=lambda r: (sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [r[1] for r in order[:k]]
    for _ in range(rounds):
        members = [[v for _, v in rows if nearest(v, centroids)[0] == n] for n in range(len(centroids))]
        centroids = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, centroids)]
    return centroids, {i: nearest(v, centroids) for i, v in rows}


def test_clusters_match_plain_distances(spark):
    draw = random.Random(5)
    rows = [(i, [draw.randrange(-6, 7) for _ in range(3)]) for i in range(300)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, vector array<int>, cluster string").repartition(5)
    for k, rounds in ((7, 4), (1, 2), (40, 0)):
        centroids, want = plain_clusters(rows, k, rounds, 2)
        got = cluster_vectors(vectors, k, rounds, seed=2).collect()
        assert {r.vec_id: (r.cluster, r.distance) for r in got} == want
        assert len(got) == len(rows) and {r.inertia for r in got} == {sum(d for _, d in want.values())}
        for r in got:
            assert r.centroid == centroids[r.cluster]
            assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)


def test_vectors_on_a_plane_go_to_the_smaller_number():
    planes = Bisectors(np.array([[4, 0], [0, 0], [0, 0], [2, 2]]))
    assert planes.nearest(np.array([[2, 0], [0, 0], [1, 1], [2, 1]])).tolist() == [0, 1, 1, 3]


def test_few_repeated_and_large_vectors(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [5, 5]), (3, [1 << 24, 0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted((r.vec_id, r.distance) for r in cluster_vectors(vectors, k=40, rounds=2).collect())
    assert got == [(1, 0), (1, 0), (2, 0)]
    assert cluster_vectors(vectors.limit(0), k=3, rounds=2).collect() == []
