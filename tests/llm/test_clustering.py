"""Centroid clustering against plain Python on made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from ratewise.llm import clustering
from ratewise.plans.common import job_session

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, parts int"


def expected(rows, clusters, rounds, dimensions):
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, *_ in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(whole, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in whole:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else c for k, c in enumerate(centroids)]
    found = [(i, *nearest(v)) for i, v in whole]
    inertia = {k: sum(d for _, d, j in found if j == k) for k in range(clusters)}
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    return sorted((i, k, d, inertia[k], sum(inertia.values()), digest(centroids[k])) for i, d, k in found)


@pytest.fixture(scope="module")
def rows():
    """Invented vectors on a coarse grid, so that many distances tie; some repeated, broken or of another length."""
    rng = random.Random(5)
    vectors = [[rng.randint(-3, 3) / 256 for _ in range(4)] for _ in range(600)] + [[0.0] * 4] * 300
    vectors += [None, [], [1.0], [0.1] * 5, [None] * 4, [float("nan"), 0.0, 0.0, 0.0], [float("inf"), 0.0, 0.0, 0.0]]
    return [(k * 31, v, None, "clash", k) for k, v in enumerate(vectors)]


def test_clusters_with_ties(spark, rows):
    job_session(spark)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(6)
    for clusters in (1, 12):
        found = clustering.cluster_report(vectors, clusters=clusters, dimensions=4).collect()
        assert sorted(map(tuple, found)) == expected(rows, clusters, 5, 4)


def test_search_finds_the_nearest_centroid():
    rng = np.random.default_rng(1)
    for spread in (2, 1000):
        centroids, vectors = rng.integers(-spread, spread, (40, 3)), rng.integers(-spread, spread, (2000, 3))
        gaps = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        best, distance = clustering.NearestCentroid(centroids).search(vectors)
        assert (best == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()


def test_few_vectors_and_none(spark, rows):
    few = spark.createDataFrame(rows[:3], SCHEMA)
    assert sorted(r.cluster for r in clustering.cluster_report(few, dimensions=4).collect()) == [0, 1, 2]
    assert clustering.cluster_report(few.limit(0), dimensions=4).isEmpty()


def test_too_large_components_are_refused(spark):
    with pytest.raises(Exception, match="vector component"):
        clustering.cluster_report(spark.createDataFrame([(1, [1e9] * 4, 0, "", 0)], SCHEMA), dimensions=4)
