"""Centroid clustering against plain Python with exact integers."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlake.llm.centroid_clustering import cluster_vectors, clustered_embeddings, nearest, transform

ROW = "vec_id long, embedding array<float>"


def brute_force(rows):
    """Id, cluster and distance of each vector, and the centroids, by the same rounds in plain Python."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((r for r in kept if r[0] is not None), key=lambda r: (sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:16]]
    best = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(3):
        found = [best(v)[1] for _, v in kept]
        for k in set(found):
            own = [v for (_, v), f in zip(kept, found) if f == k]
            centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return [(i, *best(v)[::-1]) for i, v in kept], centroids


def made_up_vectors(n, seed=5):
    """Vectors around a few centres, on a coarse grid so that distances tie, with odd rows."""
    rnd = np.random.default_rng(seed)
    centres = rnd.integers(-3, 4, (9, 64)) / 16
    rows = [(i, (centres[rnd.integers(9)] + rnd.integers(-1, 2, 64) / 64).astype(np.float32).tolist()) for i in range(n)]
    odd = [(n, None), (n + 1, [0.5] * 63), (n + 2, [float("nan")] + [0.0] * 63), (n + 3, [float("inf")] + [0.0] * 63), (n + 4, [None] + [0.0] * 63), (n + 5, [])]
    return rows + odd + rows[:20] + [(None, rows[0][1])]


def key(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r))


@pytest.mark.parametrize("n", [400, 5, 1, 0])
def test_clusters_match_brute_force(spark, n):
    rows = made_up_vectors(n) if n else [(1, None)]
    df = spark.createDataFrame(rows, ROW).repartition(3).withColumns({"id": F.lit("x"), "cluster": F.lit(7), "vector": F.lit(1)})
    result, centroids = cluster_vectors(df)
    expected, wanted = brute_force(rows)
    assert centroids.tolist() == wanted
    assert key(tuple(r) for r in result.collect()) == key(expected)


def test_transform_keeps_distances():
    rnd = np.random.default_rng(1)
    x, y = rnd.integers(-900, 900, (2, 50, 64))
    assert (((transform(x) - transform(y)) ** 2).sum(axis=1) == 64 * ((x - y) ** 2).sum(axis=1)).all()


def test_search_saves_work_on_clustered_vectors_and_is_exact_on_large_ones():
    rnd = np.random.default_rng(2)
    centroids = rnd.integers(-400, 400, (16, 64))
    vectors = centroids[rnd.integers(16, size=2000)] + rnd.integers(-9, 10, (2000, 64))
    cluster, distance, work = nearest(vectors, centroids)
    full = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (cluster == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()
    assert work < full.size * 64 / 3
    huge = (vectors[:50].astype(object) * 10**6, centroids.astype(object) * 10**6)
    assert (nearest(*huge)[0] == cluster[:50]).all() and (nearest(*huge)[1] == distance[:50].astype(object) * 10**12).all()


def test_job_sums_distances(spark, sf001):
    rows = clustered_embeddings(spark, sf001).collect()
    assert len({r.vec_id for r in rows}) == len(rows) > 0
    total = sum(r.distance for r in rows)
    for r in rows:
        assert (r.inertia, r.cluster_inertia) == (total, sum(x.distance for x in rows if x.cluster == r.cluster))
