"""Exact centroid clustering of integer vectors by a progressive Walsh-Hadamard search.

The transform turns vectors and centroids into integer coefficients that keep
all distances, up to a constant factor, and gather most of a difference in few
coefficients.  A vector first gets its full distance to the centroid that looks
nearest from the coarse coefficients.  The others add up further coefficients,
and each one drops out once it is strictly farther than that.  Only centroids
that finish all coefficients are compared, so the nearest one, and the smaller
number among equals, is exact.

Rounds sum up vectors per centroid in every task; only those sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.common import read_table, stored

DIMENSIONS = 64
SCALE = 64
CENTROIDS = 16
ROUNDS = 3
SEED = 1
# Coefficients added between two eliminations.
STEP = 8
# Components up to this size have squared distances that fit 64 bits; larger ones are computed with Python's integers.
LARGEST = 1 << 20


def transform(vectors: np.ndarray) -> np.ndarray:
    """The exact Walsh-Hadamard coefficients of each row, those with the fewest sign changes first."""
    size = vectors.shape[1]
    out = vectors.copy()
    for half in (1 << k for k in range(size.bit_length() - 1)):
        pairs = out.reshape(len(out), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
    signs = np.array([[(i & j).bit_count() & 1 for j in range(size)] for i in range(size)])
    return out[:, np.argsort(np.abs(np.diff(signs, axis=1)).sum(axis=1))]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid, its squared distance, and the number of coefficient differences computed."""
    x, c = transform(vectors), transform(centroids)
    size, rows = x.shape[1], np.arange(len(x))
    coarse = np.stack([((x[:, :STEP] - k[:STEP]) ** 2).sum(axis=1) for k in c], axis=1)
    guess = coarse.argmin(axis=1)
    bound = ((x - c[guess]) ** 2).sum(axis=1)
    row, centroid = np.nonzero(coarse <= bound[:, None])
    total = coarse[row, centroid]
    work = coarse.size * STEP + len(x) * size
    for a in range(STEP, size, STEP):
        part = slice(a, a + STEP)
        total = total + ((x[row, part] - c[centroid, part]) ** 2).sum(axis=1)
        work += len(row) * STEP
        left = total <= bound[row]
        row, centroid, total = row[left], centroid[left], total[left]
    order = np.lexsort((centroid, total, row))
    first = order[np.searchsorted(row[order], rows)]
    return centroid[first], total[first] // size, work


def _integers(column: pa.ListArray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    vectors = column.flatten().to_numpy().reshape(len(column), -1)
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) > LARGEST:
        return vectors.astype(object), centroids.astype(object)
    return vectors, centroids


def _summed(centroids: np.ndarray):
    """Per task and centroid: its vectors and their componentwise sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, object), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors, around = _integers(batch.column("vector"), centroids)
                cluster = nearest(vectors, around)[0]
                for k in np.unique(cluster):
                    sums[k] += vectors[cluster == k].sum(axis=0)
                    counts[k] += (cluster == k).sum()
        held = np.flatnonzero(counts)
        columns = [pa.array(held), pa.array(counts[held]), pa.array(sums[held].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "number", "total"])

    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance, _ = nearest(*_integers(batch.column("vector"), centroids))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["id", "cluster", "distance"])

    return run


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector): ``floor(SCALE * x)`` of each component, for vectors with all their components finite."""
    x = F.col(vector_column).cast("array<double>")
    whole = (F.size(x) == DIMENSIONS) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(whole).select(F.col(id_column).alias("id"), F.transform(x, lambda v: F.floor(v * SCALE)).alias("vector"))


def first_centroids(vectors: DataFrame) -> np.ndarray:
    """The vectors whose ids come first in a seeded hash order."""
    order = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("id").cast("string")), 256)
    rows = vectors.where("id is not null").orderBy(order, "vector").limit(CENTROIDS).collect()
    return np.array([r.vector for r in rows], np.int64).reshape(len(rows), DIMENSIONS)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of their vectors' mean; those without vectors stay."""
    parts = vectors.mapInArrow(_summed(centroids), "cluster long, number long, total array<long>")
    sums = parts.select("cluster", "number", F.posexplode("total")).groupBy("cluster", "pos").agg(F.sum("number").alias("number"), F.sum("col").alias("total"))
    centroids = centroids.copy()
    for r in sums.collect():
        centroids[r.cluster, r.pos] = r.total // r.number
    return centroids


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Each vector's id, ``cluster`` and squared ``distance``, and the final centroids by number.

    Vectors that are null, of another length, or hold a null or non-finite
    component take no part.  With fewer vectors than centroids each one starts
    a centroid; an empty table gives no rows.  Repeated rows each count and get
    a row; one without an id is clustered but starts no centroid.  Other
    columns are ignored.  Distances that exceed a long raise an error.
    """
    kept = stored(integer_vectors(vectors, id_column, vector_column), "centroid-clusters")
    centroids = first_centroids(kept)
    if not len(centroids):
        return kept.select(F.col("id").alias(id_column), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), centroids
    for _ in range(ROUNDS):
        centroids = moved(kept, centroids)
    fields = f"id {dict(kept.dtypes)['id']}, cluster int, distance long"
    return kept.mapInArrow(_assigned(centroids), fields).withColumnRenamed("id", id_column), centroids


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all embeddings, with each cluster's and the total sum of distances and a digest of its centroid."""
    assigned, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    assigned = stored(assigned, "centroid-clusters")
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [(k, sums[k], sum(sums.values()), sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest()) for k in sums]
    table = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
