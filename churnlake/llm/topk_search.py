"""Exact nearest neighbours by inner product, with M-trees over blocks of vectors.

One more component gives all candidates of a block the same length; then a
larger inner product is a smaller distance, and distances obey the triangle
inequality.  Each block's tree keeps its vectors in pages around routing
vectors, with every page's covering radius and every vector's distance to its
router.  A search visits pages by their least possible distance and skips pages
and vectors that these bounds rule out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.llm.common import read_table, stored

BEST = 20
SCALE = 64
# Candidates in one tree and queries that search it together.
BLOCK = 8_192
PAGE = 128

_VECTORS = "id long, length int, vector array<double>"


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled and rounded down; those with null or non-finite components are left out."""
    for batch in batches:
        ids, vectors = [], []
        for i, v in zip(batch.column("id").to_pylist(), batch.column("vector")):
            if v.is_valid and i is not None and not v.values.null_count:
                x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if np.isfinite(x).all():
                    ids.append(i)
                    vectors.append(np.floor(SCALE * x))
        edges = np.concatenate([[0], np.cumsum([len(v) for v in vectors])]).astype(np.int32)
        flat = pa.ListArray.from_arrays(edges, np.concatenate([*vectors, np.zeros(0)]))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(np.diff(edges)), flat], ["id", "length", "vector"])


class MTree:
    """Pages of vectors around routers, over one block of candidates."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        squares = (vectors**2).sum(1)
        self.longest = squares.max()
        lifted = np.column_stack([vectors, np.sqrt(self.longest - squares)])
        self.routers = lifted[np.linspace(0, len(ids) - 1, -(-len(ids) // PAGE)).astype(int)]
        away = np.sqrt(np.maximum(self._squared(lifted, self.routers), 0))
        nearest = away.argmin(1)
        self.pages = []
        for k in range(len(self.routers)):
            own = np.flatnonzero(nearest == k)
            own = own[np.argsort(away[own, k], kind="stable")]
            self.pages.append((ids[own], vectors[own], away[own, k]))
        self.radii = np.array([p[2][-1] if len(p[2]) else -np.inf for p in self.pages])

    @staticmethod
    def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows (query number, candidate id, score) holding every query's k best, ties included."""
        lifted = np.column_stack([queries, np.zeros(len(queries))])
        away = np.sqrt(np.maximum(self._squared(lifted, self.routers), 0))
        least = np.where(np.isfinite(self.radii), np.maximum(away - self.radii, 0), np.inf)
        best = np.full((len(queries), k), -np.inf)
        reach = np.full(len(queries), np.inf)
        lengths = (queries**2).sum(1) + self.longest
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        first = least.argmin(1) if len(queries) else np.zeros(0, int)

        def visit(page: int, who: np.ndarray) -> None:
            own, vectors, parents = self.pages[page]
            # |d(query, router) - d(vector, router)| bounds d(query, vector) from below.
            near, far = (away[who, page] - reach[who]).min(), (away[who, page] + reach[who]).max()
            a, b = np.searchsorted(parents, near, "left"), np.searchsorted(parents, far, "right")
            scores = queries[who] @ vectors[a:b].T
            scores[ids[who][:, None] == own[a:b]] = -np.inf
            q, c = np.nonzero(scores >= np.maximum(best[who, :1], -1e300))
            found.append((who[q], own[a:b][c], scores[q, c]))
            merged = np.concatenate([best[who], scores], 1)
            best[who] = np.partition(merged, -k, 1)[:, -k:]
            best[who] = np.sort(best[who], 1)
            left = lengths[who] - 2 * best[who, 0]
            reach[who] = np.sqrt(np.maximum(left, 0)) * (1 + 1e-9) + 1e-6

        for page in np.unique(first):
            visit(page, np.flatnonzero(first == page))
        for page in np.argsort(least.min(0, initial=np.inf), kind="stable"):
            who = np.flatnonzero((least[:, page] <= reach) & (first != page) & np.isfinite(least[:, page]))
            if len(who):
                visit(page, who)
        q, c, s = (np.concatenate(x) if found else np.zeros(0) for x in zip(*found)) if found else (np.zeros(0, int),) * 3
        keep = s >= best[q, 0]
        return q[keep], c[keep], s[keep]


def _search(key: tuple, candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    if candidates.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
    tree = MTree(candidates["id"].to_numpy(), np.stack(candidates["vector"]))
    ids = queries["query"].to_numpy()
    q, c, s = tree.search(ids, np.stack(queries["vector"]), BEST)
    order = np.lexsort((c, -s, q))
    q, c, s = q[order], c[order], s[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    keep = rank < BEST
    return pd.DataFrame({"query_id": ids[q[keep]], "vec_id": c[keep], "score": s[keep].astype(np.int64)})


def nearest_vectors(vectors: DataFrame, is_query: Column, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``BEST`` highest inner products of every query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components are scaled by ``SCALE`` and rounded down first.  All rows but
    those with the query's own id are candidates; ties go to the smaller id.
    Vectors that are null or hold null or non-finite components take no part,
    and vectors meet only others of their length.  If a query id repeats, its
    largest vector asks.  Without other rows a query has no result.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks"))
    whole = stored(rows.select("id", "vector").mapInArrow(_whole, _VECTORS).where("length > 0"), "topk-search")
    asking = rows.where("asks").select("id").distinct()
    queries = whole.join(asking, "id", "left_semi").groupBy("id", "length").agg(F.max("vector").alias("vector"))
    queries = queries.select(F.col("id").alias("query"), F.col("length").alias("size"), "vector")
    blocks, turns = (max(1, -(-n // BLOCK)) for n in (whole.count(), asking.count()))
    part = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    # Every block of candidates meets every block of queries once.
    trees = whole.withColumn("block", part("id", blocks)).withColumn("turn", every(turns))
    searches = queries.withColumn("turn", part("query", turns)).withColumn("block", every(blocks))
    found = trees.groupBy("block", "turn", "length").cogroup(searches.groupBy("block", "turn", "size")).applyInPandas(_search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= BEST).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search all embeddings for the neighbours of every twentieth one."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
