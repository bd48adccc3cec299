"""Nearest vectors against computing every inner product."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlake.llm import topk_search
from churnlake.llm.topk_search import nearest_embeddings, nearest_vectors


def brute_force(vectors, ids):
    whole = {i: np.floor(64 * np.array(v, np.float64)).astype(int) for i, v in vectors.items()}
    rows = set()
    for q in ids:
        ranked = sorted((-int(whole[q] @ w), i) for i, w in whole.items() if i != q)[:20]
        rows |= {(q, k, i, -s) for k, (s, i) in enumerate(ranked, 1)}
    return rows


@pytest.mark.parametrize("block", [topk_search.BLOCK, 300])
def test_embeddings_match_all_products(spark, sf001, monkeypatch, block):
    monkeypatch.setattr(topk_search, "BLOCK", block)
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    assert {tuple(r) for r in nearest_embeddings(spark, sf001).collect()} == brute_force(vectors, [i for i in vectors if i % 20 == 0])


def test_clustered_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 6)) * 4
    vectors = {i: (centres[i % 8] + rng.normal(size=6) * (i % 3)).tolist() for i in range(900)}
    vectors |= {i: [0.5] * 6 for i in range(900, 1000)} | {1000: [0.0] * 6}
    odd = [(2000, None), (2020, []), (2040, [1.0, None]), (2060, [float("nan")] * 6), (2080, [float("inf")] * 6), (2100, [9.0])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").withColumn("block", F.lit("x"))
    result = nearest_vectors(rows, F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in result.collect()} == brute_force(vectors, [i for i in vectors if i % 20 == 0])
    assert nearest_vectors(rows.where("false"), F.lit(True)).collect() == []
