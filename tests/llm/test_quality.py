"""The additive model on functions it must recover, held-out documents and odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from churnlake.llm.quality import FEATURES, document_quality, fit_model, score_quality


def test_model_learns_a_threshold_and_an_interaction():
    rng = np.random.default_rng(5)
    features = rng.random((6000, 4))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.3)).astype(float)
    model = fit_model(features[:4000], labels[:4000])
    assert np.mean((model.probability(features[4000:]) > 0.5) == labels[4000:]) > 0.93


def test_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    result = document_quality(spark, sf001).cache()
    assert result.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    seen = result.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert seen[0] > 0.9 and seen[1] > 50


def test_odd_texts(documents):
    model = fit_model(np.zeros((0, len(FEATURES))), np.zeros(0))
    rows = documents([(1, None), (2, ""), (3, "a\n" * 100_000)]).withColumn("score", F.lit("x"))
    assert [r.score for r in score_quality(rows, model).collect()] == [0.5] * 3
    assert score_quality(rows.where("false"), model).collect() == []
