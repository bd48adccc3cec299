"""Split, scaler, boosted trees, attributions and scoring."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors

from churnlake.config import FEATURE_COLUMNS
from churnlake.models import scaling, treeshap
from churnlake.plans import modeling


def _expected_counts(c: int) -> tuple[int, int]:
    t = math.floor(0.2 * c + 0.5)
    v = math.floor((c - t) / 8 + 0.5)
    return t, v


def test_scaler_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "x double, y double")
    stats = {r["feature"]: r for r in scaling.fit_scaler(df, ["x", "y"]).collect()}
    assert stats["x"]["mean"] == 2.0 and stats["x"]["std"] == 1.0 and stats["x"]["position"] == 1
    assert stats["y"]["std"] == 1.0
    params = scaling.scaler_params(scaling.fit_scaler(df, ["x", "y"]))
    out = [r["f"] for r in scaling.standardize(df, params, [], out="f").collect()]
    assert sorted(out) == [[-1.0, 0.0], [1.0, 0.0]]


def _small_model(spark, tmp_path, depth=3, rounds=4):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 4))
    y = ((x[:, 0] + 0.5 * x[:, 1] * x[:, 2] + 0.3 * rng.normal(size=300)) > 0).astype(float)
    df = spark.createDataFrame([(Vectors.dense(r.tolist()), float(l)) for r, l in zip(x, y)], ["features", "label"])
    model = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=1, stepSize=0.3).fit(df)
    path = str(tmp_path / "m")
    model.write().save(path)
    return model, path, x


def _brute_force_shapley(x_row, tables, n_features):
    """Shapley values of the cover-weighted expectation game, by full enumeration."""

    def expectation(subset):
        total = 0.0
        for t in tables:
            for li in range(len(t.value)):
                v = t.value[li]
                for j in range(t.feature.shape[1]):
                    f = t.feature[li, j]
                    if t.lower[li, j] == -np.inf and t.upper[li, j] == np.inf and t.cover[li, j] == 1.0:
                        continue
                    if f in subset:
                        v *= float(t.lower[li, j] < x_row[f] <= t.upper[li, j])
                    else:
                        v *= t.cover[li, j]
                total += v
        return total

    phi = np.zeros(n_features)
    players = list(range(n_features))
    for i in players:
        others = [p for p in players if p != i]
        for r in range(len(others) + 1):
            for s in itertools.combinations(others, r):
                w = math.factorial(r) * math.factorial(n_features - r - 1) / math.factorial(n_features)
                phi[i] += w * (expectation(set(s) | {i}) - expectation(set(s)))
    return phi


def test_tree_shapley_matches_brute_force_and_adds_up(spark, tmp_path):
    model, path, x = _small_model(spark, tmp_path)
    tables = treeshap.load_leaf_tables(spark, path, list(model.treeWeights))
    phi = treeshap.shap_matrix(x[:12], tables, 4)
    for row, expected in zip(x[:12], phi):
        assert np.allclose(_brute_force_shapley(row, tables, 4), expected, atol=1e-9)
    base = treeshap.expected_value(tables)
    margins = [
        math.log(p[1] / p[0]) / 2
        for p in (model.predictProbability(Vectors.dense(r.tolist())).toArray() for r in x[:12])
    ]
    assert np.allclose(base + phi.sum(axis=1), margins, atol=1e-9)


def test_shap_values_job_matches_local_kernel(spark, tmp_path):
    model, path, x = _small_model(spark, tmp_path)
    tables = treeshap.load_leaf_tables(spark, path, list(model.treeWeights))
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x[:40])], "id int, scaled array<double>")
    got = {r["id"]: r["attributions"] for r in treeshap.shap_values(df.repartition(3), tables, 4).collect()}
    local = treeshap.shap_matrix(x[:40], tables, 4) * 2.0
    for i in range(40):
        assert np.allclose(got[i], local[i], atol=1e-12)


@pytest.fixture(scope="module")
def trained(spark, sf001):
    layout = modeling.deployment_layout(spark, sf001)
    metrics = modeling.train_churn_model(spark, sf001).first()
    bundle = modeling.boosting.load_bundle(spark, layout.models)
    return metrics, bundle


def test_training_metrics_laws(spark, sf001, trained):
    metrics, bundle = trained
    split = modeling.stratified_split(spark, sf001)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert metrics["train_rows"] == counts["train"]
    assert metrics["validation_rows"] == counts["validation"]
    assert metrics["test_rows"] == counts["test"]
    assert 1 <= metrics["rounds"] <= 200
    assert metrics["test_auc"] > 0.55
    assert bundle.feature_names == list(FEATURE_COLUMNS)


def test_importances_sum_to_one(spark, sf001, trained):
    _, bundle = trained
    imp = spark.read.parquet(f"{bundle.path}/importances").collect()
    assert len(imp) == 21 and all(r["importance"] >= 0 for r in imp)
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    assert [r["importance"] for r in imp] == sorted((r["importance"] for r in imp), reverse=True)


def test_scores_and_explanations_agree(spark, sf001, trained):
    _, bundle = trained
    feats = modeling._scoring_features(spark, sf001).cache()
    a = {r["user_id"]: r for r in modeling.score(feats, bundle).collect()}
    b = {r["user_id"]: r for r in modeling.score(feats.repartition(5), bundle).collect()}
    assert a and a.keys() == b.keys()
    for u, r in a.items():
        assert r["churn_probability"] == b[u]["churn_probability"]
        assert 0.0 <= r["churn_probability"] <= 1.0
        assert r["churn_label"] == int(r["churn_probability"] >= 0.7)
    ex = {r["user_id"]: r for r in modeling.explain(spark, feats, bundle).collect()}
    assert ex.keys() == a.keys()
    for u, r in ex.items():
        assert abs(r["churn_probability"] - a[u]["churn_probability"]) < 1e-12
        assert r["churn_label"] == int(r["churn_probability"] >= 0.5)
        vals = [r["top1_shap_value"], r["top2_shap_value"], r["top3_shap_value"]]
        assert abs(vals[0]) >= abs(vals[1]) >= abs(vals[2])


def test_attributions_add_up_to_log_odds(spark, sf001, trained):
    _, bundle = trained
    feats = modeling._scoring_features(spark, sf001)
    scaled = scaling.standardize(feats, bundle.scaler, ["user_id"], out="scaled")
    tables = treeshap.load_leaf_tables(spark, f"{bundle.path}/model", list(bundle.model.treeWeights))
    attributed = {r["user_id"]: r["attributions"] for r in treeshap.shap_values(scaled, tables, 21).collect()}
    probs = {r["user_id"]: r["churn_probability"] for r in modeling.score(feats, bundle).collect()}
    base = 2.0 * treeshap.expected_value(tables)
    for u, phi in attributed.items():
        p = probs[u]
        assert abs(base + sum(phi) - math.log(p / (1 - p))) < 1e-6
