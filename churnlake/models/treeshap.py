"""Exact path-dependent tree Shapley values for MLlib boosted trees, as a Spark job.

For one tree, the path-dependent expectation of the output given the
features in a set S is a sum over leaves.  Along a leaf's path, group the
splits by feature: a feature in S contributes the indicator that x satisfies
all of its splits on the path (``a``); a feature not in S contributes the
product of the cover fractions of the branches taken (``b``).  Each leaf is
therefore a product game over the features on its path, whose Shapley value
for feature i is

    value * (a_i - b_i) * sum_s w(s, d) e_s(i),

where ``e_s(i)`` is the s-th elementary symmetric polynomial of the products
``prod_{k in S} a_k prod_{k not in S, k != i} b_k`` over sets of size s, and
``w(s, d) = s! (d - s - 1)! / d!``.  These are the values of the
path-dependent TreeSHAP algorithm (Lundberg, Erion and Lee, 2018).  Leaves
are padded to the same number of features with players that have a = b = 1,
which are null players and change no other value, so one tree is computed as
a few NumPy array operations over all its leaves and a whole Arrow batch of
rows at once.

The trees are read from the stored model (one small table), broadcast, and
applied with ``mapInPandas``; rows never leave their partition.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass
class LeafTable:
    """All leaves of one tree, padded to ``depth`` path features each."""

    value: np.ndarray  # (L,) leaf value times tree weight
    feature: np.ndarray  # (L, D) feature index of each path feature (0 for padding)
    lower: np.ndarray  # (L, D) x must be > lower ...
    upper: np.ndarray  # (L, D) ... and <= upper
    cover: np.ndarray  # (L, D) product of cover fractions of that feature's branches


def _nodes_by_tree(spark: SparkSession, model_path: str) -> dict[int, dict[int, tuple]]:
    rows = (
        spark.read.parquet(f"{model_path}/data")
        .select(
            "treeID",
            "nodeData.id",
            "nodeData.prediction",
            "nodeData.rawCount",
            "nodeData.leftChild",
            "nodeData.rightChild",
            "nodeData.split.featureIndex",
            "nodeData.split.leftCategoriesOrThreshold",
            "nodeData.split.numCategories",
        )
        .collect()
    )
    trees: dict[int, dict[int, tuple]] = {}
    for r in rows:
        trees.setdefault(r[0], {})[r[1]] = tuple(r[2:])
    return trees


def _leaf_table(nodes: dict[int, tuple], weight: float) -> LeafTable:
    """Enumerate root-to-leaf paths of one tree (node ids from the stored table)."""
    child_ids = {n[2] for n in nodes.values()} | {n[3] for n in nodes.values()}
    root = next(i for i in nodes if i not in child_ids)
    leaves: list[tuple[float, dict[int, list[float]]]] = []

    def walk(node_id: int, constraints: dict[int, list[float]]) -> None:
        prediction, count, left, right, feat, threshold, num_categories = nodes[node_id]
        if left < 0:
            leaves.append((prediction, constraints))
            return
        if num_categories is not None and num_categories > 0:
            raise ValueError("categorical splits are not used by the churn model")
        thr = float(threshold[0])
        for child, is_left in ((left, True), (right, False)):
            frac = nodes[child][1] / count if count else 0.0
            lo, hi, cov = constraints.get(feat, [-math.inf, math.inf, 1.0])
            updated = dict(constraints)
            updated[feat] = [lo, min(hi, thr), cov * frac] if is_left else [max(lo, thr), hi, cov * frac]
            walk(child, updated)

    walk(root, {})
    depth = max(1, max(len(c) for _, c in leaves))
    n = len(leaves)
    value = np.zeros(n)
    feature = np.zeros((n, depth), dtype=np.int64)
    lower = np.full((n, depth), -np.inf)
    upper = np.full((n, depth), np.inf)
    cover = np.ones((n, depth))
    for li, (pred, cons) in enumerate(leaves):
        value[li] = pred * weight
        for j, (feat, (lo, hi, cov)) in enumerate(sorted(cons.items())):
            feature[li, j], lower[li, j], upper[li, j], cover[li, j] = feat, lo, hi, cov
    return LeafTable(value, feature, lower, upper, cover)


def load_leaf_tables(spark: SparkSession, model_path: str, tree_weights: list[float]) -> list[LeafTable]:
    """Leaf tables of every tree of a stored MLlib tree ensemble."""
    trees = _nodes_by_tree(spark, model_path)
    return [_leaf_table(trees[t], tree_weights[t]) for t in sorted(trees)]


def expected_value(tables: list[LeafTable]) -> float:
    """The ensemble's cover-weighted mean output (the attributions' base value), in margin units."""
    return float(sum((t.value * t.cover.prod(axis=1)).sum() for t in tables))


def _as_arrays(tables: list[LeafTable]) -> list[tuple[np.ndarray, ...]]:
    """Plain NumPy tuples, so executors need nothing but NumPy to unpickle them."""
    return [(t.value, t.feature, t.lower, t.upper, t.cover) for t in tables]


def _make_kernel():
    """Build the attribution kernel as a closure; Spark ships it by value to the Python workers."""

    def weights(d):
        return np.array([math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)])

    def kernel(x, trees, n_features):
        n = x.shape[0]
        phi = np.zeros((n, n_features))
        for value, feature, lower, upper, cover in trees:
            L, D = feature.shape
            xv = x[:, feature]
            a = ((xv > lower) & (xv <= upper)).astype(np.float64).transpose(1, 0, 2)
            b = np.broadcast_to(cover[:, None, :], a.shape)
            w = weights(D)
            contrib = np.empty_like(a)
            for i in range(D):
                e = np.zeros((L, n, D))
                e[:, :, 0] = 1.0
                size = 0
                for k in range(D):
                    if k == i:
                        continue
                    shifted = np.zeros_like(e)
                    shifted[:, :, 1 : size + 2] = e[:, :, : size + 1] * a[:, :, k : k + 1]
                    e[:, :, : size + 1] *= b[:, :, k : k + 1]
                    e = e + shifted
                    size += 1
                contrib[:, :, i] = value[:, None] * (a[:, :, i] - b[:, :, i]) * (e * w).sum(axis=2)
            onehot = np.zeros((L * D, n_features))
            onehot[np.arange(L * D), feature.reshape(-1)] = 1.0
            phi += contrib.transpose(1, 0, 2).reshape(n, L * D) @ onehot
        return phi

    return kernel


_kernel = _make_kernel()


def shap_matrix(x: np.ndarray, tables: list[LeafTable], n_features: int) -> np.ndarray:
    """Shapley values (n_rows, n_features) of the ensemble margin for the rows of ``x``."""
    return _kernel(np.asarray(x, dtype=np.float64), _as_arrays(tables), n_features)


def shap_values(
    df: DataFrame,
    tables: list[LeafTable],
    n_features: int,
    features_col: str = "scaled",
    out_col: str = "attributions",
    scale: float = 2.0,
) -> DataFrame:
    """Adds ``out_col``: per-row attributions of an array<double> feature column.

    ``scale`` converts margin units to the model's log-odds (MLlib's boosted
    classifier uses probability = sigmoid(2 * margin)).  The trees are
    broadcast once; each Arrow batch is attributed with array operations.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(_as_arrays(tables))
    out_schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.ArrayType(T.DoubleType()))])
    kernel = _make_kernel()

    def attribute(batches):
        trees = shared.value
        for pdf in batches:
            if len(pdf) == 0:
                yield pdf.assign(**{out_col: pd.Series([], dtype=object)})
                continue
            x = np.stack(pdf[features_col].to_numpy()).astype(np.float64)
            phi = kernel(x, trees, n_features) * scale
            yield pdf.assign(**{out_col: list(phi)})

    return df.mapInPandas(attribute, out_schema)
