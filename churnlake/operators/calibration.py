"""Calibration of churn probabilities: isotonic regression on observed outcomes.

The fit is the non-decreasing function of the logged probability with the least
squared error.  Rows are first counted per probability.  Neighbouring
probabilities whose observed rates fall are then pooled inside ranges of
probabilities, each in one task, and ranges are joined only where their border
is still out of order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.sources.storage import ensure_checkpoint_dir

# Distinct probabilities pooled in one task.
RANGE_SIZE = 100_000
_BLOCK = "range long, low double, high double, rows long, positives long"


@dataclass
class IsotonicFit:
    """Pooled blocks of probabilities, and the ranges they lie in.

    ``blocks`` has ``range``, ``low``, ``high``, ``rows`` and ``positives``;
    ``starts`` is the lowest probability of each range but the first, in order.
    """

    blocks: DataFrame
    starts: list[float]


def pool(blocks: pd.DataFrame) -> pd.DataFrame:
    """Join neighbouring blocks until their observed rates rise."""
    done: list[list] = []
    for low, high, rows, positives in blocks.sort_values("low")[["low", "high", "rows", "positives"]].itertuples(index=False):
        block = [low, high, int(rows), int(positives)]
        while done and done[-1][3] * block[2] >= block[3] * done[-1][2]:
            left = done.pop()
            block = [left[0], block[1], left[2] + block[2], left[3] + block[3]]
        done.append(block)
    pooled = pd.DataFrame(done, columns=["low", "high", "rows", "positives"])
    pooled.insert(0, "range", blocks["range"].iloc[0])
    return pooled


def in_range(df: DataFrame, column: str, starts: list[float]) -> DataFrame:
    """``df`` with the number of the range that each probability lies in."""
    splits = [-float("inf"), *starts, float("inf")]
    if len(splits) < 3:
        return df.withColumn("range", F.lit(0).cast("long"))
    placed = Bucketizer(splits=splits, inputCol=column, outputCol="_range").transform(df)
    return placed.withColumn("range", F.col("_range").cast("long")).drop("_range")


def fit_isotonic(labelled: DataFrame, score: str = "churn_probability", label: str = "churn", range_size: int = RANGE_SIZE) -> IsotonicFit:
    """Fit the observed rate of ``label`` (0 or 1) as a non-decreasing function of ``score``; an error without rows."""
    ensure_checkpoint_dir(labelled.sparkSession)
    points = labelled.groupBy(F.col(score).alias("low")).agg(F.count(F.lit(1)).alias("rows"), F.sum(label).cast("long").alias("positives"))
    points = points.withColumn("high", F.col("low")).checkpoint(eager=True)
    size = points.count()
    if not size:
        raise ValueError("calibration needs scores with observed outcomes: the back-test is empty")
    ranges = -(-size // range_size)
    starts = sorted(set(points.approxQuantile("low", [k / ranges for k in range(1, ranges)], 0.1 / ranges))) if ranges > 1 else []
    blocks = points
    while True:
        blocks = in_range(blocks, "low", starts).groupBy("range").applyInPandas(pool, _BLOCK).checkpoint(eager=True)
        edge = F.struct("low", "rows", "positives")
        edges = blocks.groupBy("range").agg(F.min(edge).alias("first"), F.max(edge).alias("last")).orderBy("range").collect()
        falls = lambda a, b: a["last"].positives * b["first"].rows >= b["first"].positives * a["last"].rows
        joined = {b["first"].low for a, b in zip(edges, edges[1:]) if falls(a, b)}
        starts = [b["first"].low for b in edges[1:] if b["first"].low not in joined]
        if not joined:
            return IsotonicFit(in_range(blocks.drop("range"), "low", starts), starts)


def calibrate(scores: DataFrame, fit: IsotonicFit, score: str = "churn_probability", out: str = "calibrated_probability") -> DataFrame:
    """``scores`` with the fitted value of each probability.

    Between two probabilities of the fit the value is linear, outside them it is constant.
    """
    rate = F.col("positives") / F.col("rows")
    knots = fit.blocks.select("range", F.explode(F.array_distinct(F.array("low", "high"))).alias("x"), rate.alias("y"))
    edge = F.struct("x", "y")
    edges = knots.groupBy("range").agg(F.min(edge).alias("first"), F.max(edge).alias("last")).collect()
    ends = {r["range"]: (tuple(r["first"]), tuple(r["last"])) for r in edges}

    def interpolate(key: tuple, asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        points = list(known[["x", "y"]].itertuples(index=False, name=None))
        points += [ends[k][side] for k, side in ((key[0] - 1, 1), (key[0] + 1, 0)) if k in ends]
        x, y = np.array(sorted(points)).T
        p = asked[score].to_numpy()
        # Rounding may lift a value above the next known one.
        value = np.minimum(np.interp(p, x, y), y[np.minimum(np.searchsorted(x, p), len(x) - 1)])
        return pd.DataFrame({score: p, out: value})

    asked = in_range(scores.select(score).distinct(), score, fit.starts)
    values = asked.groupBy("range").cogroup(knots.groupBy("range")).applyInPandas(interpolate, f"{score} double, {out} double")
    return scores.join(values, score)
