"""Drift of first-week behaviour: how far daily scoring features move from the training distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.config import FEATURE_COLUMNS


def feature_drift(daily: DataFrame, reference: DataFrame, features: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """Per ``as_of`` and feature: users, mean, the reference mean, and the shift in reference deviations.

    ``daily`` holds ``as_of`` and the feature columns; ``reference`` is a fitted
    scaler table (feature, position, mean, std), one row per feature.
    """
    long = daily.select("as_of", *[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        ["as_of"], list(features), "feature", "value"
    )
    stats = long.groupBy("as_of", "feature").agg(F.count(F.lit(1)).alias("users"), F.avg("value").alias("mean"))
    ref = F.broadcast(reference.select("feature", F.col("mean").alias("train_mean"), F.col("std").alias("train_std")))
    return stats.join(ref, "feature").select(
        "as_of",
        "feature",
        "users",
        "mean",
        "train_mean",
        ((F.col("mean") - F.col("train_mean")) / F.col("train_std")).alias("shift_sd"),
    )
