"""Per-user feature attributions: strongest features per score and global means per run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.config import FEATURE_COLUMNS


def _names(names: tuple[str, ...]) -> Column:
    return F.array(*[F.lit(n) for n in names])


def top_k_attributions(df: DataFrame, k: int = 3, col: str = "attributions", names: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """Adds ``top1_feature..topk_feature`` and ``top1_shap_value..topk_shap_value``.

    The k elements of largest absolute value, largest first, sign kept; null
    elements are ignored and nulls pad when fewer exist.  Among equal absolute
    values the higher feature index comes first.  Array expressions only, so
    there is no shuffle.
    """
    tagged = F.transform(F.col(col), lambda v, i: F.struct(F.abs(v).alias("a"), i.alias("i"), v.alias("v")))
    present = F.filter(tagged, lambda s: s["v"].isNotNull())
    top = F.slice(F.sort_array(present, asc=False), 1, k)
    out = df.withColumn("_top", top)
    name_arr = _names(names)
    feats = [F.try_element_at(name_arr, F.get(F.col("_top"), i)["i"] + 1).alias(f"top{i + 1}_feature") for i in range(k)]
    vals = [F.get(F.col("_top"), i)["v"].alias(f"top{i + 1}_shap_value") for i in range(k)]
    return out.select(*[c for c in df.columns], *feats, *vals)


def mean_abs_attribution(scores: DataFrame, names: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """Per run and feature: rows with a value for it, mean absolute and mean signed attribution."""
    exploded = scores.where(F.col("attributions").isNotNull()).select(
        "run_tag", F.posexplode("attributions").alias("pos", "v")
    ).where(F.col("v").isNotNull())
    agg = exploded.groupBy("run_tag", "pos").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg(F.abs("v")).alias("mean_abs"),
        F.avg("v").alias("mean_signed"),
    )
    return agg.select(
        "run_tag",
        F.try_element_at(_names(names), F.col("pos") + 1).alias("feature"),
        "row_count",
        "mean_abs",
        "mean_signed",
    )
