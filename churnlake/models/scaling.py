"""Standardisation by mean and population standard deviation, fitted on training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCALER_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
    ]
)


def fit_scaler(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per column: ``feature``, 1-based ``position``, ``mean``, population ``std`` (1 when 0).

    A single aggregation pass over the rows; the result has one row per feature.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit(i + 1).alias("position"),
            F.col(f"m_{c}").alias("mean"),
            F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}")).alias("std"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def scaler_params(stats: DataFrame) -> list[tuple[str, float, float]]:
    """The fitted ``(feature, mean, std)`` triples in position order (one small row per feature)."""
    rows = stats.orderBy("position").collect()
    return [(r["feature"], float(r["mean"]), float(r["std"])) for r in rows]


def scaled_columns(params: list[tuple[str, float, float]]) -> list:
    """Column expressions ``(x - mean) / std`` for each feature, in order."""
    return [((F.col(name).cast("double") - F.lit(mean)) / F.lit(std)).alias(name) for name, mean, std in params]


def standardize(df: DataFrame, params: list[tuple[str, float, float]], keep: list[str], out: str = "features") -> DataFrame:
    """``keep`` columns plus ``out``: the array of scaled features in the fitted order."""
    scaled = [((F.col(name).cast("double") - F.lit(mean)) / F.lit(std)) for name, mean, std in params]
    return df.select(*keep, F.array(*scaled).alias(out))


def scaler_from_rows(spark: SparkSession, params: list[tuple[str, float, float]]) -> DataFrame:
    rows = [(n, i + 1, m, s) for i, (n, m, s) in enumerate(params)]
    return spark.createDataFrame(rows, SCALER_SCHEMA)
