"""Choosing model columns from a table's schema, and turning probabilities into labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType, T.BooleanType)
CATEGORICAL_PREFIXES = ("country", "device_type")


@dataclass(frozen=True)
class FeatureColumns:
    key: str
    label: str | None
    numeric: list[str]
    categorical: list[str]


def select_feature_columns(df: DataFrame, key: str = "user_id", label: str | None = "churn") -> FeatureColumns:
    """Split a feature table's columns into key, label, numeric features and segment columns, by schema."""
    numeric, categorical = [], []
    for f in df.schema.fields:
        if f.name in (key, label):
            continue
        if isinstance(f.dataType, NUMERIC):
            numeric.append(f.name)
        elif isinstance(f.dataType, T.StringType) and f.name.startswith(CATEGORICAL_PREFIXES):
            categorical.append(f.name)
    return FeatureColumns(key, label if label in df.columns else None, numeric, categorical)


def threshold_label(df: DataFrame, threshold: float, probability: str = "churn_probability", out: str = "churn_label") -> DataFrame:
    """``out`` = 1 when the probability is at or above ``threshold``, else 0."""
    return df.withColumn(out, (F.col(probability) >= F.lit(threshold)).cast("int"))
