"""Bounded samples of labelled documents for training on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.llm.common import hash_share


def remainder(id_column: str, parts: int) -> Column:
    """A fixed part 0..parts-1 of a row by the CRC-32 of its id's text; a null id is in part 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows (id, text, label), or all if fewer, chosen by a hash of the id.

    ``labels`` has columns id and label; rows with a null label are left out.
    """
    labels = labels.where("id is not null and label is not null").groupBy("id").agg(F.max("label").alias("label"))
    share = most / max(1, labels.count())
    chosen = labels if share >= 1 else labels.where(hash_share(F.col("id")) < share)
    return docs.join(F.broadcast(chosen), "id")
