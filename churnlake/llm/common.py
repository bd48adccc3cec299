"""Reading the text tables and storing intermediate results."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.sources.storage import job_folder

# Ids up to this many are sent to every executor (16 MB of longs); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint storage and read it back.

    Later steps start from the stored rows, so a lost executor recomputes nothing before them.
    """
    spark = df.sparkSession
    path = job_folder(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_ids(df: DataFrame, ids: DataFrame, column: str, how: str) -> DataFrame:
    """Join ``df`` with a narrow table of ids on ``column``, without moving ``df`` if the ids are few.

    ``ids`` should be stored: it is counted first, and broadcast only up to ``BROADCAST_IDS`` rows.
    """
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return df.join(ids, column, how)


def keep_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the stored, distinct ``ids``."""
    return join_ids(df, ids, column, "left_semi")


def drop_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not among the stored ``ids``."""
    return join_ids(df, ids, column, "left_anti")


def hash_share(column: Column, seed: int = 0) -> Column:
    """A fixed pseudo-random share in [0, 1) of a value, the same in every run."""
    return F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def text_slices(batch: pa.RecordBatch, limit: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows holding about ``limit`` bytes of ``text``, or one longer row."""
    lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths.astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def release_unused() -> None:
    """Give free memory back at the end of a task: Spark keeps the idle worker beside later stages."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    # The C library returns only what lies at the end of its heap unless it is asked for the rest.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
