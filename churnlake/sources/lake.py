"""The event lake: Parquet partitioned by arrival date ``d``, one folder per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake import schemas
from churnlake.config import EVENT_COLUMNS
from churnlake.functions import parse_event_time

DateLike = str | dt.date


def _date(value: DateLike) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def write_event_lake(events: DataFrame, root: str, max_records_per_file: int = 5_000_000, **options: str) -> None:
    """Write events as ``<root>/d=YYYY-MM-DD/*.parquet``.

    No shuffle: each task sorts its own rows by ``d`` and writes one file per
    day it holds.  A day larger than one task is spread over several tasks'
    files rather than funnelled into one writer.
    """
    (
        events.sortWithinPartitions("d")
        .write.mode("errorifexists")
        .options(maxRecordsPerFile=max_records_per_file, **options)
        .partitionBy("d")
        .parquet(root)
    )


def _lake_schema(columns: list[str]) -> T.StructType:
    fields = [schemas.APP_EVENTS[c] for c in columns if c != "d"]
    return T.StructType(fields + [schemas.APP_EVENTS["d"]])


def read_event_lake(
    spark: SparkSession,
    root: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
    columns: list[str] | tuple[str, ...] = EVENT_COLUMNS,
    tolerant: bool = True,
) -> DataFrame:
    """Read the lake partitions with ``start <= d <= end`` (either bound optional).

    The schema is declared, so a column missing from a file reads as null, and
    the filter on ``d`` prunes partitions before any file is listed for reading.
    Days without a partition give no rows.  With ``tolerant`` (the training
    scan), files not named ``*.parquet`` are skipped; a damaged Parquet file
    always raises, so no rows go missing unseen.
    ``event_time_ts`` is the parsed event time, null when unparseable; no row is dropped.
    """
    reader = spark.read.schema(_lake_schema(list(columns))).option("basePath", root)
    if tolerant:
        reader = reader.option("pathGlobFilter", "*.parquet")
    df = reader.parquet(root)
    if start is not None:
        df = df.where(F.col("d") >= F.lit(_date(start)))
    if end is not None:
        df = df.where(F.col("d") <= F.lit(_date(end)))
    out = [c for c in columns if c != "d"] + ["d"]
    df = df.select(*out)
    if "event_time" in columns:
        df = df.withColumn("event_time_ts", parse_event_time("event_time"))
    return df


def lookback_rows(events: DataFrame, as_of: DateLike, lookback_days: int) -> DataFrame:
    """Rows with ``d >= as_of - lookback_days``; no upper bound, so late partitions count too."""
    return events.where(F.col("d") >= F.date_sub(F.lit(_date(as_of)), lookback_days))


def scan_lookback_events(events: DataFrame, as_of: DateLike, lookback_days: int) -> DataFrame:
    """The daily scoring scan: the seven event columns and ``d`` of the lookback rows, plus the parsed time.

    Raises when no row qualifies.
    """
    rows = lookback_rows(events, as_of, lookback_days).select(*EVENT_COLUMNS, "d")
    rows = rows.withColumn("event_time_ts", parse_event_time("event_time"))
    if rows.isEmpty():
        raise ValueError(f"empty scan: no lake rows from {as_of} minus {lookback_days} days")
    return rows


def partition_range(events: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Rows with ``start <= d <= end``."""
    return events.where(F.col("d").between(F.lit(_date(start)), F.lit(_date(end))))
