"""Load checks on the raw lake: per-partition inventory and arrival lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions import calendar_date, in_event_range, parse_event_time


def partition_stats(raw: DataFrame) -> DataFrame:
    """Per partition ``d``: rows, distinct non-null users, null users, and the range of parseable times."""
    ts = parse_event_time("event_time")
    return raw.groupBy("d").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("user_id").isNull()).alias("null_users"),
        F.min(ts).alias("min_event_time"),
        F.max(ts).alias("max_event_time"),
    )


def late_arrivals(raw: DataFrame, late_days: int = 1, very_late_days: int = 7) -> DataFrame:
    """Per partition ``d``: parseable in-range rows, and how many days after their event date they landed."""
    ts = parse_event_time("event_time")
    rows = raw.select("d", ts.alias("t")).where(F.col("t").isNotNull() & in_event_range("t"))
    lag = F.datediff(F.col("d"), calendar_date("t"))
    rows = rows.select("d", lag.alias("lag"))
    return rows.groupBy("d").agg(
        F.count(F.lit(1)).alias("parsed_rows"),
        F.count_if(F.col("lag") >= late_days).alias("late_rows"),
        F.count_if(F.col("lag") >= very_late_days).alias("very_late_rows"),
        F.max("lag").cast("long").alias("max_lag_days"),
        F.avg("lag").alias("mean_lag_days"),
    )
