"""Declared schemas of the stored tables; every read names its schema."""

from __future__ import annotations

from pyspark.sql import types as T

APP_EVENTS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("paying", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("event_properties", T.StringType()),
        T.StructField("d", T.DateType()),
    ]
)

# The seven raw event columns (no partition column).
RAW_EVENTS = T.StructType([f for f in APP_EVENTS.fields if f.name not in {"app_version", "event_properties", "d"}])

CLEAN_EVENTS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("paying", T.BooleanType()),
    ]
)

INSTALL_REGISTRY = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("estimated_install_time", T.TimestampNTZType()),
    ]
)

CHURN_SCORES = T.StructType(
    [
        T.StructField("run_tag", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("churn_probability", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("attributions", T.ArrayType(T.DoubleType())),
    ]
)

JOB_RUNS = T.StructType(
    [
        T.StructField("job_run_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("run_tag", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("output_folder", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)

STORAGE_LISTING = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("root", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

TABLES = {
    "app_events": APP_EVENTS,
    "install_registry": INSTALL_REGISTRY,
    "churn_scores": CHURN_SCORES,
    "job_runs": JOB_RUNS,
    "storage_listing": STORAGE_LISTING,
}
