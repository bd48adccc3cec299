"""The install registry as a header CSV, one snapshot per refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlake import schemas
from churnlake.sources.storage import read_latest_snapshot, write_snapshot

# Keep microseconds in the CSV text (Spark's default format cuts them to milliseconds) and keep
# surrounding spaces: user ids are compared as exact text, so 'abc ' and 'abc' are different users.
# Ids may be empty or hold quotes, commas, backslashes and line breaks; null has a mark of its own.
CSV_OPTIONS = {
    "header": "true",
    "mode": "FAILFAST",
    "nullValue": "\u0000null",
    "emptyValue": "",
    "quoteAll": "true",
    "escape": '"',
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_registry_snapshot(registry: DataFrame, root: str, run_id: str | None = None, **options: str) -> DataFrame:
    """Write the registry as a new CSV snapshot under ``root`` and return it read back."""
    ordered = registry.select("user_id", "estimated_install_time")
    return write_snapshot(ordered, root, run_id, fmt="csv", **CSV_OPTIONS, **options)


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a registry CSV; an unparseable timestamp is an error, not a null."""
    return (
        spark.read.schema(schemas.INSTALL_REGISTRY)
        .options(**CSV_OPTIONS)
        .csv(path)
    )


def read_latest_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_latest_snapshot(
        spark, root, schema=schemas.INSTALL_REGISTRY, fmt="csv", **CSV_OPTIONS
    )
