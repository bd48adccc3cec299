"""Reading the stored tables of a folder, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlake import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema=None, columns: list[str] | None = None) -> DataFrame:
    """Read Parquet from any Spark file system, optionally with a declared schema and a projection."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def write_parquet(df: DataFrame, path: str, columns: list[str] | None = None) -> DataFrame:
    """Write the chosen columns to a new folder ``path`` and return them read back."""
    out = df.select(*columns) if columns else df
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(out.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_events")


def install_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "install_registry")


def churn_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "churn_scores")


def job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_runs")


def storage_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "storage_listing")
