"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlake.operators.cleaning import clean_events, valid_events
from churnlake.sources import tables
from churnlake.sources.storage import ensure_checkpoint_dir

def cleaned(spark: SparkSession, tables_dir: str, materialize: bool = False) -> DataFrame:
    """The cleaned events of the whole lake.

    With ``materialize``, the rows are written once to the reliable checkpoint
    folder, for jobs that read them in several branches; the lineage is cut
    there, so a lost executor recomputes from the stored rows.
    """
    clean = clean_events(tables.app_events(spark, tables_dir))
    if materialize:
        ensure_checkpoint_dir(spark)
        clean = clean.checkpoint(eager=True)
    return clean


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake's valid events with repeated rows left in, for reports that repeats do not change."""
    return valid_events(tables.app_events(spark, tables_dir))
