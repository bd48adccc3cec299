"""Carrying out users' deletion requests across the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators.erasure import erase, erased_counts, requested_users
from churnlake.plans.layout import Layout, fresh_layout
from churnlake.sources import tables
from churnlake.sources.lake import write_event_lake
from churnlake.sources.registry import write_registry_snapshot
from churnlake.sources.storage import new_run_id, write_snapshot, write_text_file

# A snapshot counts once its marker exists, so it is written without one and marked after the check.
UNMARKED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
REPORT = "table_name string, rows_before long, rows_erased long, users_erased long, rows_after long"

# The stand-in requests: users scored in March 2024.
ERASE_USERS_SQL = """
WITH asked AS (SELECT DISTINCT user_id FROM churn_scores WHERE as_of BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'),
t AS (
  SELECT 'app_events' AS table_name, user_id FROM app_events
  UNION ALL SELECT 'install_registry', user_id FROM install_registry
  UNION ALL SELECT 'churn_scores', user_id FROM churn_scores
)
SELECT n.table_name, count(t.table_name)::BIGINT AS rows_before, count(a.user_id)::BIGINT AS rows_erased,
       count(DISTINCT a.user_id)::BIGINT AS users_erased, (count(t.table_name) - count(a.user_id))::BIGINT AS rows_after
FROM (VALUES ('app_events'), ('install_registry'), ('churn_scores')) n(table_name)
LEFT JOIN t USING (table_name) LEFT JOIN asked a USING (user_id)
GROUP BY n.table_name
"""


def erase_from_tables(events: DataFrame, registry: DataFrame, scores: DataFrame, requests: DataFrame, layout: Layout) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write the event lake, the registry and the score log without the requested users.

    Each table becomes a new snapshot, the lake partitioned by ``d``.  All
    three are read back and checked before any of them is marked complete: a
    requested user who is left, or a row too few, is an error, and readers keep
    to the older snapshots.  Returns one report row per table, and the new tables.
    """
    spark = events.sparkSession
    users = requested_users(requests)

    def write_lake(kept: DataFrame, root: str, run_id: str) -> DataFrame:
        write_event_lake(kept, f"{root}/{run_id}", **UNMARKED)
        return spark.read.schema(kept.schema).parquet(f"{root}/{run_id}")

    jobs = {
        "app_events": (events, f"{layout.root}/app_events", write_lake),
        "install_registry": (registry, layout.registry, lambda kept, root, run_id: write_registry_snapshot(kept, root, run_id, **UNMARKED)),
        "churn_scores": (scores, f"{layout.root}/churn_scores", lambda kept, root, run_id: write_snapshot(kept, root, run_id, **UNMARKED)),
    }
    report, written, paths = [], {}, []
    for name, (table, root, write) in jobs.items():
        run_id = new_run_id(spark, root)
        rows = table.count()
        erased, found = erased_counts(table, users)
        written[name] = write(erase(table, users), root, run_id)
        left, after = erased_counts(written[name], users)[0], written[name].count()
        if left or after != rows - erased:
            raise RuntimeError(f"{name}: {left} rows of requested users are left, {after} rows written of {rows - erased}")
        report.append((name, rows, erased, found, after))
        paths.append(f"{root}/{run_id}")
    for path in paths:
        write_text_file(spark, f"{path}/_SUCCESS", "")
    return spark.createDataFrame(report, REPORT), written


def erase_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove the users scored in March 2024 from all tables that name users, and report what was removed."""
    scores = tables.churn_scores(spark, tables_dir)
    requests = scores.where(F.col("as_of").between("2024-03-01", "2024-03-31"))
    events, registry = tables.app_events(spark, tables_dir), tables.install_registry(spark, tables_dir)
    return erase_from_tables(events, registry, scores, requests, fresh_layout(spark, "erase_users"))[0]
