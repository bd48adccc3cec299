"""Registry and cohort jobs: backfill, daily merge, audit, cohorts and the raw extracts.

The install registry is insert-only.  Every refresh that adds users writes a
new CSV snapshot and leaves the previous one readable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.config import EVENT_COLUMNS, WINDOWS
from churnlake.functions import day_offset, parse_event_time
from churnlake.operators import installs
from churnlake.plans.events import PARSED_TIME_SQL
from churnlake.plans.layout import Layout, fresh_layout
from churnlake.sources import lake, tables
from churnlake.sources.registry import write_registry_snapshot
from churnlake.sources.storage import write_snapshot

DateLike = str | dt.date

AS_OF = "2024-07-31"

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

BUILD_INSTALL_REGISTRY_SQL = f"""
SELECT user_id, min(ts) AS estimated_install_time
FROM (SELECT user_id, {PARSED_TIME_SQL} AS ts FROM app_events WHERE user_id IS NOT NULL)
WHERE ts IS NOT NULL GROUP BY user_id
"""

NEW_USERS_SQL = """
SELECT DISTINCT user_id FROM app_events
WHERE d >= DATE '2024-07-31' - 20 AND user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM install_registry)
"""

UPSERT_INSTALL_REGISTRY_SQL = f"""
SELECT user_id, estimated_install_time FROM install_registry
UNION ALL
SELECT user_id, min({PARSED_TIME_SQL}) AS estimated_install_time FROM app_events
WHERE d >= DATE '2024-07-31' - 20 AND user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM install_registry)
GROUP BY user_id
"""

TRAINING_COHORT_SQL = """
SELECT user_id, estimated_install_time FROM install_registry
WHERE CAST(estimated_install_time AS DATE) BETWEEN DATE '2024-07-31' - 121 AND DATE '2024-07-31' - 91
"""

SCORING_COHORT_SQL = f"""
SELECT user_id, estimated_install_time FROM ({UPSERT_INSTALL_REGISTRY_SQL})
WHERE CAST(estimated_install_time AS DATE) = DATE '2024-07-31' - 8
"""

COHORT_SCAN_BOUNDS_SQL = f"""
SELECT min(CAST(estimated_install_time AS DATE)) AS scan_start,
       max(CAST(estimated_install_time AS DATE)) + 90 AS scan_end
FROM ({TRAINING_COHORT_SQL})
"""

EXTRACT_TRAINING_EVENTS_SQL = f"""
WITH c AS ({TRAINING_COHORT_SQL}),
b AS ({COHORT_SCAN_BOUNDS_SQL}),
r AS (
  SELECT e.user_id, {PARSED_TIME_SQL} AS event_time, e.event_type, e.session_id, e.country, e.device_type,
         e.paying, c.estimated_install_time
  FROM app_events e JOIN c USING (user_id), b
  WHERE e.d BETWEEN b.scan_start AND b.scan_end
),
x AS (
  SELECT *, floor((epoch_us(event_time) - epoch_us(estimated_install_time)) / 86400000000.0)::BIGINT
            AS days_after_install
  FROM r
)
SELECT * FROM x WHERE days_after_install BETWEEN 0 AND 90
"""

EXTRACT_SCORING_EVENTS_SQL = f"""
SELECT user_id, {PARSED_TIME_SQL} AS event_time, event_type, session_id, country, device_type, paying
FROM app_events
WHERE d >= DATE '2024-07-31' - 20 AND user_id IN (SELECT user_id FROM ({SCORING_COHORT_SQL}))
"""

AUDIT_INSTALL_REGISTRY_SQL = f"""
WITH l AS ({BUILD_INSTALL_REGISTRY_SQL})
SELECT coalesce(r.user_id, l.user_id) AS user_id, r.estimated_install_time AS registry_time,
       l.estimated_install_time AS lake_time,
       CASE WHEN r.user_id IS NULL THEN 'missing'
            WHEN l.user_id IS NULL THEN 'orphan'
            WHEN r.estimated_install_time > l.estimated_install_time THEN 'later'
            WHEN r.estimated_install_time < l.estimated_install_time THEN 'earlier'
            ELSE 'match' END AS status
FROM install_registry r FULL OUTER JOIN l ON r.user_id = l.user_id
"""

# ---------------------------------------------------------------------------
# Pipeline steps on DataFrames
# ---------------------------------------------------------------------------


def backfill_registry(events: DataFrame, layout: Layout, run_id: str | None = None) -> DataFrame:
    """Recompute the registry from every lake partition (two columns) and write it as a CSV snapshot."""
    first = installs.first_seen(events.select("user_id", "event_time"))
    return write_registry_snapshot(first, layout.registry, run_id)


def refresh_registry(
    registry: DataFrame, lookback: DataFrame, layout: Layout | None, run_id: str | None = None
) -> tuple[DataFrame, int]:
    """Merge the lookback window's new users into the registry.

    Returns the merged registry and the number of added users.  With a
    layout, the merged registry is written as a new snapshot when it grew.
    """
    added = installs.registry_additions(registry, lookback)
    if layout is not None:
        added = write_snapshot(added, f"{layout.root}/registry_additions", run_id)
    n_added = added.count()
    merged = registry.select("user_id", "estimated_install_time").unionByName(added)
    if n_added and layout is not None:
        merged = write_registry_snapshot(merged, layout.registry, run_id)
    return merged, n_added


def training_extract(
    events: DataFrame,
    registry: DataFrame,
    as_of: DateLike,
    horizon: int = WINDOWS.horizon,
    lake_root: str | None = None,
) -> DataFrame:
    """Days 0..``horizon`` of the training cohort's raw events, with registered install time and day offset.

    The cohort's scan bounds are computed first (one small row) and become
    literal partition filters, so only the partitions between them are read.
    With ``lake_root`` the partitioned lake is scanned, skipping missing days
    and stray files; otherwise ``events`` is filtered on ``d``.
    """
    cohort = installs.require_rows(installs.cohort_by_window(registry, as_of), "training cohort")
    bounds = installs.cohort_scan_bounds(cohort, horizon).first()
    spark = events.sparkSession
    if lake_root is not None:
        rows = lake.read_event_lake(spark, lake_root, bounds.scan_start, bounds.scan_end, EVENT_COLUMNS)
    else:
        rows = lake.partition_range(events, bounds.scan_start, bounds.scan_end)
    rows = installs.join_cohort(rows, cohort.select("user_id", "estimated_install_time"))
    t = parse_event_time("event_time")
    out = rows.select(
        "user_id",
        t.alias("event_time"),
        "event_type",
        "session_id",
        "country",
        "device_type",
        "paying",
        "estimated_install_time",
    ).withColumn("days_after_install", day_offset("estimated_install_time", "event_time"))
    out = out.where(F.col("days_after_install").between(0, horizon))
    return installs.require_rows(out, "training cohort events")


def scoring_extract(
    events: DataFrame,
    registry: DataFrame,
    as_of: DateLike,
    lookback_days: int = WINDOWS.lookback_days,
    days_ago: int = WINDOWS.scoring_age,
    layout: Layout | None = None,
    run_id: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Register the lookback window's new users, then return the lookback rows of the target day's users.

    Returns ``(extract, merged_registry)``.  Raises on an empty scan or when
    nobody installed on the target day.
    """
    lookback = lake.scan_lookback_events(events, as_of, lookback_days)
    merged, _ = refresh_registry(registry, lookback, layout, run_id)
    target = installs.require_rows(installs.cohort_by_day(merged, as_of, days_ago), "scoring cohort")
    rows = installs.join_cohort(lookback, target.select("user_id").distinct())
    extract = rows.select(
        "user_id",
        F.col("event_time_ts").alias("event_time"),
        "event_type",
        "session_id",
        "country",
        "device_type",
        "paying",
    )
    return extract, merged


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def build_install_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the registry from the whole lake and return the CSV snapshot read back."""
    return backfill_registry(tables.app_events(spark, tables_dir), fresh_layout(spark, "build_install_registry"))


def new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    lookback = lake.lookback_rows(tables.app_events(spark, tables_dir), AS_OF, WINDOWS.lookback_days)
    return installs.new_users(lookback, tables.install_registry(spark, tables_dir))


def upsert_install_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    lookback = lake.scan_lookback_events(tables.app_events(spark, tables_dir), AS_OF, WINDOWS.lookback_days)
    merged, _ = refresh_registry(
        tables.install_registry(spark, tables_dir), lookback, fresh_layout(spark, "upsert_install_registry")
    )
    return merged


def training_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    cohort = installs.cohort_by_window(tables.install_registry(spark, tables_dir), AS_OF)
    return installs.require_rows(cohort, "training cohort")


def scoring_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    lookback = lake.scan_lookback_events(tables.app_events(spark, tables_dir), AS_OF, WINDOWS.lookback_days)
    merged, _ = refresh_registry(tables.install_registry(spark, tables_dir), lookback, None)
    return installs.require_rows(installs.cohort_by_day(merged, AS_OF, WINDOWS.scoring_age), "scoring cohort")


def cohort_scan_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return installs.cohort_scan_bounds(training_cohort(spark, tables_dir), WINDOWS.horizon)


def audit_install_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the stored registry with first-seen times recomputed from the whole lake."""
    stored = tables.install_registry(spark, tables_dir).select(
        "user_id", F.col("estimated_install_time").alias("registry_time")
    )
    lake_first = installs.first_seen(tables.app_events(spark, tables_dir)).select(
        "user_id", F.col("estimated_install_time").alias("lake_time")
    )
    both = stored.join(lake_first, "user_id", "full_outer")
    status = (
        F.when(F.col("registry_time").isNull(), "missing")
        .when(F.col("lake_time").isNull(), "orphan")
        .when(F.col("registry_time") > F.col("lake_time"), "later")
        .when(F.col("registry_time") < F.col("lake_time"), "earlier")
        .otherwise("match")
    )
    return both.select("user_id", "registry_time", "lake_time", status.alias("status"))


def extract_training_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the training cohort's days 0..90 and write it as a new snapshot."""
    layout = fresh_layout(spark, "extract_training_events")
    extract = training_extract(tables.app_events(spark, tables_dir), tables.install_registry(spark, tables_dir), AS_OF)
    return write_snapshot(extract, layout.train_raw)


def extract_scoring_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register new users, extract the target day's users' lookback rows, and write both snapshots."""
    layout = fresh_layout(spark, "extract_scoring_events")
    extract, _ = scoring_extract(
        tables.app_events(spark, tables_dir), tables.install_registry(spark, tables_dir), AS_OF, layout=layout
    )
    return write_snapshot(extract, layout.inference_raw)

