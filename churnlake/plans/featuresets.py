"""Feature tables: the labelled training table and the daily scoring table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators import features, labels
from churnlake.operators.cleaning import clean_events
from churnlake.plans import registry as registry_jobs
from churnlake.plans.events import FEATURE_SELECT_SQL, feature_ctes
from churnlake.plans.layout import fresh_layout

from churnlake.sources import tables
from churnlake.sources.storage import ensure_checkpoint_dir, read_latest_snapshot, write_snapshot


def _clean_extract_sql(extract_sql: str) -> str:
    return f"""
SELECT DISTINCT user_id, event_time, event_type, session_id,
       coalesce(country, 'unknown') AS country, coalesce(device_type, 'unknown') AS device_type,
       coalesce(lower(paying) = 'true', false) AS paying
FROM ({extract_sql})
WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND event_type IS NOT NULL AND session_id IS NOT NULL
  AND session_id <> -1
  AND event_time BETWEEN TIMESTAMP '2018-01-01 00:00:00' AND TIMESTAMP '2030-12-31 00:00:00'
"""


BUILD_TRAINING_FEATURES_SQL = f"""
WITH {feature_ctes(_clean_extract_sql(registry_jobs.EXTRACT_TRAINING_EVENTS_SQL))}
SELECT {FEATURE_SELECT_SQL}, lab.churn
FROM act JOIN ses USING (user_id) JOIN lab USING (user_id)
"""

BUILD_SCORING_FEATURES_SQL = f"""
WITH {feature_ctes(_clean_extract_sql(registry_jobs.EXTRACT_SCORING_EVENTS_SQL))}
SELECT {FEATURE_SELECT_SQL}
FROM act JOIN ses USING (user_id)
"""

STAGE_ROW_COUNTS_SQL = f"""
SELECT 'lake' AS stage, count(*)::BIGINT AS row_count, count(DISTINCT user_id)::BIGINT AS users FROM app_events
UNION ALL
SELECT 'registry', count(*), count(DISTINCT user_id) FROM install_registry
UNION ALL
SELECT 'cohort', count(*), count(DISTINCT user_id) FROM ({registry_jobs.TRAINING_COHORT_SQL})
UNION ALL
SELECT 'cohort_events', count(*), count(DISTINCT user_id) FROM ({registry_jobs.EXTRACT_TRAINING_EVENTS_SQL})
UNION ALL
SELECT 'clean', count(*), count(DISTINCT user_id) FROM ({_clean_extract_sql(registry_jobs.EXTRACT_TRAINING_EVENTS_SQL)})
UNION ALL
SELECT 'features', count(*), count(DISTINCT user_id) FROM ({BUILD_TRAINING_FEATURES_SQL})
"""


def training_features(extract: DataFrame) -> DataFrame:
    """Clean a training extract and compute the 21 features and the churn label per user.

    Install time here is each user's earliest cleaned event of the extract,
    not the registry's time.
    """
    clean = clean_events(extract)
    return features.featurize(clean, labels=labels.churn_labels(clean))


def scoring_features(extract: DataFrame) -> DataFrame:
    """Clean a scoring extract and compute the 21 features per user, without a label."""
    return features.featurize(clean_events(extract))


def build_training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract, then featurise the newest extract snapshot and write the feature table as a snapshot."""
    layout = fresh_layout(spark, "build_training_features")
    extract = registry_jobs.training_extract(
        tables.app_events(spark, tables_dir), tables.install_registry(spark, tables_dir), registry_jobs.AS_OF
    )
    write_snapshot(extract, layout.train_raw)
    newest = read_latest_snapshot(spark, layout.train_raw)
    return write_snapshot(training_features(newest), layout.train_features)


def build_scoring_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract for scoring, then featurise the newest extract snapshot and write the feature table."""
    layout = fresh_layout(spark, "build_scoring_features")
    extract, _ = registry_jobs.scoring_extract(
        tables.app_events(spark, tables_dir), tables.install_registry(spark, tables_dir), registry_jobs.AS_OF, layout=layout
    )
    write_snapshot(extract, layout.inference_raw)
    newest = read_latest_snapshot(spark, layout.inference_raw)
    return write_snapshot(scoring_features(newest), layout.features)


def stage_counts(df: DataFrame, stage: str) -> DataFrame:
    """One row ``(stage, row_count, users)`` with users the distinct non-null user ids."""
    return df.agg(
        F.lit(stage).alias("stage"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("user_id").alias("users"),
    )


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and users at each stage of the training job; fails when the cohort or its events are empty."""
    events = tables.app_events(spark, tables_dir)
    registry = tables.install_registry(spark, tables_dir)
    cohort = registry_jobs.training_cohort(spark, tables_dir)
    extract = registry_jobs.training_extract(events, registry, registry_jobs.AS_OF)
    ensure_checkpoint_dir(spark)
    extract = extract.checkpoint(eager=True)
    clean = clean_events(extract)
    feats = training_features(extract)
    parts = [
        stage_counts(events, "lake"),
        stage_counts(registry, "registry"),
        stage_counts(cohort, "cohort"),
        stage_counts(extract, "cohort_events"),
        stage_counts(clean, "clean"),
        stage_counts(feats, "features"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
