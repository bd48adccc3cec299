"""Registry, cohort and extract jobs against their reference SQL."""

from __future__ import annotations

import pytest

from churnlake.operators import installs
from churnlake.plans import featuresets, registry
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    ("build_install_registry", registry.build_install_registry, registry.BUILD_INSTALL_REGISTRY_SQL),
    ("new_users", registry.new_users, registry.NEW_USERS_SQL),
    ("upsert_install_registry", registry.upsert_install_registry, registry.UPSERT_INSTALL_REGISTRY_SQL),
    ("training_cohort", registry.training_cohort, registry.TRAINING_COHORT_SQL),
    ("scoring_cohort", registry.scoring_cohort, registry.SCORING_COHORT_SQL),
    ("cohort_scan_bounds", registry.cohort_scan_bounds, registry.COHORT_SCAN_BOUNDS_SQL),
    ("audit_install_registry", registry.audit_install_registry, registry.AUDIT_INSTALL_REGISTRY_SQL),
    ("extract_training_events", registry.extract_training_events, registry.EXTRACT_TRAINING_EVENTS_SQL),
    ("extract_scoring_events", registry.extract_scoring_events, registry.EXTRACT_SCORING_EVENTS_SQL),
    ("build_training_features", featuresets.build_training_features, featuresets.BUILD_TRAINING_FEATURES_SQL),
    ("build_scoring_features", featuresets.build_scoring_features, featuresets.BUILD_SCORING_FEATURES_SQL),
    ("stage_row_counts", featuresets.stage_row_counts, featuresets.STAGE_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    n = assert_same_rows(job(spark, sf001), duck(sf001), sql)
    assert n > 0


def test_cohort_join_with_a_dominant_user_matches_a_plain_join(spark):
    users = ["busy"] * 5000 + [f"u{i}" for i in range(300)] * 3 + [None] * 4
    events = spark.createDataFrame(list(enumerate(users)), "event long, user_id string").repartition(4)
    cohort = spark.createDataFrame([("busy", 1), ("u1", 2), ("u2", 3), ("u2", 4), ("absent", 5)], "user_id string, value int")
    columns = ["user_id", "event", "value"]
    expected = events.join(cohort, "user_id").select(columns).collect()
    assert sorted(installs.join_cohort(events, cohort).select(columns).collect()) == sorted(expected)
    assert installs.join_cohort(events, cohort.where("false")).isEmpty()
