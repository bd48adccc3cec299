"""Cohort and retention reports against their reference SQL."""

from __future__ import annotations

import pytest

from churnlake.plans import events
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    ("install_cohort_retention", events.install_cohort_retention, events.INSTALL_COHORT_RETENTION_SQL),
    ("weekly_retention_matrix", events.weekly_retention_matrix, events.WEEKLY_RETENTION_MATRIX_SQL),
    ("churn_rate_by_install_week", events.churn_rate_by_install_week, events.CHURN_RATE_BY_INSTALL_WEEK_SQL),
    ("churn_rate_by_segment", events.churn_rate_by_segment, events.CHURN_RATE_BY_SEGMENT_SQL),
    ("notification_opt_in_by_cohort", events.notification_opt_in_by_cohort, events.NOTIFICATION_OPT_IN_BY_COHORT_SQL),
    ("early_paying_conversion", events.early_paying_conversion, events.EARLY_PAYING_CONVERSION_SQL),
    ("feature_means_by_install_date", events.feature_means_by_install_date, events.FEATURE_MEANS_BY_INSTALL_DATE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    n = assert_same_rows(job(spark, sf001), duck(sf001), sql)
    assert n > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)
