"""Score-log jobs against their reference SQL."""

from __future__ import annotations

import pytest

from churnlake.plans import backtesting as bt
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    ("backtest_labels", bt.backtest_labels, bt.BACKTEST_LABELS_SQL),
    ("roc_auc_by_run", bt.roc_auc_by_run, bt.ROC_AUC_BY_RUN_SQL),
    ("log_loss_by_run", bt.log_loss_by_run, bt.LOG_LOSS_BY_RUN_SQL),
    ("threshold_metrics_by_run", bt.threshold_metrics_by_run, bt.THRESHOLD_METRICS_BY_RUN_SQL),
    ("score_calibration", bt.score_calibration, bt.SCORE_CALIBRATION_SQL),
    ("backtest_by_model_version", bt.backtest_by_model_version, bt.BACKTEST_BY_MODEL_VERSION_SQL),
    ("top_risk_users_by_run", bt.top_risk_users_by_run, bt.TOP_RISK_USERS_BY_RUN_SQL),
    ("score_distribution_by_run", bt.score_distribution_by_run, bt.SCORE_DISTRIBUTION_BY_RUN_SQL),
    ("latest_predictions", bt.latest_predictions, bt.LATEST_PREDICTIONS_SQL),
    ("current_churn_risk", bt.current_churn_risk, bt.CURRENT_CHURN_RISK_SQL),
    ("top_attributions", bt.top_attributions, bt.TOP_ATTRIBUTIONS_SQL),
    ("mean_abs_attribution", bt.mean_abs_attribution, bt.MEAN_ABS_ATTRIBUTION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    n = assert_same_rows(job(spark, sf001), duck(sf001), sql)
    assert n > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_approx_auc_within_tolerance(spark, sf001):
    exact = {r.run_tag: r.auc for r in bt.roc_auc_by_run(spark, sf001).collect()}
    approx = bt.approx_auc_by_run(spark, sf001).collect()
    assert approx
    for r in approx:
        assert exact[r.run_tag] is not None
        assert abs(r.auc_approx - exact[r.run_tag]) <= 0.01
    both_classes = {k for k, v in exact.items() if v is not None}
    assert {r.run_tag for r in approx} == both_classes
