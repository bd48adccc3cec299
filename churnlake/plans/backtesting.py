"""Jobs over the churn-score log: back-tests against observed churn, monitoring, explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.config import FEATURE_COLUMNS
from churnlake.operators import attributions, backtest, calibration, labels
from churnlake.operators.installs import user_installs
from churnlake.plans.common import valid
from churnlake.plans.events import CLEAN_EVENTS_SQL, days_ctes
from churnlake.sources import tables

# Installs up to this date have their whole day 30..90 window inside the lake.
LAST_MATURE_INSTALL = "2024-05-01"

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

BACKTEST_LABELS_SQL = f"""
WITH {days_ctes(CLEAN_EVENTS_SQL)},
lab AS (
  SELECT user_id, CASE WHEN count(*) FILTER (WHERE day BETWEEN 30 AND 90) > 0 THEN 0 ELSE 1 END::INTEGER AS churn
  FROM ev GROUP BY user_id
),
m AS (
  SELECT inst.user_id, lab.churn FROM inst JOIN lab USING (user_id)
  WHERE CAST(inst.install_time AS DATE) <= DATE '{LAST_MATURE_INSTALL}'
)
SELECT s.run_tag, s.as_of, s.user_id, s.churn_probability, s.model_version, m.churn
FROM churn_scores s JOIN m ON s.user_id = m.user_id
"""

# Exact AUC by brute force over all positive-negative pairs of a group.
_PAIR_AUC_SQL = """
pairs AS (
  SELECT p.{key} AS {key},
         sum(CASE WHEN p.churn_probability > n.churn_probability THEN 1.0
                  WHEN p.churn_probability = n.churn_probability THEN 0.5 ELSE 0.0 END) AS wins,
         count(*) AS n_pairs
  FROM b p JOIN b n ON p.{key} = n.{key} AND p.churn = 1 AND n.churn = 0
  GROUP BY p.{key}
)"""

ROC_AUC_BY_RUN_SQL = f"""
WITH b AS ({BACKTEST_LABELS_SQL}),
{_PAIR_AUC_SQL.format(key="run_tag")},
c AS (SELECT run_tag, count(*) AS row_count, count(*) FILTER (WHERE churn = 1) AS positives FROM b GROUP BY run_tag)
SELECT c.run_tag, c.row_count::BIGINT AS row_count, c.positives::BIGINT AS positives,
       round(pairs.wins / pairs.n_pairs, 6) AS auc
FROM c LEFT JOIN pairs USING (run_tag)
"""

LOG_LOSS_BY_RUN_SQL = f"""
WITH b AS ({BACKTEST_LABELS_SQL}),
c AS (SELECT *, least(greatest(churn_probability, 1e-15), 1 - 1e-15) AS p FROM b)
SELECT run_tag, count(*)::BIGINT AS row_count,
       round(avg(-(churn * ln(p) + (1 - churn) * ln(1 - p))), 6) AS log_loss
FROM c GROUP BY run_tag
"""

THRESHOLD_METRICS_BY_RUN_SQL = f"""
WITH b AS ({BACKTEST_LABELS_SQL}),
c AS (SELECT *, CASE WHEN churn_probability > 0.5 THEN 1 ELSE 0 END AS pred FROM b),
g AS (
  SELECT run_tag, count(*) AS row_count, count(*) FILTER (WHERE pred = 1) AS predicted_positive,
         count(*) FILTER (WHERE pred = 1 AND churn = 1) AS true_positive,
         count(*) FILTER (WHERE pred = churn) AS correct
  FROM c GROUP BY run_tag
)
SELECT run_tag, row_count::BIGINT AS row_count, predicted_positive::BIGINT AS predicted_positive,
       true_positive::BIGINT AS true_positive, round(correct / row_count, 6) AS accuracy,
       round(CASE WHEN predicted_positive = 0 THEN 0 ELSE true_positive / predicted_positive END, 6) AS precision
FROM g
"""

SCORE_CALIBRATION_SQL = f"""
WITH b AS ({BACKTEST_LABELS_SQL})
SELECT run_tag, least(floor(churn_probability * 10), 9)::INTEGER AS band, count(*)::BIGINT AS row_count,
       round(avg(churn_probability::DECIMAL(24,12)), 6) AS mean_probability, round(avg(churn), 6) AS observed_rate
FROM b GROUP BY 1, 2
"""

BACKTEST_BY_MODEL_VERSION_SQL = f"""
WITH b AS ({BACKTEST_LABELS_SQL}),
{_PAIR_AUC_SQL.format(key="model_version")},
c AS (
  SELECT model_version, count(DISTINCT run_tag) AS runs, count(*) AS row_count,
         avg(churn_probability::DECIMAL(24,12)) AS mean_probability, avg(churn) AS observed_rate
  FROM b GROUP BY model_version
)
SELECT c.model_version, c.runs::BIGINT AS runs, c.row_count::BIGINT AS row_count,
       round(c.mean_probability, 6) AS mean_probability, round(c.observed_rate, 6) AS observed_rate,
       round(pairs.wins / pairs.n_pairs, 6) AS auc
FROM c LEFT JOIN pairs USING (model_version)
"""

TOP_RISK_USERS_BY_RUN_SQL = """
WITH u AS (SELECT run_tag, user_id, max(churn_probability) AS p FROM churn_scores GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY run_tag ORDER BY p DESC, user_id ASC) AS rank FROM u)
SELECT run_tag, rank::INTEGER AS rank, user_id, round(p, 6) AS churn_probability FROM r WHERE rank <= 100
"""

SCORE_DISTRIBUTION_BY_RUN_SQL = """
SELECT run_tag, max(as_of) AS as_of, max(model_version) AS model_version, count(*)::BIGINT AS row_count,
       count(DISTINCT user_id)::BIGINT AS users, round(avg(churn_probability::DECIMAL(24,12)), 6) AS mean_probability,
       round(min(churn_probability), 6) AS min_probability, round(max(churn_probability), 6) AS max_probability,
       count(*) FILTER (WHERE churn_probability >= 0.7)::BIGINT AS flagged
FROM churn_scores GROUP BY run_tag
"""

LATEST_PREDICTIONS_SQL = """
SELECT run_tag, as_of, user_id, round(churn_probability, 6) AS churn_probability, model_version
FROM churn_scores WHERE run_tag = (SELECT max(run_tag) FROM churn_scores)
"""

CURRENT_CHURN_RISK_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY run_tag DESC, churn_probability DESC, as_of DESC, model_version DESC) AS rn
  FROM churn_scores
)
SELECT user_id, run_tag, as_of, round(churn_probability, 6) AS churn_probability, model_version,
       (churn_probability >= 0.7)::INTEGER AS churn_label
FROM r WHERE rn = 1
"""

_FEATURE_LIST_SQL = "[" + ", ".join(f"'{c}'" for c in FEATURE_COLUMNS) + "]"

TOP_ATTRIBUTIONS_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS rid, * FROM churn_scores WHERE attributions IS NOT NULL),
e AS (SELECT rid, unnest(attributions) AS v, generate_subscripts(attributions, 1) AS i FROM s),
r AS (
  SELECT rid, i, v, row_number() OVER (PARTITION BY rid ORDER BY abs(v) DESC, i DESC) AS k
  FROM e WHERE v IS NOT NULL
),
t AS (
  SELECT rid,
         max(CASE WHEN k = 1 THEN list_extract({_FEATURE_LIST_SQL}, i) END) AS top1_feature,
         max(CASE WHEN k = 2 THEN list_extract({_FEATURE_LIST_SQL}, i) END) AS top2_feature,
         max(CASE WHEN k = 3 THEN list_extract({_FEATURE_LIST_SQL}, i) END) AS top3_feature,
         max(CASE WHEN k = 1 THEN v END) AS top1_shap_value,
         max(CASE WHEN k = 2 THEN v END) AS top2_shap_value,
         max(CASE WHEN k = 3 THEN v END) AS top3_shap_value
  FROM r GROUP BY rid
)
SELECT s.run_tag, s.user_id, round(s.churn_probability, 6) AS churn_probability,
       (s.churn_probability >= 0.5)::INTEGER AS churn_label,
       t.top1_feature, t.top2_feature, t.top3_feature,
       round(t.top1_shap_value, 6) AS top1_shap_value, round(t.top2_shap_value, 6) AS top2_shap_value,
       round(t.top3_shap_value, 6) AS top3_shap_value
FROM s LEFT JOIN t USING (rid)
"""

MEAN_ABS_ATTRIBUTION_SQL = f"""
WITH e AS (
  SELECT run_tag, unnest(attributions) AS v, generate_subscripts(attributions, 1) AS i
  FROM churn_scores WHERE attributions IS NOT NULL
)
SELECT run_tag, list_extract({_FEATURE_LIST_SQL}, i) AS feature, count(*)::BIGINT AS row_count,
       round(avg(abs(v)), 6) AS mean_abs, round(avg(v), 6) AS mean_signed
FROM e WHERE v IS NOT NULL GROUP BY run_tag, i
"""

# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def _backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = valid(spark, tables_dir)
    return backtest.backtest_labels(
        tables.churn_scores(spark, tables_dir), user_installs(clean), labels.churn_labels(clean), LAST_MATURE_INSTALL
    )


def backtest_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _backtest(spark, tables_dir)


def roc_auc_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.exact_auc(_backtest(spark, tables_dir), ["run_tag"])


def approx_auc_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.approx_auc(_backtest(spark, tables_dir), ["run_tag"])


def log_loss_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.log_loss_by_run(_backtest(spark, tables_dir))


def threshold_metrics_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.threshold_metrics_by_run(_backtest(spark, tables_dir), threshold=0.5)


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.score_calibration(_backtest(spark, tables_dir))


def backtest_by_model_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.backtest_by_model_version(_backtest(spark, tables_dir))


def top_risk_users_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.top_risk_users_by_run(tables.churn_scores(spark, tables_dir), k=100)


def score_distribution_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.score_distribution_by_run(tables.churn_scores(spark, tables_dir), threshold=0.7)


def latest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.latest_predictions(tables.churn_scores(spark, tables_dir))


def current_churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the whole score log into the per-user current-risk table.

    The merge is order-free and idempotent, so merging all runs in one batch
    equals merging them one by one.
    """
    return backtest.merge_current_risk(None, tables.churn_scores(spark, tables_dir), threshold=0.7)


def top_attributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = tables.churn_scores(spark, tables_dir).where(F.col("attributions").isNotNull())
    labelled = scores.select(
        "run_tag",
        "user_id",
        "churn_probability",
        (F.col("churn_probability") >= 0.5).cast("int").alias("churn_label"),
        "attributions",
    )
    top = attributions.top_k_attributions(labelled, k=3).drop("attributions")
    return top


def mean_abs_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attributions.mean_abs_attribution(tables.churn_scores(spark, tables_dir))


def recalibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct the newest run's probabilities by the churn observed for all earlier scores."""
    fit = calibration.fit_isotonic(_backtest(spark, tables_dir))
    newest = backtest.latest_predictions(tables.churn_scores(spark, tables_dir))
    return calibration.calibrate(newest, fit).select("run_tag", "user_id", "churn_probability", "calibrated_probability")
