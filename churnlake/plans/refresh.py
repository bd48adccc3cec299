"""Monthly retraining: keep the current churn model, train it further, or replace it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.config import TRAINING, TrainingParams
from churnlake.models import boosting, scaling
from churnlake.plans import featuresets, modeling
from churnlake.plans import registry as registry_jobs
from churnlake.plans.layout import Layout
from churnlake.sources import tables
from churnlake.sources.storage import new_run_id, write_snapshot

OLD_COHORT = "2024-06-30"
NEW_COHORT = "2024-07-31"
# Of models with equal loss the first is put into use.
MODELS = ("current", "continued", "new")
RESULT = "model string, rounds long, test_rows long, test_auc double, test_log_loss double, is_promoted boolean"


def candidate_layout(deployment: Layout, model: str) -> Layout:
    """Where a candidate's bundles are kept, apart from those that scoring loads."""
    return Layout(f"{deployment.root}/refresh/{model}")


def _inputs(cohort: DataFrame, bundle: boosting.Bundle) -> DataFrame:
    return boosting.model_input(cohort.withColumn("label", F.col("churn").cast("double")), bundle.scaler, ["user_id", "label", "split"])


def continue_model(spark: SparkSession, current: boosting.Bundle, cohort: DataFrame, layout: Layout, run_id: str, p: TrainingParams = TRAINING) -> boosting.Bundle:
    """Train a stored model further on a split cohort, with its own scaler, and store the result."""
    data = _inputs(cohort, current).cache()
    validation = data.where("split = 'validation'")
    fitted = boosting.continue_boosting(current.model, data.where("split = 'train'"), validation, p)
    if fitted.curve:
        # The given model's own rounds come first in the stored curve.
        fitted.curve = [loss / 2 for loss in current.model.evaluateEachIteration(validation)[:-1]] + fitted.curve
    data.unpersist()
    curve = modeling.curve_table(spark, fitted)
    boosting.save_bundle(spark, layout.models, fitted, scaling.scaler_from_rows(spark, current.scaler), run_id, extra={"curve": curve})
    return boosting.load_bundle(spark, layout.models, run_id)


def refresh_model(spark: SparkSession, old: DataFrame, new: DataFrame, deployment: Layout, p: TrainingParams = TRAINING) -> DataFrame:
    """Compare three models on the test users of the ``new`` cohort and put the one with the least log-loss into use.

    'current' is fitted on the ``old`` cohort, 'new' on the new one, and
    'continued' adds rounds fitted on the new one to 'current'.  All are
    stored apart; the promoted one is also stored as the newest bundle that
    scoring loads.  The comparison is kept under the run id.
    """
    run_id = new_run_id(spark, f"{deployment.root}/refresh/comparisons")
    layouts = {model: candidate_layout(deployment, model) for model in MODELS}
    for model, cohort in (("current", old), ("new", new)):
        modeling.train_model(spark, cohort, layouts[model], p, run_id)
    bundles = {model: boosting.load_bundle(spark, layouts[model].models, run_id) for model in ("current", "new")}
    split = modeling.split_rows(new, test=p.test_share, validation=p.validation_share, seed=p.seed).cache()
    bundles["continued"] = continue_model(spark, bundles["current"], split, layouts["continued"], run_id, p)

    test = split.where("split = 'test'")
    test_rows = test.count()
    found = {}
    for model in MODELS:
        scored = boosting.probability(bundles[model].model.transform(_inputs(test, bundles[model])))
        found[model] = modeling.evaluate(scored.withColumn("churn", F.col("label").cast("int")))
    split.unpersist()
    promoted = min(MODELS, key=lambda model: found[model]["log_loss"])
    rows = [(m, bundles[m].model.getNumTrees, test_rows, found[m]["auc"], found[m]["log_loss"], m == promoted) for m in MODELS]
    result = write_snapshot(spark.createDataFrame(rows, RESULT).coalesce(1), f"{deployment.root}/refresh/comparisons", run_id)

    best = bundles[promoted]
    fitted = boosting.FittedModel(best.model, best.model.getNumTrees, [], False)
    boosting.save_bundle(
        spark, deployment.models, fitted, scaling.scaler_from_rows(spark, best.scaler),
        extra={"curve": spark.read.parquet(f"{best.path}/curve")}, evaluation=modeling.evaluation_document(found[promoted]),
    )
    return result


def refresh_churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide on the cohort of 2024-07-31 what becomes of the model trained a month earlier."""
    deployment = modeling.deployment_layout(spark, tables_dir)
    events, registry = tables.app_events(spark, tables_dir), tables.install_registry(spark, tables_dir)
    old, new = (
        write_snapshot(featuresets.training_features(registry_jobs.training_extract(events, registry, day)), f"{deployment.root}/refresh/cohorts/{day}")
        for day in (OLD_COHORT, NEW_COHORT)
    )
    return refresh_model(spark, old, new, deployment)
