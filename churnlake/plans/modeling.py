"""Model jobs: split, scaler, training run, importances, scoring and explanations.

A deployment keeps its datasets in one :class:`Layout`.  Training writes a
model bundle under ``layout.models``; scoring and explaining load the newest
complete bundle from there and never refit anything.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.config import FEATURE_COLUMNS, THRESHOLDS, TRAINING, WINDOWS, TrainingParams
from churnlake.models import boosting, scaling, treeshap
from churnlake.models.split import stratified_split as split_rows
from churnlake.operators import attributions as attr_ops
from churnlake.operators.backtest import clipped_log_loss_term, exact_auc
from churnlake.plans import featuresets
from churnlake.plans import registry as registry_jobs

from churnlake.plans.layout import Layout, fresh_layout
from churnlake.sources import tables
from churnlake.sources.registry import read_latest_registry
from churnlake.sources.storage import (
    complete_runs,
    new_run_id,
    read_latest_snapshot,
    shared_root,
    utc_run_id,
    write_snapshot,
)

DateLike = str | dt.date
AS_OF = registry_jobs.AS_OF

RUN_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("validation_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("rounds", T.LongType()),
        T.StructField("test_accuracy", T.DoubleType()),
        T.StructField("test_precision", T.DoubleType()),
        T.StructField("test_auc", T.DoubleType()),
        T.StructField("test_log_loss", T.DoubleType()),
    ]
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("run_tag", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("detail", T.StringType()),
    ]
)


def deployment_layout(spark: SparkSession, tables_dir: str) -> Layout:
    """The long-lived layout of the deployment fed by ``tables_dir``, under the shared root."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return Layout(f"{shared_root(spark)}/churnlake/deployments/{key}")


def _date(value: DateLike | None) -> dt.date:
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def record_status(
    spark: SparkSession, layout: Layout, run_tag: str, job: str, as_of: dt.date, status: str,
    started_at: dt.datetime, detail: str = "",
) -> None:
    """Append one stage status row to the deployment's status table."""
    row = [(run_tag, job, as_of, status, started_at, _now(), detail)]
    spark.createDataFrame(row, STATUS_SCHEMA).coalesce(1).write.mode("append").parquet(layout.job_status)


def run_stages(spark: SparkSession, layout: Layout, run_tag: str, as_of: dt.date, stages):
    """Run ``(name, thunk)`` stages in order, recording each status; a failure stops the run."""
    result = None
    for name, stage in stages:
        started = _now()
        try:
            result = stage()
        except Exception as exc:
            record_status(spark, layout, run_tag, name, as_of, "failed", started, repr(exc))
            raise
        record_status(spark, layout, run_tag, name, as_of, "succeeded", started)
    return result


# ---------------------------------------------------------------------------
# Training
# ---------------------------------------------------------------------------


def split_and_scale(features: DataFrame, p: TrainingParams = TRAINING, encoder: PipelineModel | None = None):
    """Stratified split, scaler fitted on the train split, and model inputs for each split."""
    split = split_rows(features, test=p.test_share, validation=p.validation_share, seed=p.seed).cache()
    stats = scaling.fit_scaler(split.where(F.col("split") == "train"), FEATURE_COLUMNS)
    params = scaling.scaler_params(stats)
    data = boosting.model_input(
        split.withColumn("label", F.col("churn").cast("double")), params, ["user_id", "label", "split"], encoder
    ).cache()
    return split, stats, params, data


def evaluate(scored: DataFrame, threshold: float = THRESHOLDS.evaluate) -> dict[str, float]:
    """Accuracy and precision at ``p > threshold``, exact AUC and log-loss of scored rows with ``churn``."""
    pred = (F.col("churn_probability") > threshold).cast("int")
    agg = scored.agg(
        F.avg((pred == F.col("churn")).cast("double")).alias("accuracy"),
        F.coalesce(
            F.try_divide(F.count_if((pred == 1) & (F.col("churn") == 1)).cast("double"), F.count_if(pred == 1)),
            F.lit(0.0),
        ).alias("precision"),
        F.avg(clipped_log_loss_term(F.col("churn_probability"), F.col("churn").cast("double"))).alias("log_loss"),
    ).first()
    auc = exact_auc(scored.withColumn("_all", F.lit(1)), ["_all"]).first()
    return {
        "accuracy": float(agg["accuracy"]),
        "precision": float(agg["precision"]),
        "auc": None if auc is None or auc["auc"] is None else float(auc["auc"]),
        "log_loss": float(agg["log_loss"]),
    }


def curve_table(spark: SparkSession, fitted: boosting.FittedModel) -> DataFrame:
    """``(round, validation_log_loss)`` of a fit; empty without validation rows."""
    return spark.createDataFrame(boosting.validation_curve(fitted), "round int, validation_log_loss double")


def evaluation_document(metrics: dict[str, float]) -> dict:
    """The test metrics in the form that is stored beside a model."""
    return {"binary_classification_metrics": {name: {"value": metrics[name]} for name in ("accuracy", "precision", "auc")}}


def train_model(spark: SparkSession, features: DataFrame, layout: Layout, p: TrainingParams = TRAINING, run_id: str | None = None, encoder: PipelineModel | None = None) -> DataFrame:
    """Split, scale, fit with early stopping, evaluate on the test split, and store the bundle.

    With an ``encoder``, the features' segment indicators are inputs too and the encoder is stored beside the model.

    Writes the bundle (model, scaler with ordered feature names, importances,
    validation curve, evaluation JSON) and appends the run to the runs table.
    Returns the run's metrics row.
    """
    split, stats, params, data = split_and_scale(features, p, encoder)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    fitted = boosting.fit_with_early_stopping(
        data.where(F.col("split") == "train"), data.where(F.col("split") == "validation"), p
    )
    test = data.where(F.col("split") == "test")
    scored = boosting.probability(fitted.model.transform(test)).withColumn("churn", F.col("label").cast("int"))
    metrics = evaluate(scored)
    rid = run_id or utc_run_id()
    boosting.save_bundle(
        spark, layout.models, fitted, stats, rid, names=boosting.input_names(params, encoder),
        extra={"curve": curve_table(spark, fitted)}, evaluation=evaluation_document(metrics), encoder=encoder,
    )
    row = [
        (
            rid,
            int(counts.get("train", 0)),
            int(counts.get("validation", 0)),
            int(counts.get("test", 0)),
            int(fitted.rounds),
            metrics["accuracy"],
            metrics["precision"],
            metrics["auc"],
            metrics["log_loss"],
        )
    ]
    result = spark.createDataFrame(row, RUN_METRICS_SCHEMA)
    result.coalesce(1).write.mode("append").parquet(layout.runs)
    split.unpersist()
    data.unpersist()
    return spark.read.schema(RUN_METRICS_SCHEMA).parquet(layout.runs).where(F.col("run_id") == rid)


def training_pipeline(
    spark: SparkSession,
    events: DataFrame,
    registry: DataFrame,
    layout: Layout,
    as_of: DateLike | None = None,
    horizon: int = WINDOWS.horizon,
    p: TrainingParams = TRAINING,
) -> DataFrame:
    """Extract the cohort, build the labelled feature table and train; each stage's status is recorded."""
    day = _date(as_of)
    run_tag = new_run_id(spark, layout.train_raw)

    def extract():
        write_snapshot(registry_jobs.training_extract(events, registry, day, horizon), layout.train_raw, run_tag)

    def build():
        newest = read_latest_snapshot(spark, layout.train_raw)
        write_snapshot(featuresets.training_features(newest), layout.train_features, run_tag)

    def train():
        return train_model(spark, read_latest_snapshot(spark, layout.train_features), layout, p, run_tag)

    return run_stages(
        spark, layout, run_tag, day,
        [("extract_training", extract), ("build_features", build), ("train", train)],
    )


# ---------------------------------------------------------------------------
# Scoring and explaining
# ---------------------------------------------------------------------------


def score(features: DataFrame, bundle: boosting.Bundle, threshold: float = THRESHOLDS.score) -> DataFrame:
    """``(user_id, churn_probability, churn_label)`` with the bundle's scaler and trees."""
    inputs = boosting.model_input(features, bundle.scaler, ["user_id"], bundle.encoder)
    scored = boosting.probability(bundle.model.transform(inputs))
    return scored.select(
        "user_id",
        "churn_probability",
        (F.col("churn_probability") >= threshold).cast("int").alias("churn_label"),
    )


def explain(spark: SparkSession, features: DataFrame, bundle: boosting.Bundle, k: int = 3, threshold: float = THRESHOLDS.explain) -> DataFrame:
    """Scores with the top ``k`` attributions per user (exact tree Shapley values in log-odds).

    One pass: the model scores each row and the same scaled vector feeds the
    attribution step in the same task, so nothing is joined or shuffled.
    """
    inputs = boosting.model_input(features, bundle.scaler, ["user_id"], bundle.encoder)
    scored = boosting.probability(bundle.model.transform(inputs)).select(
        "user_id", "churn_probability", vector_to_array("features").alias("scaled")
    )
    leaves = treeshap.load_leaf_tables(spark, f"{bundle.path}/model", list(bundle.model.treeWeights))
    attributed = treeshap.shap_values(scored, leaves, len(bundle.feature_names), "scaled", "attributions")
    labelled = attributed.select(
        "user_id",
        "churn_probability",
        (F.col("churn_probability") >= threshold).cast("int").alias("churn_label"),
        "attributions",
    )
    top = attr_ops.top_k_attributions(labelled, k=k, names=tuple(bundle.feature_names))
    return top.drop("attributions")


def scoring_pipeline(
    spark: SparkSession,
    events: DataFrame,
    registry: DataFrame,
    layout: Layout,
    as_of: DateLike | None = None,
    lookback_days: int = WINDOWS.lookback_days,
    days_ago: int = WINDOWS.scoring_age,
    threshold: float = THRESHOLDS.score,
) -> DataFrame:
    """One day's scoring: extract (updating the registry), featurise, score; snapshots and statuses written."""
    day = _date(as_of)
    run_tag = new_run_id(spark, layout.inference_raw)
    if complete_runs(spark, layout.registry):
        registry = read_latest_registry(spark, layout.registry)

    def extract():
        rows, _ = registry_jobs.scoring_extract(events, registry, day, lookback_days, days_ago, layout, run_tag)
        write_snapshot(rows, layout.inference_raw, run_tag)

    def build():
        newest = read_latest_snapshot(spark, layout.inference_raw)
        write_snapshot(featuresets.scoring_features(newest), layout.features, run_tag)

    def predict():
        bundle = boosting.load_bundle(spark, layout.models)
        feats = read_latest_snapshot(spark, layout.features)
        return write_snapshot(score(feats, bundle, threshold), layout.predictions, run_tag)

    return run_stages(
        spark, layout, run_tag, day,
        [("extract_scoring", extract), ("build_features", build), ("score", predict)],
    )


def completed_scoring_days(spark: SparkSession, layout: Layout) -> set[dt.date]:
    """Days whose score stage succeeded; that stage ends by writing its predictions snapshot."""
    if not _has_status(spark, layout):
        return set()
    rows = (
        spark.read.schema(STATUS_SCHEMA)
        .parquet(layout.job_status)
        .where((F.col("job") == "score") & (F.col("status") == "succeeded"))
        .select("as_of")
        .distinct()
        .collect()
    )
    return {r["as_of"] for r in rows}


def _has_status(spark: SparkSession, layout: Layout) -> bool:
    from churnlake.sources.storage import path_exists

    return path_exists(spark, layout.job_status)


def resume_scoring(
    spark: SparkSession,
    events: DataFrame,
    registry: DataFrame,
    layout: Layout,
    start: DateLike,
    end: DateLike,
    skip_days_without_installs: bool = True,
) -> list[dt.date]:
    """Run daily scoring for every day of ``start..end`` without a successful score stage, in ascending order.

    A day counts as done only once its score stage succeeded, so rerunning a
    done day never happens and an interrupted day is simply run again.  Days
    on which nobody installed raise in the extract; with
    ``skip_days_without_installs`` they are recorded as failed and the run
    moves on.  Returns the days that were scored.
    """
    done = completed_scoring_days(spark, layout)
    day, last, scored = _date(start), _date(end), []
    while day <= last:
        if day not in done:
            try:
                scoring_pipeline(spark, events, registry, layout, day)
                scored.append(day)
            except ValueError as err:
                if not (skip_days_without_installs and "scoring cohort is empty" in str(err)):
                    raise
        day += dt.timedelta(days=1)
    return scored


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def cohort_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled feature table of the 2024-07-31 training cohort."""
    extract = registry_jobs.training_extract(
        tables.app_events(spark, tables_dir), tables.install_registry(spark, tables_dir), AS_OF
    )
    return featuresets.training_features(extract)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = cohort_features(spark, tables_dir)
    return split_rows(feats, test=0.2, validation=0.1, seed=42).select("user_id", "churn", "split")


def fit_feature_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaling.fit_scaler(cohort_features(spark, tables_dir), FEATURE_COLUMNS)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = cohort_features(spark, tables_dir)
    params = scaling.scaler_params(scaling.fit_scaler(feats, FEATURE_COLUMNS))
    return scaling.standardize(feats, params, ["user_id", "churn"], out="features")


def train_churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labelled feature table and store a new bundle in the deployment."""
    layout = deployment_layout(spark, tables_dir)
    feats = write_snapshot(cohort_features(spark, tables_dir), layout.train_features)
    return train_model(spark, feats, layout)


def training_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training entry point for 2024-07-31: extract, features, train, with snapshots and statuses."""
    layout = deployment_layout(spark, tables_dir)
    return (
        training_pipeline(
            spark, tables.app_events(spark, tables_dir), tables.install_registry(spark, tables_dir), layout, AS_OF
        )
    )


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inputs of the deployment's newest model by their importance."""
    bundle = boosting.load_bundle(spark, deployment_layout(spark, tables_dir).models)
    return spark.read.parquet(f"{bundle.path}/importances")


def early_stopping_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation log-loss after each round of the newest training run, with the round that was kept."""
    bundle = boosting.load_bundle(spark, deployment_layout(spark, tables_dir).models)
    curve = spark.read.parquet(f"{bundle.path}/curve")
    kept = bundle.model.getNumTrees
    return (
        curve.select(
            F.lit(bundle.run_id).alias("run_id"),
            F.col("round").cast("int").alias("round"),
            "validation_log_loss",
            F.lit(kept).cast("int").alias("kept_round"),
            (F.col("round") == kept).alias("is_kept"),
        )
    )


def _scoring_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    extract, _ = registry_jobs.scoring_extract(
        tables.app_events(spark, tables_dir), tables.install_registry(spark, tables_dir), AS_OF
    )
    return featuresets.scoring_features(extract)


def score_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the 2024-07-31 feature table with the deployment's newest bundle; write predictions.  An error without a bundle."""
    bundle = boosting.load_bundle(spark, deployment_layout(spark, tables_dir).models)
    out = fresh_layout(spark, "score_users")
    return write_snapshot(score(_scoring_features(spark, tables_dir), bundle), out.predictions)


def explain_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explain the 2024-07-31 scores by their three strongest attributions, written as a new snapshot.  An error without a bundle."""
    layout = deployment_layout(spark, tables_dir)
    bundle = boosting.load_bundle(spark, layout.models)
    return write_snapshot(explain(spark, _scoring_features(spark, tables_dir), bundle), layout.explanations)


def daily_scoring_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily scoring entry point for 2024-07-31 in the deployment of ``tables_dir``."""
    layout = deployment_layout(spark, tables_dir)
    return (
        scoring_pipeline(
            spark, tables.app_events(spark, tables_dir), tables.install_registry(spark, tables_dir), layout, AS_OF
        )
    )


def evaluation_json(spark: SparkSession, bundle_path: str) -> dict:
    from churnlake.sources.storage import read_text_file

    return json.loads(read_text_file(spark, f"{bundle_path}/evaluation.json"))


def encode_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit segment indicators on the training cohort's users and apply them to the scoring users.

    A user's segment is the country and device type of their earliest cleaned
    event.  The fitted encoder is stored beside the deployment's models.
    """
    from churnlake.models.encoding import apply_segment_encoder, fit_segment_encoder
    from churnlake.operators.cleaning import clean_events
    from churnlake.operators.retention import first_event_segment

    events = tables.app_events(spark, tables_dir)
    registry = tables.install_registry(spark, tables_dir)
    train_segments = first_event_segment(clean_events(registry_jobs.training_extract(events, registry, AS_OF)))
    encoder = fit_segment_encoder(train_segments)
    layout = deployment_layout(spark, tables_dir)
    encoders = f"{layout.root}/encoders"
    encoder.write().save(f"{encoders}/{new_run_id(spark, encoders)}")
    extract, _ = registry_jobs.scoring_extract(events, registry, AS_OF)
    score_segments = first_event_segment(clean_events(extract))
    return apply_segment_encoder(score_segments, encoder)
