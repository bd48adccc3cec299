"""A churn model that also sees each user's country and device: training, scoring and explaining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlake.config import THRESHOLDS
from churnlake.models import boosting
from churnlake.models.encoding import fit_segment_encoder
from churnlake.operators.cleaning import clean_events
from churnlake.operators.retention import first_event_segment
from churnlake.plans import featuresets, modeling
from churnlake.plans import registry as registry_jobs
from churnlake.plans.layout import Layout
from churnlake.plans.registry import AS_OF
from churnlake.sources import tables
from churnlake.sources.storage import write_snapshot


def with_segments(features: DataFrame, extract: DataFrame) -> DataFrame:
    """Features with the country and device type of each user's first cleaned event."""
    return features.join(first_event_segment(clean_events(extract)), "user_id")


def segment_layout(deployment: Layout) -> Layout:
    """Where the segment model keeps its bundles, extracts and predictions, apart from the plain model's."""
    return Layout(f"{deployment.root}/segment_model")


def train_segment_model(spark: SparkSession, extract: DataFrame, layout: Layout) -> DataFrame:
    """Fit the encoder on the cohort's users and the model on scaled features and indicators; store both together."""
    features = write_snapshot(with_segments(featuresets.training_features(extract), extract), layout.train_features)
    return modeling.train_model(spark, features, layout, encoder=fit_segment_encoder(features))


def score_segments(spark: SparkSession, extract: DataFrame, layout: Layout) -> DataFrame:
    """Score and explain the users of a scoring extract with the newest stored bundle; written as a new snapshot.

    Nothing is refitted.  A country or device type that the encoder has not
    seen sets no indicator.  A missing model, scaler or encoder is an error.
    """
    bundle = boosting.load_bundle(spark, layout.models, with_encoder=True)
    features = with_segments(featuresets.scoring_features(extract), extract)
    return write_snapshot(modeling.explain(spark, features, bundle, threshold=THRESHOLDS.score), layout.predictions)


def segment_model_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the cohort of 2024-07-31 with segment indicators, then score and explain that day's users."""
    layout = segment_layout(modeling.deployment_layout(spark, tables_dir))
    events, registry = tables.app_events(spark, tables_dir), tables.install_registry(spark, tables_dir)
    extract = write_snapshot(registry_jobs.training_extract(events, registry, AS_OF), layout.train_raw)
    train_segment_model(spark, extract, layout)
    asked = write_snapshot(registry_jobs.scoring_extract(events, registry, AS_OF)[0], layout.inference_raw)
    return score_segments(spark, asked, layout)
