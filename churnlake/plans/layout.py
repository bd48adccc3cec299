"""Folder layout of one deployment: where each versioned dataset lives."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from churnlake.sources.storage import job_folder


@dataclass(frozen=True)
class Layout:
    """Roots of the versioned datasets under one storage folder.

    ``models_root`` lets several layouts share one model folder, e.g. a
    backfill scoring with the production bundles while writing elsewhere.
    """

    root: str
    models_root: str | None = None

    @property
    def registry(self) -> str:
        return f"{self.root}/install_registry"

    @property
    def train_raw(self) -> str:
        return f"{self.root}/train_raw"

    @property
    def train_features(self) -> str:
        return f"{self.root}/train_features"

    @property
    def inference_raw(self) -> str:
        return f"{self.root}/inference_raw"

    @property
    def features(self) -> str:
        return f"{self.root}/features"

    @property
    def predictions(self) -> str:
        return f"{self.root}/predictions"

    @property
    def explanations(self) -> str:
        return f"{self.root}/explanations"

    @property
    def models(self) -> str:
        return self.models_root or f"{self.root}/models"

    @property
    def runs(self) -> str:
        """Table of training runs and their metrics."""
        return f"{self.root}/training_runs"

    @property
    def job_status(self) -> str:
        """Table of stage statuses written by the entry points."""
        return f"{self.root}/job_status"

    @property
    def state(self) -> str:
        """Folders of streaming and resumable jobs (checkpoints, progress markers)."""
        return f"{self.root}/state"


def fresh_layout(spark: SparkSession, job: str) -> Layout:
    """A layout in a new folder under the shared root, for one stand-alone run of ``job``."""
    return Layout(job_folder(spark, job))
