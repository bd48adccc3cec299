"""Cross-validation, later cohorts, and the model with segment indicators."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from churnlake.plans import modeling
from churnlake.plans.registry import AS_OF, scoring_extract, training_extract
from churnlake.sources import tables


def test_scoring_without_a_model_is_an_error(spark, sf0001, tmp_path):
    """A folder no model was trained for."""
    (tmp_path / "tables").symlink_to(sf0001)
    for job in (modeling.score_users, modeling.explain_users):
        with pytest.raises(FileNotFoundError):
            job(spark, str(tmp_path / "tables"))
