"""Text rules for raw columns and folder names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run folder is named by a date, or by a date and a time of day.
RUN_FOLDER_PATTERN = r"^\d{4}-\d{2}-\d{2}(_\d{2}-\d{2}-\d{2})?$"


def normalize_paying(c: Column | str) -> Column:
    """True only when the text equals 'true' ignoring case; anything else, null included, is false.

    Spark's boolean cast would accept '1' and 'yes', which the lake treats as not paying.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(c.cast("string")) == F.lit("true"), F.lit(False))


def is_run_folder(c: Column | str) -> Column:
    """True for folder names of the form YYYY-MM-DD or YYYY-MM-DD_HH-MM-SS (digits only)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(RUN_FOLDER_PATTERN), F.lit(False))
