"""Retention analytics for a mobile app's event lake, built on Spark DataFrames.

The package cleans the partitioned event lake, keeps an insert-only install
registry, derives churn labels and first-week features per user, trains and
applies a boosted-tree churn model, explains scores by tree Shapley values,
and reports on scores, jobs and stored snapshots.

Layout:
    functions/   column expressions (time parsing, elapsed time, text rules)
    sources/     lake, registry and snapshot readers and writers
    operators/   DataFrame -> DataFrame building blocks
    models/      splitting, scaling, boosted trees, attributions
    plans/       end-to-end jobs and reports over a folder of tables
    streaming/   Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
