"""End-to-end jobs and reports over a folder of tables.

Every public job takes ``(spark, tables_dir)``: the folder holding
``app_events.parquet``, ``install_registry.parquet``, ``churn_scores.parquet``,
``job_runs.parquet`` and ``storage_listing.parquet``.  Jobs that write
snapshots put them in a fresh folder under the session's shared checkpoint
folder.  Next to many jobs sits a DuckDB SQL text that states the same result
the plain way, over views named like the tables; the tests compare the two.
"""
