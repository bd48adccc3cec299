"""Entry-point runs: stage statuses, snapshots, and reruns that change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnlake.plans import modeling
from churnlake.plans.layout import Layout
from churnlake.sources import tables
from churnlake.sources.registry import read_latest_registry
from churnlake.sources.storage import complete_runs, job_folder


def test_daily_scoring_run_twice_adds_no_registry_row(spark, sf001, deployment):
    run_layout = Layout(job_folder(spark, "daily-run-test"), models_root=deployment.models)
    events, registry = tables.app_events(spark, sf001), tables.install_registry(spark, sf001)
    a = modeling.scoring_pipeline(spark, events, registry, run_layout, "2024-07-31").collect()
    reg1 = read_latest_registry(spark, run_layout.registry)
    b = modeling.scoring_pipeline(spark, events, registry, run_layout, "2024-07-31").collect()
    reg2 = read_latest_registry(spark, run_layout.registry)
    assert sorted(a) == sorted(b) and a
    assert reg1.count() == reg2.count() == reg2.select("user_id").distinct().count()
    assert len(complete_runs(spark, run_layout.registry)) == 1
    statuses = spark.read.parquet(run_layout.job_status)
    assert statuses.where(F.col("status") == "succeeded").count() == 6


def test_failing_stage_stops_the_run(spark, sf001):
    run_layout = Layout(job_folder(spark, "failing-run-test"))
    events, registry = tables.app_events(spark, sf001), tables.install_registry(spark, sf001)
    try:
        modeling.scoring_pipeline(spark, events, registry, run_layout, "2031-01-01")
        raised = False
    except ValueError:
        raised = True
    assert raised
    statuses = spark.read.parquet(run_layout.job_status).collect()
    assert [(r["job"], r["status"]) for r in statuses] == [("extract_scoring", "failed")]
    assert not complete_runs(spark, run_layout.features) and not complete_runs(spark, run_layout.predictions)


def test_resume_scoring_runs_only_pending_days(spark, sf001, deployment):
    layout = Layout(job_folder(spark, "resume-test"), models_root=deployment.models)
    events, registry = tables.app_events(spark, sf001), tables.install_registry(spark, sf001)
    first = modeling.resume_scoring(spark, events, registry, layout, "2024-07-29", "2024-07-30")
    second = modeling.resume_scoring(spark, events, registry, layout, "2024-07-29", "2024-07-31")
    done = modeling.completed_scoring_days(spark, layout)
    assert set(first).isdisjoint(second)
    assert set(first) | set(second) == done
    assert modeling.resume_scoring(spark, events, registry, layout, "2024-07-29", "2024-07-31") == []
