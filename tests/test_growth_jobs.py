"""Growth, funnel and erasure jobs against their reference SQL and their laws."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from churnlake.operators import funnel, lifecycle
from churnlake.plans import erasure
from churnlake.plans.layout import fresh_layout
from churnlake.sources import tables
from churnlake.sources.storage import complete_runs
EVENT = "user_id string, event_time timestamp_ntz, event_type string, device_type string"


def at(text):
    return dt.datetime.fromisoformat(text)


def test_survival_of_made_up_users(spark):
    """Two users of ten churn on day 0 and one of the four left on day 40; the others are still active."""
    rows = [(f"gone{i}", at("2024-01-01"), "x", "iOS") for i in range(2)]
    rows += [(f"new{i}", at("2024-07-30T10:00"), "x", "iOS") for i in range(4)]
    rows += [("late", at("2024-01-01"), "x", "iOS"), ("late", at("2024-02-10"), "x", "ios")]
    for i in range(3):
        rows += [(f"old{i}", at("2024-01-01"), "x", "iOS"), (f"old{i}", at("2024-07-20"), "x", "iOS")]
    lifetimes = lifecycle.user_lifetimes(spark.createDataFrame(rows, EVENT), "2024-07-31")
    found = {r.day_n: (r.at_risk, r.churned, r.survival) for r in lifecycle.survival_curve(lifetimes).collect()}
    assert found[0] == (10, 2, 0.8) and found[40][:2] == (4, 1) and found[201][:2] == (3, 0)
    assert found[40][2] == pytest.approx(0.6) and found[201][2] == found[40][2]


def test_weeks_without_events_have_rows(spark):
    rows = [("a", at("2024-01-01"), "x", ""), ("b", at("2024-01-07T23:59"), "x", ""), ("a", at("2024-01-28"), "x", ""), ("a", at("2024-01-28"), "x", "")]
    found = [tuple(r)[1:] for r in lifecycle.weekly_growth_accounting(spark.createDataFrame(rows, EVENT)).orderBy("week").collect()]
    assert found == [(2, 2, 0, 0, 0), (0, 0, 0, 0, 2), (0, 0, 0, 0, 0), (1, 0, 0, 1, 0)]
    assert lifecycle.weekly_growth_accounting(spark.createDataFrame([], EVENT)).collect() == []


def test_funnel_steps_follow_each_other_and_equal_times_count(spark):
    day = "2024-01-02T"
    rows = [
        ("a", day + "08:00", "start"), ("a", day + "09:00", "one"), ("a", day + "09:00", "two"), ("a", day + "08:30", "three"), ("a", day + "10:00", "three"),
        ("b", day + "08:00", "two"), ("b", day + "09:00", "one"),
        ("c", day + "08:00", "start"), ("c", "2024-01-10T08:00", "one"),
    ]
    events_ = spark.createDataFrame([(u, at(t), e, "") for u, t, e in rows], EVENT)
    times = funnel.step_times(events_, ("one", "two", "three"))
    assert {(r.user_id, r.step): r.reached.hour for r in times.where("step > 1").collect()} == {("a", 2): 9, ("a", 3): 9, ("a", 4): 10, ("b", 2): 9}
    table = funnel.weekly_funnel(times, ("install", "one", "two", "three")).orderBy("step").collect()
    assert [(r.users, r.median_min) for r in table] == [(3, 0.0), (2, 60.0), (1, 60.0), (1, 120.0)]


def test_medians_match_python(spark):
    rnd = random.Random(5)
    groups = {g: [rnd.choice([0, 7, rnd.randrange(10**9)]) for _ in range(n)] for g, n in enumerate([1, 2, 3, 100, 101])}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g int, v long")
    found = {r.g: (r.rows, r.median) for r in funnel.exact_medians(rows, ["g"], "v").collect()}
    assert found == {g: (len(v), statistics.median(v)) for g, v in groups.items()}


def test_erasing_again_removes_nothing_and_keeps_rows_unchanged(spark, odd):
    events_, registry, scores = tables.app_events(spark, odd), tables.install_registry(spark, odd), tables.churn_scores(spark, odd)
    asked = scores.where("as_of between '2024-03-01' and '2024-03-31'")
    layout = fresh_layout(spark, "test-erasure")
    _, first = erasure.erase_from_tables(events_, registry, scores, asked, layout)
    ids = [r.user_id for r in asked.select("user_id").distinct().collect()]
    for name, before in (("app_events", events_), ("install_registry", registry), ("churn_scores", scores)):
        kept = before.where(F.col("user_id").isNull() | ~F.col("user_id").isin(ids))
        assert kept.exceptAll(first[name].select(before.columns)).isEmpty() and first[name].count() == kept.count()
    assert complete_runs(spark, f"{layout.root}/app_events")
    report, _ = erasure.erase_from_tables(*first.values(), asked, fresh_layout(spark, "test-erasure"))
    assert all((r.rows_erased, r.users_erased) == (0, 0) and r.rows_before == r.rows_after > 0 for r in report.collect())


def test_snapshot_does_not_count_when_a_requested_user_is_left(spark, odd, monkeypatch):
    monkeypatch.setattr(erasure, "erase", lambda table, users: table)
    layout = fresh_layout(spark, "test-erasure")
    scores = tables.churn_scores(spark, odd)
    with pytest.raises(RuntimeError, match="requested users are left"):
        erasure.erase_from_tables(tables.app_events(spark, odd), tables.install_registry(spark, odd), scores, scores, layout)
    assert complete_runs(spark, f"{layout.root}/app_events") == []
