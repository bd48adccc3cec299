"""Event-level jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

import pytest

from churnlake.plans import events
from churnlake.plans.common import cleaned
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    ("clean_events", events.clean_events, events.CLEAN_EVENTS_SQL),
    ("quarantine_bad_events", events.quarantine_bad_events, events.QUARANTINE_BAD_EVENTS_SQL),
    ("event_quality_report", events.event_quality_report, events.EVENT_QUALITY_REPORT_SQL),
    ("user_installs", events.user_installs, events.USER_INSTALLS_SQL),
    ("churn_labels", events.churn_labels, events.CHURN_LABELS_SQL),
    ("return_activity", events.return_activity, events.RETURN_ACTIVITY_SQL),
    ("session_summary", events.session_summary, events.SESSION_SUMMARY_SQL),
    ("session_gaps", events.session_gaps, events.SESSION_GAPS_SQL),
    ("early_activity_features", events.early_activity_features, events.EARLY_ACTIVITY_FEATURES_SQL),
    ("early_session_features", events.early_session_features, events.EARLY_SESSION_FEATURES_SQL),
    ("daily_active_users", events.daily_active_users, events.DAILY_ACTIVE_USERS_SQL),
    ("event_type_daily_counts", events.event_type_daily_counts, events.EVENT_TYPE_DAILY_COUNTS_SQL),
    ("top_active_users", events.top_active_users, events.TOP_ACTIVE_USERS_SQL),
    ("user_activity_summary", events.user_activity_summary, events.USER_ACTIVITY_SUMMARY_SQL),
    ("dormant_users_as_of", events.dormant_users_as_of, events.DORMANT_USERS_AS_OF_SQL),
    ("late_arrival_report", events.late_arrival_report, events.LATE_ARRIVAL_REPORT_SQL),
    ("lake_partition_stats", events.lake_partition_stats, events.LAKE_PARTITION_STATS_SQL),
    ("preview_clean_events", events.preview_clean_events, events.PREVIEW_CLEAN_EVENTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    n = assert_same_rows(job(spark, sf001), duck(sf001), sql)
    assert n > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def _rank_ok(values, q, v, tol=0.01):
    """True when v is one of the values and lies between the exact q - tol and q + tol quantiles."""
    import math

    xs = sorted(values)
    n = len(xs)
    lo = xs[max(0, math.ceil((q - tol) * n) - 1)]
    hi = xs[min(n - 1, math.ceil((q + tol) * n) - 1)]
    return any(abs(v - x) <= 2e-6 for x in xs) and lo - 2e-6 <= v <= hi + 2e-6


def test_quantile_reports_within_rank_error(spark, sf001):
    from collections import defaultdict

    con = duck(sf001)
    sessions = con.execute(f"""
        WITH clean AS ({events.CLEAN_EVENTS_SQL}),
        s AS (SELECT user_id, session_id, min(event_time) AS st, max(event_time) AS en,
                     arg_min(device_type, (event_time, device_type)) AS device FROM clean GROUP BY 1, 2)
        SELECT CAST(st AS DATE), device, round((epoch_us(en) - epoch_us(st)) / 60000000.0, 6) FROM s""").fetchall()
    by_day, by_device = defaultdict(list), defaultdict(list)
    for day, device, minutes in sessions:
        by_day[day].append(minutes)
        by_device[(day, device)].append(minutes)
    for r in events.session_duration_quantiles(spark, sf001).collect():
        xs = by_day[r["session_date"]]
        assert r["sessions"] == len(xs)
        for q, col in ((0.5, "p50_min"), (0.9, "p90_min"), (0.99, "p99_min")):
            assert _rank_ok(xs, q, r[col]), (r, q)
    rows = events.session_length_by_device(spark, sf001).collect()
    assert sum(r["sessions"] for r in rows) == len(sessions)
    for r in rows:
        xs = by_device[(r["session_date"], r["device_type"])]
        assert r["sessions"] == len(xs)
        assert _rank_ok(xs, 0.5, r["p50_min"]) and _rank_ok(xs, 0.99, r["p99_min"])


def test_approx_daily_active_users_within_five_percent(spark, sf001):
    exact = {r["event_date"]: r for r in events.daily_active_users(spark, sf001).collect()}
    approx = events.approx_daily_active_users(spark, sf001).collect()
    assert {r["event_date"] for r in approx} == set(exact)
    for r in approx:
        e = exact[r["event_date"]]
        assert r["events"] == e["events"]
        assert r["active_users_approx"] == int(r["active_users_approx"])
        assert abs(r["active_users_approx"] - e["active_users"]) <= 0.05 * e["active_users"]


def test_session_lengths_are_exact(spark, sf001):
    rows = events.session_summary(spark, sf001).collect()
    start, end, length = (next(c for c in rows[0].asDict() if part in c) for part in ("start", "end", "min"))
    assert rows and all(r[length] == (r[end] - r[start]) / dt.timedelta(microseconds=1) / 60_000_000 for r in rows)


def test_quality_report_deals_rows_out_before_grouping(spark, sf0001):
    """The tasks that scan the lake hold no groups, whose number would grow with a file's rows."""
    plan = events.event_quality_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan


def test_cleaning_deals_rows_out_before_dropping_repeats(spark, sf0001):
    """The tasks that scan the lake hold no distinct rows, whose number would grow with a file's rows."""
    plan = cleaned(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan
