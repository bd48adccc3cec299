"""Multi-day jobs against the plain day-by-day procedure run in DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest

from churnlake.plans import backfill
from churnlake.plans.events import PARSED_TIME_SQL, FEATURE_SELECT_SQL, feature_ctes
from churnlake.plans.featuresets import _clean_extract_sql
from tests.compare import assert_same_rows
from tests.conftest import duck


def _day_by_day(folder: str, start: str, end: str, features_from: str | None = None):
    """Replay the registry one day at a time; optionally build each day's scoring features too."""
    con = duck(folder)
    con.execute("CREATE TEMP TABLE reg AS SELECT user_id, estimated_install_time FROM install_registry")
    con.execute("CREATE TEMP TABLE growth (as_of DATE, new_users BIGINT, registry_users BIGINT, target_users BIGINT)")
    con.execute("CREATE TEMP TABLE feats AS SELECT DATE '2000-01-01' AS as_of, * FROM (" + _features_sql("2000-01-01") + ") WHERE false")
    day, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    while day <= last:
        before = con.execute("SELECT count(*) FROM reg").fetchone()[0]
        con.execute(
            f"""INSERT INTO reg
                SELECT user_id, min({PARSED_TIME_SQL}) FROM app_events
                WHERE d BETWEEN DATE '{day}' - 20 AND DATE '{day}' AND user_id IS NOT NULL
                  AND user_id NOT IN (SELECT user_id FROM reg)
                GROUP BY user_id"""
        )
        after = con.execute("SELECT count(*) FROM reg").fetchone()[0]
        targets = con.execute(
            f"SELECT count(*) FROM reg WHERE CAST(estimated_install_time AS DATE) = DATE '{day}' - 8"
        ).fetchone()[0]
        con.execute("INSERT INTO growth VALUES (?, ?, ?, ?)", [day, after - before, after, targets])
        if features_from is not None and day >= dt.date.fromisoformat(features_from):
            con.execute(f"INSERT INTO feats SELECT DATE '{day}' AS as_of, * FROM ({_features_sql(day)})")
        day += dt.timedelta(days=1)
    return con


def _features_sql(day) -> str:
    extract = f"""
SELECT user_id, {PARSED_TIME_SQL} AS event_time, event_type, session_id, country, device_type, paying
FROM app_events
WHERE d BETWEEN DATE '{day}' - 20 AND DATE '{day}'
  AND user_id IN (SELECT user_id FROM reg WHERE CAST(estimated_install_time AS DATE) = DATE '{day}' - 8)
"""
    return f"WITH {feature_ctes(_clean_extract_sql(extract))} SELECT {FEATURE_SELECT_SQL} FROM act JOIN ses USING (user_id)"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_day_by_day(spark, folder):
    from tests.conftest import DATA_ROOT
    import os

    path = os.path.join(DATA_ROOT, folder)
    con = _day_by_day(path, backfill.REPLAY_START, backfill.REPLAY_END)
    assert_same_rows(backfill.replay_daily_registry(spark, path), con, "SELECT * FROM growth")


def test_backfill_matches_day_by_day(spark, sf001):
    con = _day_by_day(sf001, backfill.REPLAY_START, backfill.BACKFILL_END, features_from=backfill.BACKFILL_START)
    n = assert_same_rows(backfill.backfill_scoring_features(spark, sf001), con, "SELECT * FROM feats")
    assert n > 0


def test_replay_resumes_after_a_stop(spark, sf001):
    from churnlake.sources import tables
    from churnlake.sources.storage import job_folder

    events = tables.app_events(spark, sf001)
    registry = tables.install_registry(spark, sf001)
    root = f"{job_folder(spark, 'replay-resume-test')}/additions"
    backfill.replay_registry(spark, events, registry, root, "2024-06-01", "2024-06-20")
    resumed = backfill.replay_registry(spark, events, registry, root, "2024-06-01", "2024-07-31")
    fresh_root = f"{job_folder(spark, 'replay-resume-test')}/additions"
    fresh = backfill.replay_registry(spark, events, registry, fresh_root, "2024-06-01", "2024-07-31")
    assert sorted(resumed.collect()) == sorted(fresh.collect())
    again = backfill.replay_registry(spark, events, registry, root, "2024-06-01", "2024-07-31")
    assert again.count() == fresh.count()


def test_replay_ignores_what_a_stopped_write_left(spark, sf001):
    from churnlake.sources import tables
    from churnlake.sources.storage import job_folder

    events, registry = tables.app_events(spark, sf001), tables.install_registry(spark, sf001)
    root = f"{job_folder(spark, 'replay-stop-test')}/additions"
    backfill.replay_registry(spark, events, registry, root, "2024-06-01", "2024-06-10")
    # A write that ended before its success marker: all its rows are there, but the slice is not complete.
    unfinished = backfill.registry_additions_by_day(events, registry.select("user_id"), dt.date(2024, 6, 11), dt.date(2024, 6, 20))
    unfinished.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("as_of").parquet(f"{root}/slice=2024-06-20_1")
    resumed = backfill.replay_registry(spark, events, registry, root, "2024-06-01", "2024-06-30", commit_days=10)
    con = _day_by_day(sf001, "2024-06-01", "2024-06-30")
    assert resumed.count() == resumed.select("user_id").distinct().count() > 0
    assert_same_rows(backfill.registry_as_of(registry, resumed, "2024-06-30"), con, "SELECT * FROM reg")
    con = _day_by_day(sf001, "2024-06-01", "2024-06-15")
    assert_same_rows(backfill.registry_as_of(registry, resumed, "2024-06-15"), con, "SELECT * FROM reg")


def test_feature_drift_matches_a_direct_computation(spark, sf001):
    from churnlake.config import FEATURE_COLUMNS
    from churnlake.plans import featuresets, registry
    from churnlake.sources import tables

    got = {(r["as_of"], r["feature"]): r for r in backfill.feature_drift_by_day(spark, sf001).collect()}
    daily = backfill.backfill_scoring_features(spark, sf001).toPandas()
    training = featuresets.training_features(
        registry.training_extract(tables.app_events(spark, sf001), tables.install_registry(spark, sf001), registry.AS_OF)
    ).toPandas()
    assert got
    for name in FEATURE_COLUMNS:
        train = training[name].astype(float)
        std = train.std(ddof=0) or 1.0
        for day, group in daily.groupby("as_of"):
            row = got[(day, name)]
            mean = group[name].astype(float).mean()
            assert row["users"] == len(group)
            assert abs(row["mean"] - mean) < 1e-5
            assert abs(row["shift_sd"] - (mean - train.mean()) / std) < 1e-5
