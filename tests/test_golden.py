"""Hand-derived values on every time boundary, and the edge cases of each cleaning rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlake.operators import attributions, backtest, cleaning, features, labels
from churnlake.operators.installs import user_installs

RAW = "user_id string, event_time string, event_type string, session_id bigint, country string, device_type string, paying string"

# Made-up events: three users whose rows sit on the window boundaries.
GOLDEN = [
    ("u1", "2024-01-01 10:00:00", "session_start", 1, "false"),
    ("u1", "2024-01-01 10:10:00", "notification_permission_allowed", 1, "false"),
    ("u1", "2024-01-01 23:50:00", "radar_tab_shown", 2, "false"),
    ("u1", "2024-01-02 00:20:00", "radar_tab_shown", 2, "true"),
    ("u1", "2024-01-09 09:00:00", "notification_opened", 3, "true"),
    ("u1", "2024-01-09 10:00:00", "session_start", 4, "true"),
    ("u1", "2024-01-31 10:00:00", "session_start", 5, "true"),
    ("u2", "2024-01-01 12:00:00", "other", 1, None),
    ("u2", "2024-01-31 11:59:00", "other", 2, None),
    ("u2", "2024-04-01 12:00:00", "other", 3, None),
    ("u3", "2024-01-01 08:00:00", "session_start", 1, "True"),
    ("u3", "2024-01-01 08:00:00", "other", 2, "1"),
    ("u3", "2024-01-03 08:00:00", "other", 3, "false"),
    ("u3", "2024-04-01 07:59:00", "other", 4, "false"),
]

EXPECTED = {
    "u1": dict(total_events_7d=5, distinct_event_types_7d=4, total_sessions_7d=3, active_days_7d=3,
               avg_events_per_session_7d=5 / 3, events_per_active_day=5 / 3, paying_user=0.4,
               time_to_first_session_min=830.0, time_between_sessions_avg_min=5730.0,
               core_event_interaction_count_7d=3, session_duration_mean_min=40 / 3, session_duration_max_min=30.0,
               session_duration_total_min=40.0, notifications_enabled=1, early_monetization=1,
               distinct_events_per_session=4 / 3, days_with_notifications=2, max_gap_days=8,
               event_density=5 / 3, core_event_ratio=0.6, monetization_latency=830.0),
    "u2": dict(total_events_7d=1, distinct_event_types_7d=1, total_sessions_7d=1, active_days_7d=1,
               avg_events_per_session_7d=1.0, events_per_active_day=1.0, paying_user=0.0,
               time_to_first_session_min=0.0, time_between_sessions_avg_min=0.0,
               core_event_interaction_count_7d=0, session_duration_mean_min=0.0, session_duration_max_min=0.0,
               session_duration_total_min=0.0, notifications_enabled=0, early_monetization=0,
               distinct_events_per_session=1.0, days_with_notifications=0, max_gap_days=0,
               event_density=1.0, core_event_ratio=0.0, monetization_latency=-1.0),
    "u3": dict(total_events_7d=3, distinct_event_types_7d=2, total_sessions_7d=3, active_days_7d=2,
               avg_events_per_session_7d=1.0, events_per_active_day=1.5, paying_user=1 / 3,
               time_to_first_session_min=0.0, time_between_sessions_avg_min=1440.0,
               core_event_interaction_count_7d=1, session_duration_mean_min=0.0, session_duration_max_min=0.0,
               session_duration_total_min=0.0, notifications_enabled=0, early_monetization=1,
               distinct_events_per_session=1.0, days_with_notifications=0, max_gap_days=2,
               event_density=1.5, core_event_ratio=1 / 3, monetization_latency=0.0),
}


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(u, t, e, s, "US", "Android", p) for u, t, e, s, p in GOLDEN]
    return cleaning.clean_events(spark.createDataFrame(rows, RAW)).cache()


def test_golden_features(golden):
    got = {r["user_id"]: r.asDict() for r in features.featurize(golden).collect()}
    assert set(got) == set(EXPECTED)
    for user, expected in EXPECTED.items():
        for name, value in expected.items():
            assert got[user][name] == pytest.approx(value, abs=1e-9), (user, name)


def test_golden_labels_and_return_activity(golden):
    churn = {r["user_id"]: r["churn"] for r in labels.churn_labels(golden).collect()}
    assert churn == {"u1": 0, "u2": 1, "u3": 0}
    back = {r["user_id"]: r["return_events"] for r in labels.return_activity(golden).collect()}
    assert back == {"u1": 1, "u3": 1}


def test_feature_types(golden):
    types = dict(features.featurize(golden).dtypes)
    assert types["total_events_7d"] == "bigint" and types["max_gap_days"] == "bigint"
    assert types["paying_user"] == "double" and types["monetization_latency"] == "double"


def test_reference_unit_cases(spark):
    rows = [("1", "2023-01-01", "a", 1, None, None, None), (None, "2023-01-01", "b", 2, None, None, None)]
    out = cleaning.clean_events(spark.createDataFrame(rows, RAW)).collect()
    assert len(out) == 1 and out[0]["device_type"] == "unknown" and out[0]["user_id"] == "1"
    rows = [("1", "2023-01-01", "a", 1, "US", "Android", "false"), ("1", "2023-01-02", "b", 2, "US", "Android", "false")]
    assert features.featurize(cleaning.clean_events(spark.createDataFrame(rows, RAW))).count() == 1


def test_paying_rule(spark):
    values = ["TRUE", "true", "1", "yes", None, " true", "True"]
    rows = [("u", f"2024-01-01 00:00:0{i}", "e", 1, "US", "iOS", v) for i, v in enumerate(values)]
    got = {r["event_time"].second: r["paying"] for r in cleaning.clean_events(spark.createDataFrame(rows, RAW)).collect()}
    assert [got[i] for i in range(len(values))] == [True, True, False, False, False, False, True]


def test_duplicates(spark):
    rows = [
        ("u", "2023-01-01", "e", 1, None, "iOS", "false"),
        ("u", "2023-01-01", "e", 1, "unknown", "iOS", "false"),
        ("u", "2023-01-01 00:00:00", "e", 1, "unknown", "iOS", "false"),
    ]
    out = cleaning.clean_events(spark.createDataFrame(rows, RAW)).collect()
    assert len(out) == 2  # null and 'unknown' merge; two spellings of one instant stay apart


def test_sessions_and_time_rules(spark):
    rows = [
        ("u", "2024-01-01 00:00:01", "e", -1, "US", "iOS", "false"),
        ("u", "2024-01-01 00:00:02", "e", 0, "US", "iOS", "false"),
        ("u", "2024-01-01 00:00:03", "e", -2, "US", "iOS", "false"),
        ("v", "junk", "e", 1, "US", "iOS", "false"),
        ("v", "2017-12-31 23:59:59", "e", 1, "US", "iOS", "false"),
        ("v", "2018-01-01", "e", 1, "US", "iOS", "false"),
        ("v", "2030-12-31", "e", 1, "US", "iOS", "false"),
        ("v", "2030-12-31 00:00:01", "e", 1, "US", "iOS", "false"),
        ("v", "2024-02-30", "e", 1, "US", "iOS", "false"),
        ("v", "2024-03-05T10:11:12", "e", 1, "US", "iOS", "false"),
        ("v", "2024/03/05 10:11:12", "e", 1, "US", "iOS", "false"),
        ("v", "1709633472", "e", 1, "US", "iOS", "false"),
        ("v", " 2024-03-05", "e", 1, "US", "iOS", "false"),
        ("v", "2024-03-05 10:11:12.1234567", "e", 1, "US", "iOS", "false"),
    ]
    df = spark.createDataFrame(rows, RAW)
    out = cleaning.clean_events(df)
    assert sorted(r["session_id"] for r in out.where(F.col("user_id") == "u").collect()) == [-2, 0]
    times = sorted(r["event_time"] for r in out.where(F.col("user_id") == "v").collect())
    assert times == [dt.datetime(2018, 1, 1), dt.datetime(2024, 3, 5, 10, 11, 12), dt.datetime(2030, 12, 31)]
    reasons = [r["reason"] for r in cleaning.quarantine_events(df).collect()]
    assert reasons.count("no_session") == 1 and reasons.count("bad_time") == 6 and reasons.count("out_of_range") == 2


def test_one_hour_before_install_is_day_minus_one(spark):
    from churnlake.functions import day_offset

    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 0, 0), dt.datetime(2024, 1, 1, 23, 0)), (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2, 23, 0))],
        "install timestamp_ntz, t timestamp_ntz",
    )
    assert [r[0] for r in df.select(day_offset("install", "t")).collect()] == [-1, 1]


def test_metrics_example(spark):
    rows = [(1, 0.9), (1, 0.7), (0, 0.7), (1, 0.5), (0, 0.4), (0, 0.1)]
    df = spark.createDataFrame([("r", p, c) for c, p in rows], "run_tag string, churn_probability double, churn int")
    auc = backtest.exact_auc(df, ["run_tag"]).first()
    assert auc["auc"] == pytest.approx(5 / 6) and auc["row_count"] == 6 and auc["positives"] == 3
    approx = backtest.approx_auc(df, ["run_tag"]).first()
    assert abs(approx["auc_approx"] - 5 / 6) <= 0.01
    ll = backtest.log_loss_by_run(df).first()["log_loss"]
    assert ll == pytest.approx(0.495890, abs=1e-6)
    m = backtest.threshold_metrics_by_run(df, 0.5).first()
    assert m["accuracy"] == pytest.approx(4 / 6) and m["precision"] == pytest.approx(2 / 3)
    one_class = spark.createDataFrame([("s", 0.3, 1), ("s", 0.6, 1)], "run_tag string, churn_probability double, churn int")
    assert backtest.exact_auc(one_class, ["run_tag"]).first()["auc"] is None


def test_top_k_order_sign_and_padding(spark):
    df = spark.createDataFrame([([0.5, -0.9, 0.5, 0.1],), ([None, 0.2],)], "attributions array<double>")
    out = attributions.top_k_attributions(df, 3, names=("a", "b", "c", "d")).collect()
    assert [out[0][f"top{i}_feature"] for i in (1, 2, 3)] == ["b", "c", "a"]
    assert out[0]["top1_shap_value"] == -0.9
    assert [out[1][f"top{i}_feature"] for i in (1, 2, 3)] == ["b", None, None]


def test_results_ignore_partitioning(spark, sf001):
    from churnlake.sources import tables

    raw = tables.app_events(spark, sf001)
    a = features.featurize(cleaning.clean_events(raw)).collect()
    b = features.featurize(cleaning.clean_events(raw.repartition(13))).collect()
    assert sorted(a) == sorted(b)


def test_installs_precede_all_events(golden):
    inst = {r["user_id"]: r["install_time"] for r in user_installs(golden).collect()}
    for r in golden.collect():
        assert r["event_time"] >= inst[r["user_id"]]


def test_hot_user_split_equals_plain_join(spark):
    from churnlake.operators.installs import join_per_user, user_install_stats

    # made-up rows: one user holds most of them, as an automated client would
    rows = [("bot", f"2024-01-0{1 + i % 9} 00:00:{i % 60:02d}", "e", 1 + i % 5, "US", "iOS", "false") for i in range(3000)]
    rows += [(f"u{i}", "2024-01-02 10:00:00", "e", 1, "US", "iOS", "false") for i in range(50)]
    clean = cleaning.clean_events(spark.createDataFrame(rows, RAW))
    split = join_per_user(clean, user_install_stats(clean))
    plain = clean.join(user_installs(clean), "user_id")
    assert sorted(split.collect()) == sorted(plain.select(*split.columns).collect())


def test_session_gaps_across_days_and_ties(spark):
    from churnlake.operators.sessions import session_gaps

    rows = [
        ("u", 1, dt.datetime(2024, 1, 1, 23, 0)),
        ("u", 3, dt.datetime(2024, 1, 3, 8, 0)),
        ("u", 2, dt.datetime(2024, 1, 3, 8, 0)),
        ("u", 4, dt.datetime(2024, 1, 3, 9, 0)),
        ("v", 1, dt.datetime(2024, 1, 5, 0, 0)),
    ]
    df = spark.createDataFrame(rows, "user_id string, session_id bigint, session_start timestamp_ntz")
    got = {(r["user_id"], r["session_id"]): (r["prev_session_start"], r["gap_min"]) for r in session_gaps(df).collect()}
    assert got[("u", 1)] == (None, None)
    assert got[("u", 2)] == (dt.datetime(2024, 1, 1, 23, 0), 33 * 60.0)
    assert got[("u", 3)] == (dt.datetime(2024, 1, 3, 8, 0), 0.0)
    assert got[("u", 4)] == (dt.datetime(2024, 1, 3, 8, 0), 60.0)
    assert got[("v", 1)] == (None, None)


def test_cleaning_steps_compose_to_the_fused_cleaner(spark, odd):
    from churnlake.sources import tables

    raw = tables.app_events(spark, odd)
    steps = raw.select(*cleaning.EVENT_COLUMNS)
    for step in (
        cleaning.drop_incomplete,
        cleaning.fill_unknown,
        cleaning.normalize_paying_column,
        cleaning.dedup_events,
        cleaning.drop_sentinel_sessions,
        cleaning.parse_times,
        cleaning.filter_time_range,
    ):
        steps = step(steps)
    assert sorted(steps.collect()) == sorted(cleaning.clean_events(raw).collect())


def test_first_sessions_keep_ties(spark):
    from churnlake.operators.sessions import first_sessions

    rows = [("u", 1, dt.datetime(2024, 1, 1)), ("u", 2, dt.datetime(2024, 1, 1)), ("u", 3, dt.datetime(2024, 1, 2))]
    df = spark.createDataFrame(rows, "user_id string, session_id bigint, session_start timestamp_ntz")
    assert sorted(r["session_id"] for r in first_sessions(df).collect()) == [1, 2]


def test_feature_column_selection(spark, sf001):
    from churnlake.config import FEATURE_COLUMNS
    from churnlake.models.columns import select_feature_columns, threshold_label
    from churnlake.plans import featuresets

    feats = featuresets.training_features(
        spark.createDataFrame([("u", dt.datetime(2024, 1, 1), "e", 1, "US", "iOS", "true")],
                              "user_id string, event_time timestamp_ntz, event_type string, session_id bigint, country string, device_type string, paying string")
    )
    cols = select_feature_columns(feats)
    assert cols.numeric == list(FEATURE_COLUMNS) and cols.label == "churn" and cols.categorical == []
    labelled = threshold_label(spark.createDataFrame([(0.7,), (0.69,)], "churn_probability double"), 0.7)
    assert [r["churn_label"] for r in labelled.collect()] == [1, 0]


def test_distinct_counts_over_sessions(spark):
    rows = [("u", ["a", "b"], [1]), ("u", ["b"], [1, 2]), ("v", ["a"], [])]
    counts = features.distinct_counts(spark.createDataFrame(rows, "user_id string, types array<string>, days array<int>"), kinds="types", active="days")
    assert sorted(map(tuple, counts.collect())) == [("u", 2, 2), ("v", 1, 0)]


def test_second_session_with_equal_starts(spark):
    """Sessions that start together are ordered by their ids, so the second one starts with the first."""
    start = dt.datetime(2025, 7, 1, 10)
    rows = [("u", s, start + dt.timedelta(minutes=m)) for s, m in (("s1", 0), ("s2", 0), ("s3", 30), ("s4", 60 * 24))]
    clean = spark.createDataFrame(rows, "user_id string, session_id string, event_time timestamp")
    clean = clean.select("*", F.lit("open").alias("event_type"), F.lit(False).alias("paying"))
    row = features.featurize(clean).first()
    assert (row.time_to_first_session_min, row.time_between_sessions_avg_min, row.max_gap_days) == (0.0, 480.0, 1)
    assert (row.total_sessions_7d, row.active_days_7d, row.distinct_event_types_7d, row.days_with_notifications) == (4, 2, 1, 0)
