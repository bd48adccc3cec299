"""The 21 first-week features per user, computed in one fused plan.

Early events are the cleaned events of days 0 to 7 after install (192 hours,
up to nine calendar dates).  The plan:

1. join events to install times and keep the early window;
2. aggregate to sessions: start, end, counts, and small sets (event types,
   dates, notification dates), and store these, as the next steps read them
   more than once;
3. find each session's previous start, one day of a user at a time;
4. aggregate sessions to users, and count each user's distinct types and dates
   in an aggregation of their own.

No task collects or orders all sessions of one user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.config import CORE_EVENTS, FEATURE_COLUMNS, NOTIFY_EVENTS, PERMISSION_EVENTS, WINDOWS
from churnlake.functions import calendar_date, elapsed_micros
from churnlake.functions.timeparse import MINUTE_MICROS
from churnlake.operators.installs import with_day_offset
from churnlake.operators.sessions import previous_session_start
from churnlake.sources.storage import ensure_checkpoint_dir

ACTIVITY_FEATURES = (
    "total_events_7d",
    "distinct_event_types_7d",
    "total_sessions_7d",
    "active_days_7d",
    "avg_events_per_session_7d",
    "events_per_active_day",
    "paying_user",
    "core_event_interaction_count_7d",
    "notifications_enabled",
    "early_monetization",
    "days_with_notifications",
    "event_density",
    "core_event_ratio",
)

SESSION_FEATURES = (
    "time_to_first_session_min",
    "time_between_sessions_avg_min",
    "session_duration_mean_min",
    "session_duration_max_min",
    "session_duration_total_min",
    "distinct_events_per_session",
    "max_gap_days",
    "monetization_latency",
)


def early_events(clean: DataFrame, installs: DataFrame | None = None, early_days: int = WINDOWS.early_days) -> DataFrame:
    """Cleaned events on days 0..``early_days`` after install, with ``install_time`` and ``day``.

    There is no lower bound: with installs computed from the same events no
    event precedes its install.
    """
    return with_day_offset(clean, installs).where(F.col("day") <= early_days)


def _minutes(us: Column) -> Column:
    return us.cast("double") / F.lit(float(MINUTE_MICROS))


def early_session_rollup(
    early: DataFrame,
    core: tuple[str, ...] = CORE_EVENTS,
    permission: tuple[str, ...] = PERMISSION_EVENTS,
    notify: tuple[str, ...] = NOTIFY_EVENTS,
) -> DataFrame:
    """Early events aggregated to sessions, with the sets the user-level distinct counts need."""
    event_date = calendar_date("event_time")
    return early.groupBy("user_id", "session_id").agg(
        F.min("install_time").alias("install_time"),
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.collect_set("event_type").alias("types"),
        F.count_if(F.col("event_type").isin(*core)).alias("core_events"),
        F.count_if(F.col("paying")).alias("paying_events"),
        F.max(F.col("event_type").isin(*permission)).alias("permission"),
        F.collect_set(event_date).alias("dates"),
        F.collect_set(F.when(F.col("event_type").isin(*notify), event_date)).alias("notify_dates"),
    )


def distinct_counts(sessions: DataFrame, **sets: str) -> DataFrame:
    """Per user and given name, the number of distinct non-null values in that array column of all sessions."""
    def marks(name: str) -> Column:
        return F.transform(sets[name], lambda value: F.struct(F.lit(name).alias("name"), value.cast("string").alias("value")))

    distinct = sessions.select("user_id", F.explode(F.concat(*map(marks, sets))).alias("mark")).select("user_id", "mark.*").distinct()
    return distinct.groupBy("user_id").agg(*[F.count_if(F.col("name") == name).alias(name) for name in sets])


def user_features(sessions: DataFrame) -> DataFrame:
    """All 21 features per user from the session rollup, which is read several times and should be stored."""
    s = previous_session_start(sessions)
    duration = elapsed_micros("session_start", "session_end")
    gap = elapsed_micros("prev_session_start", "session_start")
    u = s.groupBy("user_id").agg(
        F.sum("events").alias("total_events_7d"),
        F.count(F.lit(1)).alias("total_sessions_7d"),
        F.sum("paying_events").alias("paying_events"),
        F.sum("core_events").alias("core_event_interaction_count_7d"),
        F.max("permission").alias("permission"),
        F.min("install_time").alias("install_time"),
        # Every session but the first has a previous one.
        F.min(F.when(F.col("prev_session_start").isNotNull(), F.col("session_start"))).alias("second_start"),
        F.sum(gap).alias("gap_us_sum"),
        F.count(gap).alias("gap_count"),
        F.sum(duration).alias("duration_us_sum"),
        F.max(duration).alias("duration_us_max"),
        F.avg(F.size("types")).alias("distinct_events_per_session"),
        F.max(F.datediff(calendar_date("session_start"), calendar_date("prev_session_start"))).alias("max_gap_days"),
    )
    distinct = distinct_counts(
        sessions, distinct_event_types_7d="types", active_days_7d="dates", days_with_notifications="notify_dates"
    )
    u = u.join(distinct, "user_id")
    events = F.col("total_events_7d")
    per_day = events.cast("double") / F.greatest(F.col("active_days_7d"), F.lit(1))
    monetized = (F.col("paying_events") > 0).cast("long")
    to_second = F.coalesce(_minutes(elapsed_micros("install_time", "second_start")), F.lit(0.0))
    return u.select(
        "user_id",
        events.cast("long").alias("total_events_7d"),
        F.col("distinct_event_types_7d").cast("long").alias("distinct_event_types_7d"),
        F.col("total_sessions_7d").cast("long").alias("total_sessions_7d"),
        F.col("active_days_7d").cast("long").alias("active_days_7d"),
        F.coalesce(F.try_divide(events.cast("double"), F.col("total_sessions_7d")), F.lit(0.0)).alias(
            "avg_events_per_session_7d"
        ),
        per_day.alias("events_per_active_day"),
        (F.col("paying_events").cast("double") / F.greatest(events, F.lit(1))).alias("paying_user"),
        to_second.alias("time_to_first_session_min"),
        F.coalesce(_minutes(F.col("gap_us_sum")) / F.col("gap_count"), F.lit(0.0)).alias(
            "time_between_sessions_avg_min"
        ),
        F.col("core_event_interaction_count_7d").cast("long").alias("core_event_interaction_count_7d"),
        (_minutes(F.col("duration_us_sum")) / F.col("total_sessions_7d")).alias("session_duration_mean_min"),
        _minutes(F.col("duration_us_max")).alias("session_duration_max_min"),
        _minutes(F.col("duration_us_sum")).alias("session_duration_total_min"),
        F.coalesce(F.col("permission").cast("long"), F.lit(0)).alias("notifications_enabled"),
        monetized.alias("early_monetization"),
        F.col("distinct_events_per_session").cast("double").alias("distinct_events_per_session"),
        F.col("days_with_notifications").cast("long").alias("days_with_notifications"),
        F.coalesce(F.col("max_gap_days"), F.lit(0)).cast("long").alias("max_gap_days"),
        per_day.alias("event_density"),
        (F.col("core_event_interaction_count_7d").cast("double") / F.greatest(events, F.lit(1))).alias(
            "core_event_ratio"
        ),
        F.when(monetized == 1, to_second).otherwise(F.lit(-1.0)).alias("monetization_latency"),
        "install_time",
    )


def featurize(
    clean: DataFrame,
    installs: DataFrame | None = None,
    labels: DataFrame | None = None,
    early_days: int = WINDOWS.early_days,
    keep_install_time: bool = False,
) -> DataFrame:
    """One row per user with an early event: ``user_id``, the 21 features in order, then ``churn`` if labelled.

    ``installs`` defaults to each user's earliest cleaned event.  With
    ``labels``, users without a label are dropped.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    sessions = early_session_rollup(early_events(clean, installs, early_days)).checkpoint(eager=True)
    feats = user_features(sessions)
    cols = ["user_id", *FEATURE_COLUMNS] + (["install_time"] if keep_install_time else [])
    feats = feats.select(*cols)
    if labels is not None:
        feats = feats.join(labels.select("user_id", "churn"), "user_id", "inner")
        feats = feats.select("user_id", *FEATURE_COLUMNS, "churn", *(["install_time"] if keep_install_time else []))
    return feats


def early_activity_features(clean: DataFrame) -> DataFrame:
    """The activity half of the first-week features."""
    return featurize(clean).select("user_id", *ACTIVITY_FEATURES)


def early_session_features(clean: DataFrame) -> DataFrame:
    """The session half of the first-week features."""
    return featurize(clean).select("user_id", *SESSION_FEATURES)
