"""Sessions as the source defines them: ``(user_id, session_id)`` groups, never inferred from idle gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions import calendar_date, minutes_between


def session_summary(clean: DataFrame) -> DataFrame:
    """One row per session: start, end, length in minutes, events, distinct event types."""
    sessions = clean.groupBy("user_id", "session_id").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_type").alias("distinct_event_types"),
    )
    return sessions.select(
        "user_id",
        "session_id",
        "session_start",
        "session_end",
        minutes_between("session_start", "session_end").alias("duration_min"),
        "events",
        "distinct_event_types",
    )


def previous_session_start(sessions: DataFrame) -> DataFrame:
    """Adds ``prev_session_start``: the start of the user's preceding session (by start, then id).

    The order is cut into calendar days of the session start.  Inside a day a
    window finds the predecessor; the first session of a day takes the last
    start of the user's previous active day, found by a window over one row
    per (user, day).  No window ever holds more than one user-day of sessions,
    so a user with a very long history is spread over many tasks.
    """
    day = calendar_date("session_start")
    s = sessions.withColumn("_day", day)
    in_day = Window.partitionBy("user_id", "_day").orderBy("session_start", "session_id")
    s = s.withColumn("_prev_in_day", F.lag("session_start").over(in_day))
    days = s.groupBy("user_id", "_day").agg(F.max("session_start").alias("_last_start"))
    by_day = Window.partitionBy("user_id").orderBy("_day")
    days = days.withColumn("_prev_day_last", F.lag("_last_start").over(by_day)).drop("_last_start")
    out = s.join(days, ["user_id", "_day"])
    prev = F.coalesce(F.col("_prev_in_day"), F.col("_prev_day_last"))
    return out.withColumn("prev_session_start", prev).drop("_day", "_prev_in_day", "_prev_day_last")


def session_gaps(sessions: DataFrame) -> DataFrame:
    """Per session, the previous session's start (same user, by start then id) and the gap in minutes.

    ``sessions`` needs ``user_id``, ``session_id`` and ``session_start``.
    """
    return previous_session_start(sessions).select(
        "user_id",
        "session_id",
        "session_start",
        "prev_session_start",
        minutes_between("prev_session_start", "session_start").alias("gap_min"),
    )


def first_sessions(sessions: DataFrame) -> DataFrame:
    """Each user's earliest session(s), ties kept; an aggregate and a join, not a window."""
    first = sessions.groupBy("user_id").agg(F.min("session_start").alias("_first"))
    return sessions.join(first, "user_id").where(F.col("session_start") == F.col("_first")).drop("_first")
