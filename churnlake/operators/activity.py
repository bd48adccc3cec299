"""Activity reports over cleaned events: daily activity, event mix, heavy users, dormancy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.config import EVENT_COLUMNS
from churnlake.functions import calendar_date, minutes_between

DateLike = str | dt.date


def _date(value: DateLike) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def daily_active_users(clean: DataFrame) -> DataFrame:
    """Per calendar date: distinct users, events, and distinct (user, session) pairs active that day."""
    return clean.groupBy(calendar_date("event_time").alias("event_date")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id", "session_id").alias("sessions"),
    )


def approx_daily_active_users(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar date: a HyperLogLog++ estimate of distinct users (fixed memory per day) and exact events."""
    return clean.groupBy(calendar_date("event_time").alias("event_date")).agg(
        F.round(F.approx_count_distinct("user_id", rsd)).cast("double").alias("active_users_approx"),
        F.count(F.lit(1)).alias("events"),
    )


def session_duration_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per session start date: exact session count and approximate 50/90/99th percentile lengths.

    ``percentile_approx`` returns observed values with rank error at most
    ``1 / accuracy`` of the day's sessions, from a fixed-size sketch per day.
    """
    q = F.percentile_approx("duration_min", [0.5, 0.9, 0.99], accuracy)
    return (
        sessions.groupBy(calendar_date("session_start").alias("session_date"))
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
        .select(
            "session_date",
            "sessions",
            F.col("q")[0].alias("p50_min"),
            F.col("q")[1].alias("p90_min"),
            F.col("q")[2].alias("p99_min"),
        )
    )


def user_activity_summary(clean: DataFrame) -> DataFrame:
    """One row per user over the whole cleaned history."""
    return clean.groupBy("user_id").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(calendar_date("event_time")).alias("active_days"),
        F.count_distinct("event_type").alias("event_types"),
        F.bool_or("paying").alias("ever_paying"),
    )


def top_active_users(clean: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with most events (ties by user_id), with sessions, active days and share of all events.

    The ranking keeps only ``k`` rows per task before merging, and the total is
    a scalar subquery, so no step gathers all users in one place.
    """
    per_user = clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(calendar_date("event_time")).alias("active_days"),
    )
    total = clean.select(F.count(F.lit(1))).scalar()
    top = per_user.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("user_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "user_id",
        "events",
        "sessions",
        "active_days",
        (F.col("events").cast("double") / total).alias("share"),
    )


def dormant_users(clean: DataFrame, as_of: DateLike, idle_days: int = 30) -> DataFrame:
    """Users whose last event before ``as_of`` is earlier than ``as_of - idle_days``, with that last event."""
    day = F.lit(_date(as_of))
    before = clean.where(F.col("event_time") < day.cast("timestamp_ntz"))
    per_user = before.groupBy("user_id").agg(
        F.max("event_time").alias("last_seen"), F.count(F.lit(1)).alias("events_before")
    )
    cutoff = F.date_sub(day, idle_days).cast("timestamp_ntz")
    return per_user.where(F.col("last_seen") < cutoff).select(
        "user_id",
        "last_seen",
        F.datediff(day, calendar_date("last_seen")).cast("int").alias("days_idle"),
        "events_before",
    )


def event_type_daily_counts(clean: DataFrame) -> DataFrame:
    """Per calendar date and exact event type: events and distinct users."""
    return clean.groupBy(calendar_date("event_time").alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def preview_events(clean: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` cleaned events in a total order of all seven columns (false before true)."""
    order = [F.col(c).asc() for c in ("user_id", "event_time", "session_id", "event_type", "country", "device_type", "paying")]
    return clean.orderBy(*order).limit(n).select(*EVENT_COLUMNS)


def session_lengths(sessions: DataFrame) -> DataFrame:
    """Session length in minutes from session start and end."""
    return sessions.withColumn("duration_min", minutes_between("session_start", "session_end"))


def session_length_by_device(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per session start date and device type: sessions and approximate 50/90/99th percentile lengths.

    A session's device is that of its earliest event (ties: least device type).
    Quantiles come from a fixed-size sketch per group (rank error at most
    ``1 / accuracy``), so a platform whose sessions shorten shows up without
    sorting any day's sessions.
    """
    sessions = clean.groupBy("user_id", "session_id").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.min(F.struct("event_time", "device_type")).alias("_first"),
    )
    sessions = sessions.select(
        calendar_date("session_start").alias("session_date"),
        F.col("_first.device_type").alias("device_type"),
        minutes_between("session_start", "session_end").alias("duration_min"),
    )
    q = F.percentile_approx("duration_min", [0.5, 0.9, 0.99], accuracy)
    return sessions.groupBy("session_date", "device_type").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q")).select(
        "session_date",
        "device_type",
        "sessions",
        F.col("q")[0].alias("p50_min"),
        F.col("q")[1].alias("p90_min"),
        F.col("q")[2].alias("p99_min"),
    )
