"""Churn labels: a user is retained with at least one cleaned event on days 30 to 90 after install."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.config import WINDOWS
from churnlake.functions import calendar_date, day_offset
from churnlake.operators.installs import with_day_offset


def daily_rollup(clean: DataFrame) -> DataFrame:
    """Per user and calendar date of activity: first and last event time and the event count.

    This is the compact form of a user's history: at most one row per active
    day, built with a map-side combine, so even a user holding a large share of
    the lake becomes a few hundred rows before anything is joined.
    """
    return clean.groupBy("user_id", calendar_date("event_time").alias("event_date")).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("events"),
    )


def rollup_installs(rollup: DataFrame) -> DataFrame:
    """Install times from a daily rollup: each user's earliest first_time."""
    return rollup.groupBy("user_id").agg(F.min("first_time").alias("install_time"))


def rollup_active_days(rollup: DataFrame, installs: DataFrame | None = None) -> DataFrame:
    """Per user and active date, the day offsets of its first and last event.

    A calendar date spans one 24-hour period, so its events fall on at most two
    consecutive day offsets, and both occur exactly when the first and last
    events of the date differ in offset.  The set ``{first_day, last_day}`` is
    therefore exactly the set of active day offsets on that date.
    """
    installs = rollup_installs(rollup) if installs is None else installs
    extra = ["events"] if "events" in rollup.columns else []
    return rollup.join(installs, "user_id").select(
        "user_id",
        "event_date",
        "install_time",
        *extra,
        day_offset("install_time", "first_time").alias("first_day"),
        day_offset("install_time", "last_time").alias("last_day"),
    )


def churn_labels(clean: DataFrame, label_from: int = WINDOWS.label_from, label_to: int = WINDOWS.label_to) -> DataFrame:
    """``(user_id, churn)`` for every user: 0 with any event on days ``label_from``..``label_to``, else 1.

    Exact from the daily rollup: the label window is at least one day long, so
    it meets a calendar date either wholly or at one end, and a date has an
    event inside the window exactly when its last event is not before the
    window and its first event is not after it.
    """
    days = rollup_active_days(daily_rollup(clean))
    hit = (F.col("last_day") >= label_from) & (F.col("first_day") <= label_to)
    return days.groupBy("user_id").agg(
        (F.lit(1) - F.max(hit.cast("int"))).cast("int").alias("churn")
    )


def return_activity(clean: DataFrame, label_from: int = WINDOWS.label_from, label_to: int = WINDOWS.label_to) -> DataFrame:
    """``(user_id, return_events)`` for users with events on days ``label_from``..``label_to``."""
    ev = with_day_offset(clean)
    return (
        ev.where(F.col("day").between(label_from, label_to))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("return_events"))
    )
