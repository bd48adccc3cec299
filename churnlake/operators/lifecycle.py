"""How users come, stay and leave: survival with users still active, and week-to-week changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions import calendar_date, day_offset, week_start

DateLike = str | dt.date


def user_lifetimes(events: DataFrame, as_of: DateLike, idle_days: int = 30) -> DataFrame:
    """``(device_type, last_day, churned)`` per user, from their events before ``as_of``.

    ``last_day`` is the whole 24-hour periods from the user's first event to the
    last.  A user without an event in the ``idle_days`` before ``as_of`` has
    churned; any other is still active, so their lifetime is only known to be
    at least that long.  The device is that of the first event, the least in
    text order among ties.
    """
    end = F.lit(str(as_of)).cast("timestamp_ntz")
    users = (
        events.where(F.col("event_time") < end)
        .groupBy("user_id")
        .agg(F.min(F.struct("event_time", "device_type")).alias("first"), F.max("event_time").alias("last"))
    )
    return users.select(
        F.col("first.device_type").alias("device_type"),
        day_offset("first.event_time", "last").cast("int").alias("last_day"),
        (F.col("last") < end - F.expr(f"interval {idle_days} days")).alias("churned"),
    )


def survival_curve(lifetimes: DataFrame) -> DataFrame:
    """Per device type and day on which a lifetime ends: users at risk, churned users, and the share that survives.

    The product-limit estimate: users who are still active leave the count of
    users at risk without counting as churned.  Lifetimes are counted per day
    first, so a window holds one row per day of a device type, however many
    users it has.
    """
    days = lifetimes.groupBy("device_type", F.col("last_day").alias("day_n")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if("churned").alias("churned")
    )
    by_day = Window.partitionBy("device_type").orderBy("day_n")
    at_risk = F.sum("users").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stay = 1 - F.col("churned") / F.col("at_risk")
    return days.withColumn("at_risk", at_risk).select(
        "device_type",
        "day_n",
        "at_risk",
        "churned",
        F.product(stay).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("survival"),
    )


def weekly_growth_accounting(events: DataFrame) -> DataFrame:
    """Per week, Monday to Sunday: active users, split into new, retained and resurrected ones, and lost users.

    Each user's events shrink to their distinct active weeks before weeks are
    compared, so a window holds at most one row per week.  Every week from the
    first to the last event has a row.
    """
    weeks = events.select("user_id", week_start(calendar_date("event_time")).alias("week")).distinct()
    history = Window.partitionBy("user_id").orderBy("week")
    before, after = F.lag("week").over(history), F.lead("week").over(history)
    states = weeks.select("week", before.alias("before"), after.alias("after"))
    next_week = F.date_add("week", 7)
    active = states.groupBy("week").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("before").isNull()).alias("new_users"),
        F.count_if(F.date_add("before", 7) == F.col("week")).alias("retained_users"),
        F.count_if(F.col("after").isNull() | (F.col("after") > next_week)).alias("leaving"),
    )
    span = active.agg(F.min("week").alias("first"), F.max("week").alias("last")).where("first is not null")
    grid = span.select(F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week"))
    lost = active.select(next_week.alias("week"), F.col("leaving").alias("lost_users"))
    filled = grid.join(active, "week", "left").join(lost, "week", "left").na.fill(0)
    resurrected = F.col("active_users") - F.col("new_users") - F.col("retained_users")
    return filled.select("week", "active_users", "new_users", "retained_users", resurrected.alias("resurrected_users"), "lost_users")
