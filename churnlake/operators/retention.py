"""Cohort views of retention and churn: curves, matrices, rates by install week and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions import calendar_date, week_start
from churnlake.operators.labels import daily_rollup, rollup_active_days


def _active_offsets(clean: DataFrame) -> DataFrame:
    """``(user_id, install_time, day)`` for every day offset on which the user had an event.

    Built from the daily rollup: a date contributes the offsets of its first
    and last event, which are exactly the offsets it touches.
    """
    days = rollup_active_days(daily_rollup(clean))
    offsets = F.explode(F.array_distinct(F.array("first_day", "last_day")))
    return days.select("user_id", "install_time", offsets.alias("day"))


def _cohort_grid(cohorts: DataFrame, key: str, last_period: int, period_col: str) -> DataFrame:
    periods = F.explode(F.sequence(F.lit(0), F.lit(last_period)))
    return cohorts.select(key, "cohort_users", periods.alias(period_col))


def install_cohort_retention(clean: DataFrame, last_day: int = 90) -> DataFrame:
    """Per install date and day 0..``last_day``: cohort size, users active that day, and their share."""
    offsets = _active_offsets(clean).where(F.col("day").between(0, last_day))
    offsets = offsets.select("user_id", calendar_date("install_time").alias("install_date"), F.col("day").cast("int").alias("day_n"))
    active = offsets.groupBy("install_date", "day_n").agg(F.count_distinct("user_id").alias("active_users"))
    cohorts = (
        daily_rollup(clean)
        .groupBy("user_id")
        .agg(F.min("first_time").alias("install_time"))
        .groupBy(calendar_date("install_time").alias("install_date"))
        .agg(F.count(F.lit(1)).alias("cohort_users"))
    )
    grid = _cohort_grid(cohorts, "install_date", last_day, "day_n")
    out = grid.join(active, ["install_date", "day_n"], "left")
    active_users = F.coalesce(F.col("active_users"), F.lit(0)).cast("long")
    return out.select(
        "install_date",
        "day_n",
        F.col("cohort_users").cast("long").alias("cohort_users"),
        active_users.alias("active_users"),
        (active_users / F.col("cohort_users")).alias("retention"),
    )


def weekly_retention_matrix(clean: DataFrame, last_week: int = 12) -> DataFrame:
    """Per install week (Monday) and week since install 0..``last_week``: cohort size, active users, share."""
    offsets = _active_offsets(clean)
    weeks = offsets.select(
        "user_id",
        week_start(calendar_date("install_time")).alias("install_week"),
        F.floor(F.col("day") / 7).cast("int").alias("week_n"),
    ).where(F.col("week_n").between(0, last_week))
    active = weeks.groupBy("install_week", "week_n").agg(F.count_distinct("user_id").alias("active_users"))
    cohorts = (
        daily_rollup(clean)
        .groupBy("user_id")
        .agg(F.min("first_time").alias("install_time"))
        .groupBy(week_start(calendar_date("install_time")).alias("install_week"))
        .agg(F.count(F.lit(1)).alias("cohort_users"))
    )
    grid = _cohort_grid(cohorts, "install_week", last_week, "week_n")
    out = grid.join(active, ["install_week", "week_n"], "left")
    active_users = F.coalesce(F.col("active_users"), F.lit(0)).cast("long")
    return out.select(
        "install_week",
        "week_n",
        F.col("cohort_users").cast("long").alias("cohort_users"),
        active_users.alias("active_users"),
        (active_users / F.col("cohort_users")).alias("retention"),
    )


def churn_rate_by_install_week(installs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per install week (Monday): users, churned users and the churn rate."""
    joined = installs.join(labels, "user_id")
    return (
        joined.groupBy(week_start(calendar_date("install_time")).alias("install_week"))
        .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("churn") == 1).alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("users"))
    )


def first_event_segment(clean: DataFrame) -> DataFrame:
    """Per user, country and device type of the earliest cleaned event (ties: least country, then device)."""
    first = F.min(F.struct("event_time", "country", "device_type"))
    return clean.groupBy("user_id").agg(first.alias("f")).select(
        "user_id", F.col("f.country").alias("country"), F.col("f.device_type").alias("device_type")
    )


def churn_rate_by_segment(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Per (country, device type) of each user's first event: users, churned users, churn rate."""
    joined = first_event_segment(clean).join(labels, "user_id")
    return (
        joined.groupBy("country", "device_type")
        .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("churn") == 1).alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("users"))
    )


def notification_opt_in_by_cohort(features: DataFrame) -> DataFrame:
    """Per install date: users, users who allowed notifications in week one, and the share."""
    return (
        features.groupBy(calendar_date("install_time").alias("install_date"))
        .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("notifications_enabled") == 1).alias("opted_in"))
        .withColumn("opt_in_rate", F.col("opted_in") / F.col("users"))
    )


def early_paying_conversion(features: DataFrame) -> DataFrame:
    """Per install date: users, users paying in week one, conversion rate, mean paying share."""
    return (
        features.groupBy(calendar_date("install_time").alias("install_date"))
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count_if(F.col("early_monetization") == 1).alias("paying_users"),
            F.avg("paying_user").alias("mean_paying_share"),
        )
        .select(
            "install_date",
            "users",
            "paying_users",
            (F.col("paying_users") / F.col("users")).alias("conversion_rate"),
            "mean_paying_share",
        )
    )


FEATURE_MEANS = (
    "total_events_7d",
    "total_sessions_7d",
    "active_days_7d",
    "core_event_ratio",
    "paying_user",
    "session_duration_mean_min",
)


def feature_means_by_install_date(features: DataFrame) -> DataFrame:
    """Per install date: users and the means of key first-week features, to watch behaviour drift."""
    return features.groupBy(calendar_date("install_time").alias("install_date")).agg(
        F.count(F.lit(1)).alias("users"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in FEATURE_MEANS],
    )
