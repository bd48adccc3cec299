"""Install times: per-user first-seen times, the registry merge, and cohorts drawn from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.config import WINDOWS
from churnlake.functions import calendar_date, day_offset, parse_event_time
from churnlake.sources.storage import ensure_checkpoint_dir

DateLike = str | dt.date


def _date(value: DateLike) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


# Users holding at least 1/HOT_USER_SHARE of all rows are joined by broadcast; there are at most
# HOT_USER_SHARE of them, whatever the data, so the broadcast side has a fixed size bound.
HOT_USER_SHARE = 1000


def user_install_stats(clean: DataFrame) -> DataFrame:
    """``(user_id, install_time, rows)``: each user's earliest cleaned event and row count.

    A plain aggregate, so every task combines its rows before the shuffle and
    a user holding a large share of the lake costs one row per task.
    """
    return clean.groupBy("user_id").agg(
        F.min("event_time").alias("install_time"), F.count(F.lit(1)).alias("rows")
    )


def user_installs(clean: DataFrame) -> DataFrame:
    """``(user_id, install_time)``: each user's earliest cleaned event."""
    return user_install_stats(clean).select("user_id", "install_time")


def join_per_user(events: DataFrame, stats: DataFrame, hot_share: int = HOT_USER_SHARE) -> DataFrame:
    """Join per-user values (``stats`` with a ``rows`` count) to every event, without a hot-user partition.

    A shuffle join on ``user_id`` would send all rows of a user holding a
    third of the lake to one task, and an aggregation keyed on the user right
    after it keeps Spark from splitting that partition.  Users with at least
    ``1 / hot_share`` of all rows (at most ``hot_share`` users) are therefore
    joined by broadcast, in place; only the others are shuffled.
    """
    ensure_checkpoint_dir(stats.sparkSession)
    stats = stats.checkpoint(eager=True)
    total = stats.select(F.sum("rows")).scalar()
    hot = stats.where(F.col("rows") * F.lit(hot_share) >= total).drop("rows")
    values = stats.drop("rows")
    hot_rows = events.join(F.broadcast(hot), "user_id")
    cold_rows = events.join(F.broadcast(hot.select("user_id")), "user_id", "left_anti").join(values, "user_id")
    return hot_rows.unionByName(cold_rows)


def join_cohort(events: DataFrame, cohort: DataFrame) -> DataFrame:
    """Events of the cohort's users with the cohort's columns; no task receives all rows of a hot user.

    Counting each user's rows first reads one more column pass of ``events``,
    and combines them before the shuffle.  A user listed twice in ``cohort``
    gets their events once per row, as in a plain join.
    """
    counts = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    return join_per_user(events, cohort.join(counts, "user_id"))


def with_day_offset(clean: DataFrame, installs: DataFrame | None = None) -> DataFrame:
    """Cleaned events with ``install_time`` and ``day``: whole 24-hour periods since install.

    Without ``installs``, install times are each user's earliest event and the
    join splits off hot users (see :func:`join_per_user`).
    """
    if installs is None:
        joined = join_per_user(clean, user_install_stats(clean))
    else:
        joined = clean.join(installs, "user_id")
    return joined.withColumn("day", day_offset("install_time", "event_time"))


def first_seen(raw: DataFrame) -> DataFrame:
    """The registry backfill: per non-null user, the earliest parseable event time, with no range filter.

    Users none of whose rows parse get no row.  Works on the uncleaned lake
    and needs only ``user_id`` and ``event_time``.
    """
    ts = parse_event_time("event_time")
    return (
        raw.where(F.col("user_id").isNotNull())
        .select("user_id", ts.alias("t"))
        .where(F.col("t").isNotNull())
        .groupBy("user_id")
        .agg(F.min("t").alias("estimated_install_time"))
    )


def new_users(lookback: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct non-null users of the lookback rows that the registry does not hold (exact text)."""
    seen = lookback.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return seen.join(registry.select("user_id"), "user_id", "left_anti")


def upsert_installs(registry: DataFrame, lookback: DataFrame) -> DataFrame:
    """Insert-only merge: the registry unchanged plus one row per new user of the lookback rows.

    A new user's install time is the earliest parsed time among their
    lookback rows (uncleaned, no range filter), null when none parses.
    ``lookback`` needs ``user_id`` and ``event_time_ts``.
    """
    return registry.select("user_id", "estimated_install_time").unionByName(registry_additions(registry, lookback))


def registry_additions(registry: DataFrame, lookback: DataFrame) -> DataFrame:
    """Only the rows ``upsert_installs`` would add.

    Rows are reduced to one per user before the anti join, so a busy user
    never meets the join as a large partition.
    """
    known = registry.select("user_id")
    first = (
        lookback.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("event_time_ts").alias("estimated_install_time"))
    )
    return first.join(known, "user_id", "left_anti")


def cohort_by_window(
    registry: DataFrame,
    as_of: DateLike,
    min_age: int = WINDOWS.cohort_min_age,
    max_age: int = WINDOWS.cohort_max_age,
) -> DataFrame:
    """Registry rows whose install date is ``max_age`` to ``min_age`` days before ``as_of``, inclusive."""
    day = F.lit(_date(as_of))
    install_date = calendar_date("estimated_install_time")
    return registry.where(install_date.between(F.date_sub(day, max_age), F.date_sub(day, min_age)))


def cohort_by_day(registry: DataFrame, as_of: DateLike, days_ago: int = WINDOWS.scoring_age) -> DataFrame:
    """Registry rows installed exactly ``days_ago`` days before ``as_of``; null times never qualify."""
    day = F.lit(_date(as_of))
    return registry.where(calendar_date("estimated_install_time") == F.date_sub(day, days_ago))


def cohort_scan_bounds(cohort: DataFrame, horizon: int = WINDOWS.horizon) -> DataFrame:
    """One row ``(scan_start, scan_end)``: the first install date, and the last install date plus ``horizon``."""
    install_date = calendar_date("estimated_install_time")
    return cohort.agg(
        F.min(install_date).alias("scan_start"),
        F.date_add(F.max(install_date), horizon).alias("scan_end"),
    )


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise when ``df`` has no row; return it unchanged otherwise."""
    if df.isEmpty():
        raise ValueError(f"{what} is empty")
    return df


def cohort_events(events: DataFrame, cohort: DataFrame) -> DataFrame:
    """Events of cohort members (a semi join; Spark broadcasts the cohort when it measures it small)."""
    return events.join(cohort.select("user_id"), "user_id", "left_semi")


def filter_horizon(events: DataFrame, lo: int = 0, hi: int = WINDOWS.horizon, day_col: str = "days_after_install") -> DataFrame:
    """Keep events on days ``lo``..``hi`` after install; null offsets drop."""
    return events.where(F.col(day_col).between(lo, hi))
