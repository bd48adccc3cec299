"""Ordered funnels: how many new users reach each step, and how long they take."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.config import WINDOWS
from churnlake.functions import calendar_date, day_offset, elapsed_micros, week_start
from churnlake.operators.installs import join_per_user, user_install_stats
from churnlake.sources.storage import ensure_checkpoint_dir

PURCHASE_STEPS = ("forecast_tab_shown", "subscription_screen_shown", "purchase_completed")
MINUTE_MICROS = 60_000_000


def step_times(events: DataFrame, steps: tuple[str, ...] = PURCHASE_STEPS, days: int = WINDOWS.early_days) -> DataFrame:
    """``(user_id, install_time, step, reached)`` for every step a user reaches on days 0 to ``days``.

    Step 1 is the install.  Each later step is reached at the earliest event of
    its type that is not before the step in front of it, so its times are
    found one step after the other.  Each turn reduces the events to one row
    per user in every task; users with very many events are never gathered in
    one place (see :func:`join_per_user`).
    """
    ensure_checkpoint_dir(events.sparkSession)
    stats = user_install_stats(events).checkpoint(eager=True)
    early = join_per_user(events.where(F.col("event_type").isin(*steps)), stats)
    early = early.where(day_offset("install_time", "event_time") <= days).select("user_id", "event_type", "event_time").checkpoint(eager=True)
    found = reached = stats.select("user_id", "install_time", F.lit(1).alias("step"), F.col("install_time").alias("reached"))
    for number, event_type in enumerate(steps, 2):
        after = reached.select("user_id", "install_time", F.col("reached").alias("previous"))
        rows = join_per_user(early.where(F.col("event_type") == event_type), after.join(stats.select("user_id", "rows"), "user_id"))
        rows = rows.where(F.col("event_time") >= F.col("previous"))
        reached = rows.groupBy("user_id", "install_time").agg(F.min("event_time").alias("reached"))
        reached = reached.select("user_id", "install_time", F.lit(number).alias("step"), "reached").checkpoint(eager=True)
        found = found.unionByName(reached)
    return found


def exact_medians(values: DataFrame, keys: list[str], value: str, bucket_width: int = MINUTE_MICROS) -> DataFrame:
    """Per group: the number of ``rows`` and the exact ``median`` of a non-negative integer column.

    Equal values are counted first.  Buckets of values are then summed up to
    find the middle, so no task orders all values of a group.  For an even
    number of rows the median is the mean of the middle two.
    """
    counts = values.groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_bucket", F.floor(F.col("_v") / bucket_width))
    sums = counts.groupBy(*keys, "_bucket").agg(F.sum("_n").alias("_sum"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"), F.sum("_sum").over(group).alias("rows"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumn("_upto", F.sum("_n").over(inside)).join(sums, [*keys, "_bucket"])
    last = F.col("_before") + F.col("_upto")
    holds = lambda rank: (rank <= last) & (rank > last - F.col("_n"))
    middle = [F.sum(F.when(holds(F.floor(rank)), F.col("_v"))) for rank in ((F.col("rows") + 1) / 2, F.col("rows") / 2 + 1)]
    return placed.groupBy(*keys, "rows").agg(((middle[0] + middle[1]) / 2).alias("median"))


def weekly_funnel(times: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Per install week and step: the users who reached it, their share of the week's users, and the median minutes taken.

    Every week has a row for every step, also when nobody reached it.
    """
    week = week_start(calendar_date("install_time")).alias("install_week")
    taken = times.select(week, "step", elapsed_micros("install_time", "reached").alias("taken"))
    reached = exact_medians(taken, ["install_week", "step"], "taken")
    installed = reached.where("step = 1").select("install_week", F.col("rows").alias("installed"))
    steps = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(name).alias("step_name")) for i, name in enumerate(names, 1)])
    grid = installed.select("install_week", "installed", F.explode(steps).alias("s")).select("install_week", "installed", "s.*")
    users = F.coalesce("rows", F.lit(0))
    return grid.join(reached, ["install_week", "step"], "left").select(
        "install_week",
        "step",
        "step_name",
        users.alias("users"),
        (users / F.col("installed")).alias("share"),
        (F.col("median") / MINUTE_MICROS).alias("median_min"),
    )
