"""Multi-day jobs: replaying the daily registry refresh and backfilling daily scoring features.

Both are computed for the whole range of days at once, exactly as the
day-by-day procedure defines them:

* A user missing from the starting registry is added on the first day D of
  the range whose lookback window ``[D - lookback, D]`` holds one of their
  rows, that is ``max(start, first partition on or after start - lookback)``,
  with the earliest parseable time of their rows in that window.
* A user is a scoring target on exactly one day: install date plus
  ``days_ago``, provided they are registered by then.

So the lake is read once for many days, not once per day, and no day waits on
the previous one.  The registry of day D is the starting registry plus the
additions of days up to D; additions are stored partitioned by day, which
keeps every day's registry readable.  Days are
stored a slice at a time, and a rerun resumes after the last stored slice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.config import FEATURE_COLUMNS, WINDOWS
from churnlake.functions import calendar_date, parse_event_time
from churnlake.operators.cleaning import clean_events
from churnlake.operators.features import featurize
from churnlake.operators.installs import join_cohort

from churnlake.plans.layout import Layout, fresh_layout
from churnlake.sources import tables
from churnlake.sources.storage import list_folder, path_exists

DateLike = str | dt.date

REPLAY_START, REPLAY_END = "2024-06-01", "2024-07-31"
BACKFILL_START, BACKFILL_END = "2024-07-01", "2024-07-31"
# Days computed and stored together: fewer repeat less work after a stop, more read the lake less often.
COMMIT_DAYS = 31

ADDITIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("estimated_install_time", T.TimestampNTZType()),
        T.StructField("as_of", T.DateType()),
    ]
)


def _date(value: DateLike) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def registry_additions_by_day(
    events: DataFrame, registry: DataFrame, start: DateLike, end: DateLike, lookback_days: int = WINDOWS.lookback_days
) -> DataFrame:
    """``(user_id, estimated_install_time, as_of)``: users each day of ``start..end`` adds to the registry."""
    s, e = _date(start), _date(end)
    rows = events.where(
        F.col("d").between(F.lit(s - dt.timedelta(days=lookback_days)), F.lit(e)) & F.col("user_id").isNotNull()
    ).select("user_id", "d", parse_event_time("event_time").alias("ts"))
    per_day = rows.groupBy("user_id", "d").agg(F.min("ts").alias("ts"))
    per_day = per_day.join(registry.select("user_id"), "user_id", "left_anti")
    first = per_day.groupBy("user_id").agg(F.greatest(F.min("d"), F.lit(s)).alias("as_of"))
    in_window = per_day.join(first, "user_id").where(
        F.col("d").between(F.date_sub("as_of", lookback_days), F.col("as_of"))
    )
    return in_window.groupBy("user_id", "as_of").agg(F.min("ts").alias("estimated_install_time")).select(
        "user_id", "estimated_install_time", "as_of"
    )


def _complete_slices(spark: SparkSession, root: str) -> list[tuple[dt.date, str]]:
    """Last day and folder of every completely written slice of days under ``root``, in order."""
    names = [name for name, is_dir in list_folder(spark, root) if is_dir and path_exists(spark, f"{root}/{name}/_SUCCESS")]
    return sorted((_date(name.removeprefix("slice=")[:10]), f"{root}/{name}") for name in names)


def _write_missing_days(
    spark: SparkSession, root: str, start: dt.date, end: dt.date, commit_days: int, rows_of_days: Callable[[dt.date, dt.date], DataFrame]
) -> None:
    """Store ``rows_of_days(first, last)`` for the days of ``start..end`` that ``root`` lacks, ``commit_days`` at a time.

    Every slice is a folder of its own and counts once its write has finished,
    so what a stopped run left behind is never read and the next run repeats
    only the days of that slice.
    """
    slices = _complete_slices(spark, root)
    first = max(start, slices[-1][0] + dt.timedelta(days=1)) if slices else start
    while first <= end:
        last = min(end, first + dt.timedelta(days=commit_days - 1))
        attempts = sum(name.startswith(f"slice={last}") for name, _ in list_folder(spark, root))
        rows_of_days(first, last).write.partitionBy("as_of").parquet(f"{root}/slice={last}_{attempts + 1}")
        first = last + dt.timedelta(days=1)


def _read_additions(spark: SparkSession, root: str) -> DataFrame:
    folders = [folder for _, folder in _complete_slices(spark, root)]
    if not folders:
        return spark.createDataFrame([], ADDITIONS_SCHEMA)
    return spark.read.schema(ADDITIONS_SCHEMA).option("basePath", root).parquet(*folders).select(ADDITIONS_SCHEMA.fieldNames())


def replay_registry(
    spark: SparkSession,
    events: DataFrame,
    registry: DataFrame,
    root: str,
    start: DateLike,
    end: DateLike,
    lookback_days: int = WINDOWS.lookback_days,
    commit_days: int = COMMIT_DAYS,
) -> DataFrame:
    """Apply the daily registry merge for every day of ``start..end``; returns all additions so far.

    Additions are stored under ``root`` partitioned by ``as_of``, a slice of
    ``commit_days`` at a time.  A rerun continues after the last stored day,
    from the registry the stored days left.
    """
    e = _date(end)

    def additions(first: dt.date, last: dt.date) -> DataFrame:
        known = registry.select("user_id").unionByName(_read_additions(spark, root).select("user_id"))
        return registry_additions_by_day(events, known, first, last, lookback_days)

    _write_missing_days(spark, root, _date(start), e, commit_days, additions)
    return _read_additions(spark, root).where(F.col("as_of") <= F.lit(e))


def registry_as_of(registry: DataFrame, additions: DataFrame, day: DateLike) -> DataFrame:
    """The registry after ``day``: the starting rows plus the additions of days up to it."""
    added = additions.where(F.col("as_of") <= F.lit(_date(day))).select("user_id", "estimated_install_time")
    return registry.select("user_id", "estimated_install_time").unionByName(added)


def registry_growth(
    spark: SparkSession,
    registry: DataFrame,
    additions: DataFrame,
    start: DateLike,
    end: DateLike,
    days_ago: int = WINDOWS.scoring_age,
) -> DataFrame:
    """Per day: users added, registry size after the day, and registered users installed ``days_ago`` before it."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(_date(start)), F.lit(_date(end)))).alias("as_of"))
    base_n = registry.select(F.count(F.lit(1))).scalar()
    added = additions.groupBy("as_of").agg(F.count(F.lit(1)).alias("new_users"))
    growth = days.join(added, "as_of", "left").select("as_of", F.coalesce("new_users", F.lit(0)).alias("new_users"))
    # One row per day of the range, so this window is small.
    cumulative = F.sum("new_users").over(Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0))
    growth = growth.withColumn("registry_users", base_n + cumulative)
    base_by_date = registry.where(F.col("estimated_install_time").isNotNull()).groupBy(
        calendar_date("estimated_install_time").alias("install_date")
    ).agg(F.count(F.lit(1)).alias("n"))
    added_by_date = additions.where(F.col("estimated_install_time").isNotNull()).groupBy(
        calendar_date("estimated_install_time").alias("install_date"), F.col("as_of").alias("added_on")
    ).agg(F.count(F.lit(1)).alias("n"))
    target_day = F.date_sub(F.col("as_of"), days_ago)
    from_base = days.join(base_by_date, base_by_date.install_date == target_day).groupBy("as_of").agg(
        F.sum("n").alias("t_base")
    )
    from_added = (
        days.join(added_by_date, added_by_date.install_date == target_day)
        .where(F.col("added_on") <= F.col("as_of"))
        .groupBy("as_of")
        .agg(F.sum("n").alias("t_added"))
    )
    out = growth.join(from_base, "as_of", "left").join(from_added, "as_of", "left")
    return out.select(
        "as_of",
        F.col("new_users").cast("long").alias("new_users"),
        F.col("registry_users").cast("long").alias("registry_users"),
        (F.coalesce("t_base", F.lit(0)) + F.coalesce("t_added", F.lit(0))).cast("long").alias("target_users"),
    )


def scoring_targets(registry: DataFrame, additions: DataFrame, start: DateLike, end: DateLike, days_ago: int) -> DataFrame:
    """``(user_id, as_of)``: each registered user scored on install date + ``days_ago`` within the range."""
    base = registry.select("user_id", "estimated_install_time", F.lit(None).cast("date").alias("added_on"))
    added = additions.select("user_id", "estimated_install_time", F.col("as_of").alias("added_on"))
    both = base.unionByName(added).where(F.col("estimated_install_time").isNotNull())
    as_of = F.date_add(calendar_date("estimated_install_time"), days_ago)
    targets = both.withColumn("as_of", as_of).where(F.col("as_of").between(F.lit(_date(start)), F.lit(_date(end))))
    targets = targets.where(F.col("added_on").isNull() | (F.col("added_on") <= F.col("as_of")))
    return targets.select("user_id", "as_of")


def backfill_features(
    events: DataFrame,
    registry: DataFrame,
    additions: DataFrame,
    start: DateLike,
    end: DateLike,
    lookback_days: int = WINDOWS.lookback_days,
    days_ago: int = WINDOWS.scoring_age,
) -> DataFrame:
    """Daily scoring features of every day in ``start..end`` with the registry and lake of that day.

    Each target user's rows are those of their scoring day's lookback window;
    as every user is scored on one day only, all days are cleaned and
    featurised together.
    """
    targets = scoring_targets(registry, additions, start, end, days_ago)
    s = _date(start) - dt.timedelta(days=lookback_days)
    rows = join_cohort(events.where(F.col("d").between(F.lit(s), F.lit(_date(end)))), targets)
    rows = rows.where(F.col("d").between(F.date_sub("as_of", lookback_days), F.col("as_of")))
    extract = rows.select(
        "user_id",
        parse_event_time("event_time").alias("event_time"),
        "event_type",
        "session_id",
        "country",
        "device_type",
        "paying",
    )
    feats = featurize(clean_events(extract))
    day = targets.groupBy("user_id").agg(F.min("as_of").alias("as_of"))
    return feats.join(day, "user_id").select("as_of", "user_id", *FEATURE_COLUMNS)


def replay_daily_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the registry refresh for 2024-06-01..2024-07-31 and report daily growth."""
    layout = fresh_layout(spark, "replay_daily_registry")
    registry = tables.install_registry(spark, tables_dir)
    additions = replay_registry(
        spark, tables.app_events(spark, tables_dir), registry, f"{layout.root}/registry_additions", REPLAY_START, REPLAY_END
    )
    return registry_growth(spark, registry, additions, REPLAY_START, REPLAY_END, WINDOWS.scoring_age)


def backfill_layout_features(
    spark: SparkSession, events: DataFrame, registry: DataFrame, layout: Layout, start: DateLike, end: DateLike
) -> DataFrame:
    """Backfill ``start..end`` into ``layout.features`` partitioned by day, resuming after completed days."""
    additions = replay_registry(spark, events, registry, f"{layout.root}/registry_additions", REPLAY_START, end)
    root = f"{layout.root}/backfill_features"
    s, e = _date(start), _date(end)

    def features(first: dt.date, last: dt.date) -> DataFrame:
        return backfill_features(events, registry, additions, first, last)

    _write_missing_days(spark, root, s, e, COMMIT_DAYS, features)
    out = spark.read.option("basePath", root).parquet(*[folder for _, folder in _complete_slices(spark, root)])
    return out.where(F.col("as_of").between(F.lit(s), F.lit(e))).select("as_of", "user_id", *FEATURE_COLUMNS)


def backfill_scoring_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the scoring feature tables of 2024-07-01..2024-07-31, one partition per day."""
    layout = fresh_layout(spark, "backfill_scoring_features")
    out = backfill_layout_features(
        spark,
        tables.app_events(spark, tables_dir),
        tables.install_registry(spark, tables_dir),
        layout,
        BACKFILL_START,
        BACKFILL_END,
    )
    return out


def feature_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily drift of the July scoring features from the training table of 2024-07-31.

    The scoring features of each day come from the backfill (registry and lake
    as they stood that day); the reference is the mean and population
    deviation of the training features.
    """
    from churnlake.models.scaling import fit_scaler
    from churnlake.operators.drift import feature_drift
    from churnlake.plans import featuresets
    from churnlake.plans import registry as registry_jobs

    events = tables.app_events(spark, tables_dir)
    registry = tables.install_registry(spark, tables_dir)
    daily = backfill_scoring_features(spark, tables_dir)
    training = featuresets.training_features(registry_jobs.training_extract(events, registry, registry_jobs.AS_OF))
    return feature_drift(daily, fit_scaler(training, FEATURE_COLUMNS))
