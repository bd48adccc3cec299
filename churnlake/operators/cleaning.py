"""Cleaning of raw lake rows into typed, deduplicated events, and the rows it rejects.

Cleaning applies four per-row rules and one whole-table rule:

1. ``missing_field``: user_id, event_time, event_type or session_id is null;
2. ``no_session``: session_id is the out-of-session marker -1;
3. ``bad_time``: event_time text is not a date with an optional time of day;
4. ``out_of_range``: the parsed time is outside 2018-01-01 .. 2030-12-31 00:00:00;
5. rows equal in all seven event columns, after filling null country and
   device type with 'unknown' and normalising paying, are kept once.  The
   event time is compared as the text it arrived as, so two spellings of one
   instant stay two rows, and rows that differ only in their lake partition
   merge.

The per-row rules are evaluated before the duplicate removal; a row rejected
by one has all its copies rejected, so the order does not change the result
but keeps rejected rows out of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.config import EVENT_COLUMNS, NO_SESSION, REQUIRED_COLUMNS
from churnlake.functions import calendar_date, in_event_range, normalize_paying, parse_event_time

REJECTION_REASONS = ("missing_field", "no_session", "bad_time", "out_of_range")


def event_time_value(df: DataFrame) -> Column:
    """The event time as timestamp_ntz: parsed when it is text, as is otherwise."""
    dtype = df.schema["event_time"].dataType
    if isinstance(dtype, T.StringType):
        return parse_event_time("event_time")
    return F.col("event_time").cast("timestamp_ntz")


def rejection_reason(df: DataFrame, ts: Column | None = None) -> Column:
    """The first per-row cleaning rule a row fails, or null when it passes all of them.

    ``ts`` is the parsed event time when the caller has already computed it.
    """
    ts = event_time_value(df) if ts is None else ts
    missing = F.lit(False)
    for c in REQUIRED_COLUMNS:
        missing = missing | F.col(c).isNull()
    return (
        F.when(missing, F.lit("missing_field"))
        .when(F.col("session_id") == F.lit(NO_SESSION), F.lit("no_session"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(~in_event_range(ts), F.lit("out_of_range"))
    )


def normalized_columns() -> list[Column]:
    """The seven event columns with cleaning's fills and paying rule; event_time left as given."""
    return [
        F.col("user_id"),
        F.col("event_time"),
        F.col("event_type"),
        F.col("session_id"),
        F.coalesce(F.col("country"), F.lit("unknown")).alias("country"),
        F.coalesce(F.col("device_type"), F.lit("unknown")).alias("device_type"),
        normalize_paying("paying").alias("paying"),
    ]


def valid_events(raw: DataFrame) -> DataFrame:
    """Typed, in-range events as ``clean_events`` gives them, but with repeated rows left in.

    Enough for results made of first and last times and distinct users, which
    repeats do not change; nothing is shuffled.
    """
    typed = raw.select(*EVENT_COLUMNS, event_time_value(raw).alias("_ts"))
    passing = typed.where(rejection_reason(typed, F.col("_ts")).isNull())
    return passing.select(*normalized_columns(), "_ts").withColumn("event_time", F.col("_ts")).drop("_ts")


def clean_events(raw: DataFrame) -> DataFrame:
    """Typed, deduplicated, in-range events with the fixed seven-column schema.

    ``raw`` needs the seven event columns; others (the partition column ``d``,
    app version, properties) are projected away before anything else, so rows
    re-sent into a later partition merge with their original.  ``event_time``
    may be text or already a timestamp; with timestamps, spellings of one
    instant have already merged.
    """
    typed = raw.select(*EVENT_COLUMNS, event_time_value(raw).alias("_ts"))
    passing = typed.where(rejection_reason(typed, F.col("_ts")).isNull())
    # Few rows repeat, so they are dealt out first: collecting groups before that takes memory and merges next to nothing.
    distinct_rows = passing.select(*normalized_columns(), "_ts").repartition("user_id", "event_time").distinct()
    return distinct_rows.select(
        "user_id",
        F.col("_ts").alias("event_time"),
        "event_type",
        "session_id",
        "country",
        "device_type",
        "paying",
    )


def events_with_arrival(raw: DataFrame) -> DataFrame:
    """``clean_events`` with ``arrived``, the earliest lake partition that holds the event.

    Cleaning only the partitions before a day gives the events with ``arrived`` before it,
    so one pass tells what was known on any day.

    Rows are dealt out by user, session and ``event_date``, the date of the event, so
    grouping the result by these and more columns needs no further shuffle.
    """
    typed = raw.select(*EVENT_COLUMNS, "d", event_time_value(raw).alias("_ts"))
    passing = typed.where(rejection_reason(typed, F.col("_ts")).isNull())
    dated = passing.select(*normalized_columns(), calendar_date("_ts").alias("event_date"), "d")
    dealt = dated.repartition("user_id", "session_id", "event_date")
    events = dealt.groupBy(*EVENT_COLUMNS, "event_date").agg(F.min("d").alias("arrived"))
    return events.withColumn("event_time", event_time_value(events))


def quarantine_events(raw: DataFrame) -> DataFrame:
    """Every raw row that a per-row rule rejects, unchanged, with the first failing rule."""
    typed = raw.withColumn("_ts", event_time_value(raw))
    flagged = typed.withColumn("reason", rejection_reason(typed, F.col("_ts")))
    return flagged.where(F.col("reason").isNotNull()).drop("_ts")


def event_quality_report(raw: DataFrame) -> DataFrame:
    """Per lake partition ``d``: raw rows, rows failing each rule, passing rows, distinct passing rows.

    Two aggregation levels: first rows are grouped by partition, reason and
    (for passing rows) their normalised event columns, which collapses the
    duplicates; then the groups are summed per partition.  As few rows repeat,
    they are dealt out by day, user and time before they are grouped.
    """
    typed = raw.withColumn("_ts", event_time_value(raw))
    typed = typed.withColumn("_reason", rejection_reason(typed, F.col("_ts")))
    passed = F.col("_reason").isNull()
    keys = [F.when(passed, c).alias(f"_k{i}") for i, c in enumerate(normalized_columns())]
    keyed = typed.select("d", F.col("_reason").alias("reason"), *keys)
    grouped = keyed.repartition("d", "_k0", "_k1").groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("n"))

    def rows_with(r: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("n"))), F.lit(0)).cast("long").alias(r)

    return grouped.groupBy("d").agg(
        F.sum("n").cast("long").alias("raw_rows"),
        *[rows_with(r) for r in REJECTION_REASONS],
        F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("passed_rows"),
        F.count_if(F.col("reason").isNull()).cast("long").alias("distinct_passed"),
    )


def event_columns(df: DataFrame) -> DataFrame:
    """Project the seven event columns."""
    return df.select(*EVENT_COLUMNS)


# The cleaning steps one by one, for callers that need a subset.  ``clean_events``
# fuses them (per-row rules before the duplicate removal) into one plan.


def drop_incomplete(events: DataFrame) -> DataFrame:
    """Drop rows with a null user_id, event_time, event_type or session_id."""
    return events.na.drop(subset=list(REQUIRED_COLUMNS))


def fill_unknown(events: DataFrame) -> DataFrame:
    """Null country and device type become 'unknown'; empty text stays."""
    return events.na.fill("unknown", subset=["country", "device_type"])


def normalize_paying_column(events: DataFrame) -> DataFrame:
    """paying becomes true only for text equal to 'true' ignoring case."""
    return events.withColumn("paying", normalize_paying("paying"))


def dedup_events(events: DataFrame) -> DataFrame:
    """Remove rows equal in all seven event columns."""
    return events.select(*EVENT_COLUMNS).distinct()


def drop_sentinel_sessions(events: DataFrame, sentinel: int = NO_SESSION) -> DataFrame:
    """Drop events outside any session."""
    return events.where(F.col("session_id") != F.lit(sentinel))


def parse_times(events: DataFrame) -> DataFrame:
    """Type event_time; unparseable text becomes null."""
    return events.withColumn("event_time", event_time_value(events))


def filter_time_range(events: DataFrame) -> DataFrame:
    """Keep events in the accepted closed range; drops null times."""
    return events.where(in_event_range("event_time"))
