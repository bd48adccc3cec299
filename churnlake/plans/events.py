"""Jobs over the event lake: cleaning, quarantine, quality, sessions, labels, features, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.config import EVENT_COLUMNS
from churnlake.operators import activity, cleaning, features, labels, lakestats, retention, sessions
from churnlake.operators.installs import user_installs as installs_of
from churnlake.plans.common import cleaned, valid
from churnlake.sources import lake, tables
from churnlake.sources.storage import job_folder, write_snapshot

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  The parsed event time, the cleaned events and the
# first-week events are shared building blocks of the texts below.
# ---------------------------------------------------------------------------

PARSED_TIME_SQL = (
    "CASE WHEN regexp_full_match(event_time, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?') "
    "THEN try_cast(replace(event_time, 'T', ' ') AS TIMESTAMP) END"
)

CLEAN_EVENTS_SQL = f"""
WITH typed AS (
  SELECT *, {PARSED_TIME_SQL} AS ts FROM app_events
), passing AS (
  SELECT DISTINCT user_id, event_time, event_type, session_id,
         coalesce(country, 'unknown') AS country,
         coalesce(device_type, 'unknown') AS device_type,
         coalesce(lower(paying) = 'true', false) AS paying,
         ts
  FROM typed
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND event_type IS NOT NULL
    AND session_id IS NOT NULL AND session_id <> -1 AND ts IS NOT NULL
    AND ts BETWEEN TIMESTAMP '2018-01-01 00:00:00' AND TIMESTAMP '2030-12-31 00:00:00'
)
SELECT user_id, ts AS event_time, event_type, session_id, country, device_type, paying FROM passing
"""

REASON_SQL = f"""
CASE WHEN user_id IS NULL OR event_time IS NULL OR event_type IS NULL OR session_id IS NULL THEN 'missing_field'
     WHEN session_id = -1 THEN 'no_session'
     WHEN ({PARSED_TIME_SQL}) IS NULL THEN 'bad_time'
     WHEN ({PARSED_TIME_SQL}) NOT BETWEEN TIMESTAMP '2018-01-01 00:00:00' AND TIMESTAMP '2030-12-31 00:00:00' THEN 'out_of_range'
END
"""

QUARANTINE_BAD_EVENTS_SQL = f"""
SELECT * FROM (SELECT *, {REASON_SQL} AS reason FROM app_events) WHERE reason IS NOT NULL
"""

EVENT_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT *, {REASON_SQL} AS reason FROM app_events),
counts AS (
  SELECT d, count(*) AS raw_rows,
         count(*) FILTER (WHERE reason = 'missing_field') AS missing_field,
         count(*) FILTER (WHERE reason = 'no_session') AS no_session,
         count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
         count(*) FILTER (WHERE reason = 'out_of_range') AS out_of_range,
         count(*) FILTER (WHERE reason IS NULL) AS passed_rows
  FROM r GROUP BY d
),
dist AS (
  SELECT d, count(*) AS distinct_passed FROM (
    SELECT DISTINCT d, user_id, event_time, event_type, session_id,
           coalesce(country, 'unknown'), coalesce(device_type, 'unknown'),
           coalesce(lower(paying) = 'true', false)
    FROM r WHERE reason IS NULL) GROUP BY d
)
SELECT c.d, c.raw_rows::BIGINT AS raw_rows, c.missing_field::BIGINT AS missing_field,
       c.no_session::BIGINT AS no_session, c.bad_time::BIGINT AS bad_time,
       c.out_of_range::BIGINT AS out_of_range, c.passed_rows::BIGINT AS passed_rows,
       coalesce(dist.distinct_passed, 0)::BIGINT AS distinct_passed
FROM counts c LEFT JOIN dist USING (d)
"""

USER_INSTALLS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT user_id, min(event_time) AS install_time FROM clean GROUP BY user_id
"""

def days_ctes(clean_sql: str) -> str:
    """CTEs ``clean``, ``inst`` (earliest event per user) and ``ev`` (events with their day offset)."""
    return f"""
clean AS ({clean_sql}),
inst AS (SELECT user_id, min(event_time) AS install_time FROM clean GROUP BY user_id),
ev AS (
  SELECT c.*, i.install_time,
         floor((epoch_us(c.event_time) - epoch_us(i.install_time)) / 86400000000.0)::BIGINT AS day
  FROM clean c JOIN inst i USING (user_id)
)"""


def feature_ctes(clean_sql: str) -> str:
    """CTEs ending in ``act`` (activity features), ``ses`` (session features) and ``lab`` (churn labels)."""
    return f"""{days_ctes(clean_sql)},
early AS (SELECT * FROM ev WHERE day <= 7),
a AS (
  SELECT user_id, count(*) AS n, count(DISTINCT event_type) AS types, count(DISTINCT session_id) AS sessions,
         count(DISTINCT CAST(event_time AS DATE)) AS days,
         count(*) FILTER (WHERE paying) AS paid,
         count(*) FILTER (WHERE event_type IN ('session_start', 'whats_new_screen_shown', 'forecast_tab_shown',
                                               'radar_tab_shown', 'splash_screen_started')) AS core,
         count(*) FILTER (WHERE event_type = 'notification_permission_allowed') AS perm,
         count(DISTINCT CASE WHEN event_type IN ('notification_received', 'notification_opened',
                                                 'notification_permission_allowed')
                             THEN CAST(event_time AS DATE) END) AS notify_days
  FROM early GROUP BY user_id
),
act AS (
  SELECT user_id, n::BIGINT AS total_events_7d, types::BIGINT AS distinct_event_types_7d,
         sessions::BIGINT AS total_sessions_7d, days::BIGINT AS active_days_7d,
         round(n / sessions, 6) AS avg_events_per_session_7d,
         round(n / greatest(days, 1), 6) AS events_per_active_day,
         round(paid / n, 6) AS paying_user,
         core::BIGINT AS core_event_interaction_count_7d,
         (perm > 0)::BIGINT AS notifications_enabled,
         (paid > 0)::BIGINT AS early_monetization,
         notify_days::BIGINT AS days_with_notifications,
         round(n / greatest(days, 1), 6) AS event_density,
         round(core / n, 6) AS core_event_ratio
  FROM a
),
s AS (
  SELECT user_id, session_id, min(event_time) AS s, max(event_time) AS e,
         count(DISTINCT event_type) AS k, min(install_time) AS install_time
  FROM early GROUP BY user_id, session_id
),
o AS (
  SELECT *, lag(s) OVER (PARTITION BY user_id ORDER BY s, session_id) AS prev,
         row_number() OVER (PARTITION BY user_id ORDER BY s, session_id) AS rn
  FROM s
),
u AS (
  SELECT user_id, min(install_time) AS inst, max(CASE WHEN rn = 2 THEN s END) AS second_s,
         sum(epoch_us(s) - epoch_us(prev)) AS gap_sum, count(prev) AS gap_n,
         sum(epoch_us(e) - epoch_us(s)) AS dur_sum, max(epoch_us(e) - epoch_us(s)) AS dur_max,
         count(*) AS n_sessions, avg(k) AS k_avg,
         max(CAST(s AS DATE) - CAST(prev AS DATE)) AS max_gap
  FROM o GROUP BY user_id
),
p AS (SELECT user_id, bool_or(paying) AS paid FROM early GROUP BY user_id),
f AS (
  SELECT u.*, p.paid,
         coalesce((epoch_us(second_s) - epoch_us(inst)) / 60000000.0, 0) AS to_second
  FROM u JOIN p USING (user_id)
),
ses AS (
  SELECT user_id,
         round(to_second, 6) AS time_to_first_session_min,
         round(coalesce(gap_sum / 60000000.0 / gap_n, 0), 6) AS time_between_sessions_avg_min,
         round(dur_sum / 60000000.0 / n_sessions, 6) AS session_duration_mean_min,
         round(dur_max / 60000000.0, 6) AS session_duration_max_min,
         round(dur_sum / 60000000.0, 6) AS session_duration_total_min,
         round(k_avg, 6) AS distinct_events_per_session,
         coalesce(max_gap, 0)::BIGINT AS max_gap_days,
         round(CASE WHEN paid THEN to_second ELSE -1 END, 6) AS monetization_latency
  FROM f
),
lab AS (
  SELECT user_id, CASE WHEN count(*) FILTER (WHERE day BETWEEN 30 AND 90) > 0 THEN 0 ELSE 1 END::INTEGER AS churn
  FROM ev GROUP BY user_id
)"""


# The 21 features in table order, as a select list over ``act`` and ``ses`` joined on user_id.
FEATURE_SELECT_SQL = """
act.user_id, total_events_7d, distinct_event_types_7d, total_sessions_7d, active_days_7d,
avg_events_per_session_7d, events_per_active_day, paying_user, time_to_first_session_min,
time_between_sessions_avg_min, core_event_interaction_count_7d, session_duration_mean_min,
session_duration_max_min, session_duration_total_min, notifications_enabled, early_monetization,
distinct_events_per_session, days_with_notifications, max_gap_days, event_density, core_event_ratio,
monetization_latency"""

CHURN_LABELS_SQL = f"""
WITH {days_ctes(CLEAN_EVENTS_SQL)}
SELECT user_id, CASE WHEN count(*) FILTER (WHERE day BETWEEN 30 AND 90) > 0 THEN 0 ELSE 1 END::INTEGER AS churn
FROM ev GROUP BY user_id
"""

RETURN_ACTIVITY_SQL = f"""
WITH {days_ctes(CLEAN_EVENTS_SQL)}
SELECT user_id, count(*)::BIGINT AS return_events FROM ev WHERE day BETWEEN 30 AND 90 GROUP BY user_id
"""

SESSION_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT user_id, session_id, min(event_time) AS session_start, max(event_time) AS session_end,
       round((epoch_us(max(event_time)) - epoch_us(min(event_time))) / 60000000.0, 6) AS duration_min,
       count(*)::BIGINT AS events, count(DISTINCT event_type)::BIGINT AS distinct_event_types
FROM clean GROUP BY user_id, session_id
"""

SESSION_GAPS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
s AS (SELECT user_id, session_id, min(event_time) AS session_start FROM clean GROUP BY user_id, session_id),
o AS (SELECT *, lag(session_start) OVER (PARTITION BY user_id ORDER BY session_start, session_id) AS prev_session_start FROM s)
SELECT user_id, session_id, session_start, prev_session_start,
       round((epoch_us(session_start) - epoch_us(prev_session_start)) / 60000000.0, 6) AS gap_min
FROM o
"""

EARLY_ACTIVITY_FEATURES_SQL = f"""
WITH {feature_ctes(CLEAN_EVENTS_SQL)}
SELECT * FROM act
"""

EARLY_SESSION_FEATURES_SQL = f"""
WITH {feature_ctes(CLEAN_EVENTS_SQL)}
SELECT * FROM ses
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT user_id)::BIGINT AS active_users,
       count(*)::BIGINT AS events, count(DISTINCT (user_id, session_id))::BIGINT AS sessions
FROM clean GROUP BY 1
"""

EVENT_TYPE_DAILY_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT CAST(event_time AS DATE) AS event_date, event_type, count(*)::BIGINT AS events,
       count(DISTINCT user_id)::BIGINT AS users
FROM clean GROUP BY 1, 2
"""

TOP_ACTIVE_USERS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
u AS (
  SELECT user_id, count(*) AS events, count(DISTINCT session_id) AS sessions,
         count(DISTINCT CAST(event_time AS DATE)) AS active_days
  FROM clean GROUP BY user_id
),
r AS (SELECT *, row_number() OVER (ORDER BY events DESC, user_id ASC) AS rank FROM u)
SELECT rank::INTEGER AS rank, user_id, events::BIGINT AS events, sessions::BIGINT AS sessions,
       active_days::BIGINT AS active_days, round(events / (SELECT count(*) FROM clean), 6) AS share
FROM r WHERE rank <= 100
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*)::BIGINT AS events,
       count(DISTINCT session_id)::BIGINT AS sessions, count(DISTINCT CAST(event_time AS DATE))::BIGINT AS active_days,
       count(DISTINCT event_type)::BIGINT AS event_types, bool_or(paying) AS ever_paying
FROM clean GROUP BY user_id
"""

DORMANT_USERS_AS_OF_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
u AS (
  SELECT user_id, max(event_time) AS last_seen, count(*) AS events_before
  FROM clean WHERE event_time < TIMESTAMP '2024-07-31 00:00:00' GROUP BY user_id
)
SELECT user_id, last_seen, (DATE '2024-07-31' - CAST(last_seen AS DATE))::INTEGER AS days_idle,
       events_before::BIGINT AS events_before
FROM u WHERE last_seen < TIMESTAMP '2024-07-01 00:00:00'
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH p AS (SELECT d, {PARSED_TIME_SQL} AS ts FROM app_events),
l AS (
  SELECT d, (d - CAST(ts AS DATE)) AS lag FROM p
  WHERE ts BETWEEN TIMESTAMP '2018-01-01 00:00:00' AND TIMESTAMP '2030-12-31 00:00:00'
)
SELECT d, count(*)::BIGINT AS parsed_rows, count(*) FILTER (WHERE lag >= 1)::BIGINT AS late_rows,
       count(*) FILTER (WHERE lag >= 7)::BIGINT AS very_late_rows, max(lag)::BIGINT AS max_lag_days,
       round(avg(lag), 6) AS mean_lag_days
FROM l GROUP BY d
"""

LAKE_PARTITION_STATS_SQL = f"""
WITH p AS (SELECT d, user_id, {PARSED_TIME_SQL} AS ts FROM app_events)
SELECT d, count(*)::BIGINT AS row_count, count(DISTINCT user_id)::BIGINT AS users,
       count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS null_users,
       min(ts) AS min_event_time, max(ts) AS max_event_time
FROM p GROUP BY d
"""

PREVIEW_CLEAN_EVENTS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT * FROM clean
ORDER BY user_id, event_time, session_id, event_type, country, device_type, paying
LIMIT 100
"""

# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the whole lake and write the result as a new snapshot of the clean-events table."""
    clean = cleaned(spark, tables_dir)
    return write_snapshot(clean, f"{job_folder(spark, 'clean_events')}/clean_events")


def quarantine_bad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every rejected raw row, with its first failing rule, to the quarantine table."""
    bad = cleaning.quarantine_events(tables.app_events(spark, tables_dir))
    return write_snapshot(bad, f"{job_folder(spark, 'quarantine')}/quarantine")


def event_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.event_quality_report(tables.app_events(spark, tables_dir))


def user_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return installs_of(valid(spark, tables_dir))


def churn_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.churn_labels(valid(spark, tables_dir))


def return_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.return_activity(cleaned(spark, tables_dir, materialize=True))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_summary(cleaned(spark, tables_dir))


def session_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = cleaned(spark, tables_dir)
    starts = clean.groupBy("user_id", "session_id").agg(F.min("event_time").alias("session_start"))
    return sessions.session_gaps(starts)


def early_activity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.early_activity_features(cleaned(spark, tables_dir, materialize=True))


def early_session_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.early_session_features(cleaned(spark, tables_dir, materialize=True))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_active_users(cleaned(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_daily_active_users(cleaned(spark, tables_dir))


def session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.session_duration_quantiles(sessions.session_summary(cleaned(spark, tables_dir)))


def session_length_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.session_length_by_device(cleaned(spark, tables_dir))


def top_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_active_users(cleaned(spark, tables_dir), k=100)


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.user_activity_summary(cleaned(spark, tables_dir))


def dormant_users_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.dormant_users(cleaned(spark, tables_dir), as_of="2024-07-31", idle_days=30)


def event_type_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.event_type_daily_counts(cleaned(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lakestats.late_arrivals(tables.app_events(spark, tables_dir))


def lake_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lakestats.partition_stats(tables.app_events(spark, tables_dir))


def preview_clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut the first 100 cleaned events in full sort order and write them as one file in this run's folder."""
    sample = activity.preview_events(cleaned(spark, tables_dir), n=100)
    path = f"{job_folder(spark, 'preview_clean_events')}/sample"
    sample.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.schema(sample.schema).parquet(path)


def read_event_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay app_events out as a lake partitioned by day, then read 2024-04-01..2024-07-31 from it."""
    root = f"{job_folder(spark, 'read_event_lake')}/lake"
    lake.write_event_lake(tables.app_events(spark, tables_dir), root)
    return lake.read_event_lake(spark, root, "2024-04-01", "2024-07-31", EVENT_COLUMNS)


def scan_lookback_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.scan_lookback_events(tables.app_events(spark, tables_dir), "2024-07-31", 20)


def install_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.install_cohort_retention(valid(spark, tables_dir))


def weekly_retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.weekly_retention_matrix(valid(spark, tables_dir))


def churn_rate_by_install_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = valid(spark, tables_dir)
    return retention.churn_rate_by_install_week(installs_of(clean), labels.churn_labels(clean))


def churn_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = valid(spark, tables_dir)
    return retention.churn_rate_by_segment(clean, labels.churn_labels(clean))


def _features_with_install(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.featurize(cleaned(spark, tables_dir, materialize=True), keep_install_time=True)


def notification_opt_in_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.notification_opt_in_by_cohort(_features_with_install(spark, tables_dir))


def early_paying_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.early_paying_conversion(_features_with_install(spark, tables_dir))


def feature_means_by_install_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.feature_means_by_install_date(_features_with_install(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL of the cohort reports (DuckDB)
# ---------------------------------------------------------------------------

_LABELS_CTE = """
lab AS (
  SELECT user_id, CASE WHEN count(*) FILTER (WHERE day BETWEEN 30 AND 90) > 0 THEN 0 ELSE 1 END::INTEGER AS churn
  FROM ev GROUP BY user_id
)"""

INSTALL_COHORT_RETENTION_SQL = f"""
WITH {days_ctes(CLEAN_EVENTS_SQL)},
coh AS (SELECT CAST(install_time AS DATE) AS install_date, count(*) AS cohort_users FROM inst GROUP BY 1),
act AS (
  SELECT CAST(install_time AS DATE) AS install_date, day::INTEGER AS day_n, count(DISTINCT user_id) AS active_users
  FROM ev WHERE day BETWEEN 0 AND 90 GROUP BY 1, 2
),
grid AS (SELECT install_date, cohort_users, unnest(range(0, 91))::INTEGER AS day_n FROM coh)
SELECT g.install_date, g.day_n, g.cohort_users::BIGINT AS cohort_users,
       coalesce(a.active_users, 0)::BIGINT AS active_users,
       round(coalesce(a.active_users, 0) / g.cohort_users, 6) AS retention
FROM grid g LEFT JOIN act a USING (install_date, day_n)
"""

WEEKLY_RETENTION_MATRIX_SQL = f"""
WITH {days_ctes(CLEAN_EVENTS_SQL)},
coh AS (
  SELECT CAST(date_trunc('week', CAST(install_time AS DATE)) AS DATE) AS install_week, count(*) AS cohort_users
  FROM inst GROUP BY 1
),
act AS (
  SELECT CAST(date_trunc('week', CAST(install_time AS DATE)) AS DATE) AS install_week,
         floor(day / 7)::INTEGER AS week_n, count(DISTINCT user_id) AS active_users
  FROM ev WHERE day BETWEEN 0 AND 90 GROUP BY 1, 2
),
grid AS (SELECT install_week, cohort_users, unnest(range(0, 13))::INTEGER AS week_n FROM coh)
SELECT g.install_week, g.week_n, g.cohort_users::BIGINT AS cohort_users,
       coalesce(a.active_users, 0)::BIGINT AS active_users,
       round(coalesce(a.active_users, 0) / g.cohort_users, 6) AS retention
FROM grid g LEFT JOIN act a USING (install_week, week_n)
"""

CHURN_RATE_BY_INSTALL_WEEK_SQL = f"""
WITH {days_ctes(CLEAN_EVENTS_SQL)},{_LABELS_CTE}
SELECT CAST(date_trunc('week', CAST(install_time AS DATE)) AS DATE) AS install_week, count(*)::BIGINT AS users,
       count(*) FILTER (WHERE churn = 1)::BIGINT AS churned,
       round(count(*) FILTER (WHERE churn = 1) / count(*), 6) AS churn_rate
FROM inst JOIN lab USING (user_id) GROUP BY 1
"""

CHURN_RATE_BY_SEGMENT_SQL = f"""
WITH {days_ctes(CLEAN_EVENTS_SQL)},{_LABELS_CTE},
seg AS (
  SELECT user_id, country, device_type,
         row_number() OVER (PARTITION BY user_id ORDER BY event_time, country, device_type) AS rn
  FROM clean
)
SELECT country, device_type, count(*)::BIGINT AS users, count(*) FILTER (WHERE churn = 1)::BIGINT AS churned,
       round(count(*) FILTER (WHERE churn = 1) / count(*), 6) AS churn_rate
FROM seg JOIN lab USING (user_id) WHERE rn = 1 GROUP BY 1, 2
"""

NOTIFICATION_OPT_IN_BY_COHORT_SQL = f"""
WITH {feature_ctes(CLEAN_EVENTS_SQL)}
SELECT CAST(inst.install_time AS DATE) AS install_date, count(*)::BIGINT AS users,
       count(*) FILTER (WHERE perm > 0)::BIGINT AS opted_in,
       round(count(*) FILTER (WHERE perm > 0) / count(*), 6) AS opt_in_rate
FROM a JOIN inst USING (user_id) GROUP BY 1
"""

EARLY_PAYING_CONVERSION_SQL = f"""
WITH {feature_ctes(CLEAN_EVENTS_SQL)}
SELECT CAST(inst.install_time AS DATE) AS install_date, count(*)::BIGINT AS users,
       count(*) FILTER (WHERE paid > 0)::BIGINT AS paying_users,
       round(count(*) FILTER (WHERE paid > 0) / count(*), 6) AS conversion_rate,
       round(avg(paid / n), 6) AS mean_paying_share
FROM a JOIN inst USING (user_id) GROUP BY 1
"""

FEATURE_MEANS_BY_INSTALL_DATE_SQL = f"""
WITH {feature_ctes(CLEAN_EVENTS_SQL)}
SELECT CAST(inst.install_time AS DATE) AS install_date, count(*)::BIGINT AS users,
       round(avg(a.n), 6) AS mean_total_events_7d, round(avg(a.sessions), 6) AS mean_total_sessions_7d,
       round(avg(a.days), 6) AS mean_active_days_7d, round(avg(a.core / a.n), 6) AS mean_core_event_ratio,
       round(avg(a.paid / a.n), 6) AS mean_paying_user,
       round(avg(u.dur_sum / 60000000.0 / u.n_sessions), 6) AS mean_session_duration_mean_min
FROM a JOIN inst USING (user_id) JOIN u USING (user_id) GROUP BY 1
"""
