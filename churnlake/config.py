"""Fixed parameters of the churn pipeline: event lists, windows, thresholds."""

from __future__ import annotations

from dataclasses import dataclass

# The seven columns every raw and cleaned event carries, in schema order.
EVENT_COLUMNS = (
    "user_id",
    "event_time",
    "event_type",
    "session_id",
    "country",
    "device_type",
    "paying",
)

# Columns a row must have to be kept by cleaning.
REQUIRED_COLUMNS = ("user_id", "event_time", "event_type", "session_id")

# Session id the collector uses for events outside any session.
NO_SESSION = -1

# Cleaned events must lie in this closed range (both bounds at midnight).
TIME_LOWER = "2018-01-01 00:00:00"
TIME_UPPER = "2030-12-31 00:00:00"

# Event types that count as core interactions with the app.
CORE_EVENTS = (
    "session_start",
    "whats_new_screen_shown",
    "forecast_tab_shown",
    "radar_tab_shown",
    "splash_screen_started",
)
# Event type meaning the user allowed notifications.
PERMISSION_EVENTS = ("notification_permission_allowed",)
# Event types that involve a notification.
NOTIFY_EVENTS = (
    "notification_received",
    "notification_opened",
    "notification_permission_allowed",
)

# The 21 model features, in the order of the feature table and the model input.
FEATURE_COLUMNS = (
    "total_events_7d",
    "distinct_event_types_7d",
    "total_sessions_7d",
    "active_days_7d",
    "avg_events_per_session_7d",
    "events_per_active_day",
    "paying_user",
    "time_to_first_session_min",
    "time_between_sessions_avg_min",
    "core_event_interaction_count_7d",
    "session_duration_mean_min",
    "session_duration_max_min",
    "session_duration_total_min",
    "notifications_enabled",
    "early_monetization",
    "distinct_events_per_session",
    "days_with_notifications",
    "max_gap_days",
    "event_density",
    "core_event_ratio",
    "monetization_latency",
)


@dataclass(frozen=True)
class Windows:
    """Day windows, counted in whole 24-hour periods since install."""

    early_days: int = 7  # features use days 0..early_days
    label_from: int = 30  # a user is retained with an event on days label_from..label_to
    label_to: int = 90
    horizon: int = 90  # training extracts days 0..horizon
    cohort_min_age: int = 91  # training cohort: installed min..max days before as_of
    cohort_max_age: int = 121
    lookback_days: int = 20  # scoring reads partitions from as_of - lookback_days
    scoring_age: int = 8  # scoring targets users installed this many days before as_of


@dataclass(frozen=True)
class Thresholds:
    """Probability cut-offs used by the different jobs."""

    score: float = 0.7  # daily scoring flags users at or above this
    explain: float = 0.5  # explanations label users at or above this
    evaluate: float = 0.5  # evaluation predicts churn strictly above this


@dataclass(frozen=True)
class TrainingParams:
    """Boosted-tree and split settings of the churn model."""

    test_share: float = 0.2
    validation_share: float = 0.1
    max_rounds: int = 200
    learning_rate: float = 0.1
    max_depth: int = 6
    subsample: float = 0.8
    feature_subsample: float = 0.8
    patience: int = 15
    seed: int = 42
    # Histogram bins per feature, as in XGBoost's histogram method.
    max_bins: int = 256
    # Smallest leaf.  XGBoost's default minimum child hessian of 1 under logistic
    # loss at p = 0.5 (hessian 0.25 per row) means at least four rows per leaf.
    min_rows_per_leaf: int = 4


WINDOWS = Windows()
THRESHOLDS = Thresholds()
TRAINING = TrainingParams()
