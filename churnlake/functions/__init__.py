"""Column expressions shared by the operators."""

from churnlake.functions.text import is_run_folder, normalize_paying
from churnlake.functions.timeparse import (
    DAY_MICROS,
    calendar_date,
    day_offset,
    elapsed_micros,
    in_event_range,
    minutes_between,
    parse_event_time,
    week_start,
)

__all__ = [
    "DAY_MICROS",
    "calendar_date",
    "day_offset",
    "elapsed_micros",
    "in_event_range",
    "is_run_folder",
    "minutes_between",
    "normalize_paying",
    "parse_event_time",
    "week_start",
]
