"""Event-time parsing and exact elapsed-time arithmetic on timestamp_ntz columns.

All times are wall-clock ``timestamp_ntz`` values, so nothing here depends on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlake.config import TIME_LOWER, TIME_UPPER

# Accepted event_time text: a date, optionally a space or 'T' and a time,
# optionally a '.' and one to six fraction digits.  Anything else is unparseable.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"

DAY_MICROS = 86_400_000_000
MINUTE_MICROS = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: Column | str) -> Column:
    """Parse event_time text; null when the text does not follow the accepted form.

    The shape is checked with a regular expression first, so Spark's lenient
    cast never sees untrimmed text, epoch numbers or slashed dates.  The cast
    itself then rejects impossible calendar values such as 2024-02-30.
    """
    c = _col(c)
    return F.when(c.rlike(EVENT_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def in_event_range(t: Column | str) -> Column:
    """True when a parsed time lies in the accepted closed range."""
    t = _col(t)
    return t.between(
        F.lit(TIME_LOWER).cast("timestamp_ntz"), F.lit(TIME_UPPER).cast("timestamp_ntz")
    )


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    interval = _col(end) - _col(start)
    return (interval.cast("decimal(18,6)") * F.lit(1_000_000)).cast("long")


def day_offset(origin: Column | str, t: Column | str) -> Column:
    """Whole 24-hour periods from ``origin`` to ``t``, rounded down (one hour before is -1)."""
    us = elapsed_micros(origin, t)
    return ((us - F.pmod(us, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)).cast("long")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed minutes as a double: exact microseconds divided by 60,000,000."""
    return elapsed_micros(start, end).cast("double") / F.lit(float(MINUTE_MICROS))


def calendar_date(t: Column | str) -> Column:
    """Calendar date of a timestamp_ntz."""
    return F.to_date(_col(t))


def week_start(d: Column | str) -> Column:
    """The Monday that starts the calendar week of a date."""
    d = _col(d)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))
