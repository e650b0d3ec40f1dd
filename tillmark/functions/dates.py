"""Date truncation and elapsed time for UTC `timestamp_ntz` columns.

Nothing here converts through Spark's time-zone-aware timestamp type, so the session time zone has no effect.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered from finest to coarsest.
GRAINS = ("day", "week", "month", "quarter", "year")

_MICROSECONDS_PER_UNIT = {
    "microsecond": 1,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def to_naive_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def timestamp_literal(value: datetime | date) -> Column:
    """Return a `timestamp_ntz` literal. A date is interpreted as midnight."""
    if isinstance(value, datetime):
        value = to_naive_utc(value)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the query's current timestamp as a UTC `timestamp_ntz`."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(F.current_timestamp()),
        timestamp_literal(date(1970, 1, 1)),
    )


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Truncate `timestamp` to the start date of its day, week, month, quarter or year. Weeks start on Sunday."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    day = _to_column(timestamp).cast("date")
    if grain == "day":
        return day
    if grain == "week":
        return F.date_sub(F.next_day(day, "Sunday"), 7)
    return F.trunc(day, grain)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the hour."""
    timestamp = _to_column(timestamp)
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def month_starts(start: Column | str, end: Column | str) -> Column:
    """Return an array of month start dates, from the month of `start` through the month of `end`."""
    return F.sequence(
        period_start(start, "month"),
        period_start(end, "month"),
        F.expr("INTERVAL 1 MONTH"),
    )


def month_number(timestamp: Column | str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return F.year(timestamp).cast("bigint") * 12 + F.month(timestamp)


def elapsed_whole_units(start: Column | str, end: Column | str, unit: str) -> Column:
    """Return the whole units elapsed from `start` to `end`, truncated toward zero. A day is 24 hours."""
    return F.call_function(
        "div", _to_column(end) - _to_column(start), _unit_interval(unit)
    )


def elapsed(start: Column | str, end: Column | str, unit: str) -> Column:
    """Return the time elapsed from `start` to `end` in fractional units."""
    return elapsed_whole_units(start, end, "microsecond") / _MICROSECONDS_PER_UNIT[unit]


def _unit_interval(unit: str) -> Column:
    return F.expr(f"INTERVAL {_MICROSECONDS_PER_UNIT[unit]} MICROSECONDS")


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
