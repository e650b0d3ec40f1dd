"""Parse source string columns into typed values. Malformed input becomes null and never fails a job.

Spark's casts are too permissive (`2025` is a timestamp, `1d` a double), so each parser validates the
format first and leaves range checks, such as rejecting February 30, to the cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?\d+"
_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP = _DATE + r"(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z| UTC|[+-]\d\d:\d\d)?)?"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def read_bigint(raw: Column) -> Column:
    """Parse an optionally signed integer that fits in 64 bits."""
    text = F.trim(raw)
    return F.when(_matches_pattern(text, _INTEGER), text.try_cast("bigint"))


def read_double(raw: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    text = F.trim(raw)
    value = text.try_cast("double")
    return F.when(
        _matches_pattern(text, _DECIMAL) & (F.abs(value) < float("inf")), value
    )


def read_date(raw: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    text = F.trim(raw)
    return F.when(_matches_pattern(text, _DATE), text.try_cast("date"))


def read_timestamp(raw: Column) -> Column:
    """Parse a date with an optional time and zone as a UTC `timestamp_ntz`, regardless of the session time zone."""
    text = F.trim(raw)
    local_time = text.try_cast("timestamp_ntz")
    offset = F.substring(text, -6, 6)
    has_offset = (F.octet_length(text) > len("YYYY-MM-DD HH:MM:SS")) & offset.rlike(
        r"\A[+-]"
    )
    utc_time = F.when(
        has_offset, local_time - offset.try_cast("interval hour to minute")
    ).otherwise(local_time)
    return F.when(_matches_pattern(text, _TIMESTAMP), utc_time)
