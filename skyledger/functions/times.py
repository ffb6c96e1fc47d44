"""Arithmetic and formatting helpers for UTC timestamps stored as ``timestamp_ntz``.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these timestamps through the session time zone,
which shifts values that fall in a daylight-saving gap. This module avoids those functions.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    get,
    hour,
    lit,
    replace,
    rpad,
    split,
    when,
)

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(time: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Aware datetimes are converted to UTC; naive ones are assumed to be UTC."""
    if time.tzinfo:
        time = time.astimezone(UTC).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{time.isoformat(' ')}'")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal with microsecond precision."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def count_whole_units(unit: timedelta, interval: Column) -> Column:
    """Return the number of whole ``unit``s in an interval, truncated towards zero."""
    return call_function("div", interval, interval_literal(unit))


def time_bucket_index(time: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket that contains ``time``."""
    return count_whole_units(bucket_size, time - timestamp_literal(datetime.min))


def start_of_day(time: Column) -> Column:
    """Truncate ``time`` to the day."""
    return time.cast("date").cast("timestamp_ntz")


def start_of_hour(time: Column) -> Column:
    """Truncate ``time`` to the hour."""
    return start_of_day(time) + hour(time) * interval_literal(HOUR)


def ceil_to_hour(time: Column) -> Column:
    """Round ``time`` up to the hour, leaving exact hours unchanged."""
    return start_of_hour(time + interval_literal(HOUR - MICROSECOND))


def short_text(time: Column) -> Column:
    """``2024-03-01 08:05:09.12``: the fraction without trailing zeros, and left out if it is zero."""
    return time.cast("string")


def full_text(time: Column) -> Column:
    """``2024-03-01 08:05:09.120000``: always six fraction digits."""
    parts = split(short_text(time), r"\.")
    return concat(parts[0], lit("."), rpad(coalesce(get(parts, 1), lit("")), 6, "0"))


def iso_text(time: Column) -> Column:
    """``2024-03-01T08:05:09.120000``: six fraction digits, left out if they are all zero."""
    return replace(replace(full_text(time), lit(" "), lit("T")), lit(".000000"))


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with no offset and up to six fractional digits. Return null if it is invalid."""
    return when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))
