"""Tests for surrogate keys, calendar attributes, timestamp formatting and parsing, rounding and distances."""

import hashlib
import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit

from skyledger.functions import times
from skyledger.functions.calendar import calendar_attributes
from skyledger.functions.geo import distance_km
from skyledger.functions.keys import fact_key, time_key
from skyledger.functions.numbers import round_as_decimal

# This local time does not exist in the test session's time zone because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 5, 120000)


@pytest.fixture
def evaluate(spark):
    return lambda *columns: tuple(spark.range(1).select(*columns).first())


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_timestamp_formatting(evaluate):
    def format_all(timestamp):
        return evaluate(
            *[
                formatter(times.timestamp_literal(timestamp))
                for formatter in (times.short_text, times.full_text, times.iso_text)
            ]
        )

    assert format_all(DST_GAP_TIMESTAMP) == (
        "2024-03-10 02:30:05.12",
        "2024-03-10 02:30:05.120000",
        "2024-03-10T02:30:05.120000",
    )
    assert format_all(datetime(2024, 3, 1)) == (
        "2024-03-01 00:00:00",
        "2024-03-01 00:00:00.000000",
        "2024-03-01T00:00:00",
    )


def test_surrogate_keys_hash_short_timestamp_format_and_propagate_nulls(evaluate):
    timestamp = times.timestamp_literal(DST_GAP_TIMESTAMP)
    null_timestamp = lit(None).cast("timestamp_ntz")
    keys = evaluate(
        time_key(timestamp),
        fact_key(lit(7), timestamp),
        time_key(null_timestamp),
        fact_key(lit(7), null_timestamp),
    )
    assert keys == (
        md5("2024-03-10 02:30:05.12"),
        md5("72024-03-10 02:30:05.12"),
        None,
        None,
    )


def test_calendar_attributes(evaluate):
    attributes = evaluate(
        *calendar_attributes(times.timestamp_literal(DST_GAP_TIMESTAMP)).values()
    )
    assert attributes == (2, 10, 3, 2024, 0, True, "March    ", "Sunday   ")
    null_attributes = evaluate(
        *calendar_attributes(lit(None).cast("timestamp_ntz")).values()
    )
    assert null_attributes == (None, None, None, None, None, False, None, None)


def test_hour_arithmetic_ignores_session_time_zone(evaluate):
    timestamp = times.timestamp_literal(DST_GAP_TIMESTAMP)
    hour_start = datetime(2024, 3, 10, 2)
    assert evaluate(times.start_of_hour(timestamp), times.ceil_to_hour(timestamp)) == (
        hour_start,
        hour_start + times.HOUR,
    )
    assert evaluate(times.ceil_to_hour(times.timestamp_literal(hour_start))) == (
        hour_start,
    )
    assert evaluate(
        times.count_whole_units(
            times.HOUR, times.timestamp_literal(datetime(2024, 3, 11)) - timestamp
        )
    ) == (21,)


def test_time_zone_aware_datetime_is_converted_to_utc(evaluate):
    india_time = datetime(
        2024, 3, 1, 5, 30, tzinfo=timezone(timedelta(hours=5, minutes=30))
    )
    assert evaluate(times.timestamp_literal(india_time)) == (datetime(2024, 3, 1),)


def test_parse_iso_accepts_only_valid_timestamps(evaluate):
    assert evaluate(times.parse_iso(lit("2024-03-10T02:30:05.12"))) == (
        DST_GAP_TIMESTAMP,
    )
    invalid_timestamps = [
        "2023-02-29T00:00:00",
        "2024-03-01T24:00:00",
        "2024-03-01T08:05:60",
        "0000-03-01T08:05:09",
        "2024-03-01 08:05:09",
        "2024-03-01T08:05:09Z",
        "2024-03-01T08:05:09.",
        "2024-03-01T08:05:09.1234567",
        "2024-03-01T08:05:09\n",
        "2024-03-01",
    ]
    assert set(
        evaluate(*[times.parse_iso(lit(text)) for text in invalid_timestamps])
    ) == {None}


def test_rounds_half_away_from_zero(evaluate):
    values = [15.425, 15.424999999999999, -1.005, 15.4249, 1e300]
    assert evaluate(*[round_as_decimal(lit(value), 2) for value in values]) == (
        15.43,
        15.43,
        -1.01,
        15.42,
        1e300,
    )


def test_distance_handles_antimeridian_crossing(evaluate):
    km_per_degree = 6371 * math.pi / 180
    distances = evaluate(
        distance_km(*map(lit, (0, 179.5, 0, -179.5))),
        distance_km(*map(lit, (30, 0, -30, 180))),
    )
    assert distances == pytest.approx((km_per_degree, 180 * km_per_degree))
