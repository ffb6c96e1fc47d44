"""Data freshness, gaps and coverage for the cities on the poll list."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, least, lit, try_divide, when

from skyledger.functions.times import (
    HOUR,
    MICROSECOND,
    count_whole_units,
    interval_literal,
    timestamp_literal,
    ceil_to_hour,
    start_of_hour,
)
from skyledger.models.staging import HAS_CITY_AND_TIMESTAMP, call_time

# Polls are hourly, so a feed is stale once its latest reading is this old.
MAX_AGE = timedelta(hours=2)


def get_active_city_names(poll_list: DataFrame, as_of: datetime) -> DataFrame:
    """Return the distinct city names that are active on the poll list at ``as_of``."""
    as_of_timestamp = timestamp_literal(as_of)
    listed_until = col("listed_until")
    active_entries = poll_list.filter(
        (col("listed_from") <= as_of_timestamp)
        & (listed_until.isNull() | (listed_until > as_of_timestamp))
    )
    return active_entries.select("city_name").distinct()


def with_freshness(
    latest_calls: DataFrame, as_of: datetime, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Add the age of ``last_call`` as ``age_micros``, and a ``status``: ``fresh``, ``stale``, or ``no_data`` if null."""
    age = timestamp_literal(as_of) - col("last_call")
    status = (
        when(age < interval_literal(max_age), "fresh")
        .when(age.isNotNull(), "stale")
        .otherwise("no_data")
    )
    return latest_calls.withColumns(
        {"age_micros": count_whole_units(MICROSECOND, age), "status": status}
    )


def freshness(
    raw: DataFrame, poll_list: DataFrame, as_of: datetime, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Return the age of the latest reading for the whole feed (scope ``all``) and each active city (scope ``city``)."""
    last_call = F.max(call_time()).alias("last_call")
    latest_by_city = get_active_city_names(poll_list, as_of).join(
        raw.groupBy("city_name").agg(last_call), "city_name", "left"
    )
    latest_by_scope = latest_by_city.selectExpr(
        "'city' AS scope", "city_name", "last_call"
    ).union(raw.agg(last_call).selectExpr("'all'", "NULL", "last_call"))
    return with_freshness(latest_by_scope, as_of, max_age).select(
        "scope",
        "city_name",
        "last_call",
        (col("age_micros") / 1e6).alias("age_seconds"),
        "status",
    )


def build_poll_timeline(
    poll_list: DataFrame, raw: DataFrame, as_of: datetime
) -> DataFrame:
    """Split each city's hours before ``as_of`` into intervals from ``start`` to ``end``.

    ``due`` marks intervals in which polls were scheduled, and ``answered`` marks those with a reading.
    Only change points are emitted, so a long-lived poll list entry produces two rows rather than one per hour.
    Each window partition has at most one row per hour, regardless of how many readings or entries the city has.
    """
    due_intervals = poll_list.select(
        "city_name",
        ceil_to_hour(col("listed_from")).alias("start"),
        ceil_to_hour(least("listed_until", timestamp_literal(as_of))).alias("end"),
        lit(True).alias("is_entry"),
    ).filter("start < end")
    call_hour = start_of_hour(call_time())
    past_readings = raw.filter(HAS_CITY_AND_TIMESTAMP).filter(
        call_time() < ceil_to_hour(timestamp_literal(as_of))
    )
    reading_intervals = past_readings.select(
        "city_name", call_hour, call_hour + interval_literal(HOUR), lit(False)
    )
    change_points = (
        due_intervals.union(reading_intervals)
        .selectExpr(
            "city_name", "is_entry", "stack(2, start, 1, end, -1) AS (hour, step)"
        )
        .groupBy("city_name", "hour")
        .agg(
            expr("sum(IF(is_entry, step, 0)) AS entries"),
            expr("sum(IF(is_entry, 0, step)) AS readings"),
        )
    )
    city_window = Window.partitionBy("city_name").orderBy("hour")
    return change_points.select(
        "city_name",
        col("hour").alias("start"),
        lead("hour").over(city_window).alias("end"),
        (F.sum("entries").over(city_window) > 0).alias("due"),
        (F.sum("readings").over(city_window) > 0).alias("answered"),
    )


def poll_gaps(poll_list: DataFrame, raw: DataFrame, as_of: datetime) -> DataFrame:
    """Find the maximal runs of whole hours before ``as_of`` in which a city was due to be polled but had no reading."""
    city_window = Window.partitionBy("city_name").orderBy("start")
    gap_start_flag = when(lag("end").over(city_window) == col("start"), 0).otherwise(1)
    return (
        build_poll_timeline(poll_list, raw, as_of)
        .filter("due AND NOT answered")
        .withColumn("opens_gap", gap_start_flag)
        .withColumn("gap", F.sum("opens_gap").over(city_window))
        .groupBy("city_name", "gap")
        .agg(F.min("start").alias("gap_start"), F.max("end").alias("gap_end"))
        .withColumn(
            "missed_hours", count_whole_units(HOUR, col("gap_end") - col("gap_start"))
        )
        .drop("gap")
    )


def coverage_by_name(
    poll_list: DataFrame, raw: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the number of scheduled hours before ``as_of`` for each city name, and the fraction with a reading.

    ``unlisted_hours`` counts hours with an unscheduled reading, which still consumes API quota.
    """
    is_due = col("due")
    has_reading = col("answered")

    def sum_hours(condition: Column, alias: str) -> Column:
        return F.sum(
            when(
                condition, count_whole_units(HOUR, col("end") - col("start"))
            ).otherwise(0)
        ).alias(alias)

    return (
        build_poll_timeline(poll_list, raw, as_of)
        .filter(is_due | has_reading)
        .groupBy("city_name")
        .agg(
            sum_hours(is_due, "due_hours"),
            sum_hours(is_due & has_reading, "answered_hours"),
            sum_hours(~is_due, "unlisted_hours"),
        )
        .withColumn("coverage", try_divide("answered_hours", "due_hours"))
    )
