"""Streaming jobs that maintain each city's latest reading and 24-hour sliding windows from raw rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    count_distinct,
    explode,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from skyledger.functions.times import (
    DAY,
    HOUR,
    count_whole_units,
    interval_literal,
    start_of_hour,
)
from skyledger.models.staging import HAS_CITY_AND_TIMESTAMP, call_time, build_staging
from skyledger.operators.joins import broadcast_or_salted_join
from skyledger.reports.totals import (
    TOTAL_COLUMNS,
    mean_temperature,
    merge_totals,
    temperature_aggregates,
)
from skyledger.session import checkpoint
from skyledger.streaming.job import StreamJob
from skyledger.warehouse.catalog import Day, Days, TableSpec, Warehouse
from skyledger.warehouse.rewrite import TableRewrite

_LATEST_MEASURES = ("temperature", "humidity", "wind_speed", "weather_description")

LATEST_CONDITIONS = TableSpec(
    "analytics",
    "latest_conditions",
    """city_name string, id bigint, api_call_timestamp timestamp_ntz,
       temperature double, humidity int, wind_speed double, weather_description string""",
)

TEMPERATURE_WINDOWS = TableSpec(
    "analytics",
    "temperature_windows",
    """city_name string, window_end timestamp_ntz, readings bigint, avg_temp double, min_temp double,
       max_temp double, temp_count bigint, temp_sum double""",
    day=Day("end_date", "window_end"),
)


def latest_conditions_job(warehouse: Warehouse, raw: DataFrame) -> StreamJob:
    """Build a job that upserts each city's latest reading by call time, breaking ties by lowest ID (first write)."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        updates = build_staging(get_latest_calls(batch), _LATEST_MEASURES).select(
            LATEST_CONDITIONS.columns
        )
        table = warehouse.table(LATEST_CONDITIONS)
        TableRewrite(warehouse, LATEST_CONDITIONS, batch_id).run(
            lambda: _latest_per_city(updates.union(table.read()))
        )

    return StreamJob(
        warehouse,
        LATEST_CONDITIONS.name,
        raw.filter(HAS_CITY_AND_TIMESTAMP),
        upsert,
        caches_batch=False,
    )


def get_latest_calls(raw: DataFrame) -> DataFrame:
    """Return the rows at each city's latest call time. A semi join on name and time avoids sorting payloads."""
    latest_keys = raw.groupBy("city_name").agg(
        F.max(call_time()).alias("api_call_timestamp")
    )
    return broadcast_or_salted_join(
        raw, checkpoint(latest_keys), latest_keys.columns, "left_semi"
    )


def _latest_per_city(readings: DataFrame) -> DataFrame:
    latest_reading = max_by(struct("*"), struct(call_time(), bitwise_not("id")))
    return (
        readings.groupBy("city_name")
        .agg(latest_reading.alias("reading"))
        .select("reading.*")
    )


def temperature_windows_job(
    warehouse: Warehouse, cities: DataFrame, raw: DataFrame
) -> StreamJob:
    """Build a job that maintains each known city's temperature statistics over 24-hour windows sliding hourly."""
    city_key = xxhash64("city_name")
    call_date = col("call_hour").cast("date")

    def merge_windows(batch: DataFrame, days: Days, city_count: int) -> DataFrame:
        hourly_totals = batch.groupBy("city_name", "call_hour").agg(
            *temperature_aggregates()
        )
        updates = sliding_24h_windows(
            hourly_totals.join(
                cities.select("city_name").distinct(), "city_name", "left_semi"
            )
        )
        existing = (
            warehouse.table(TEMPERATURE_WINDOWS)
            .read_days(days)
            .withColumn("city_key", city_key)
        )
        batch_keys = batch.select(city_key.alias("city_key")).distinct()
        # Windows for cities that are not in the batch are copied without a shuffle.
        affected, unaffected = (
            broadcast_or_salted_join(
                existing, batch_keys, ["city_key"], how, table_rows=city_count
            ).select(updates.columns)
            for how in ("left_semi", "left_anti")
        )
        merged = (
            updates.union(affected)
            .groupBy("city_name", "window_end")
            .agg(*merge_totals())
        )
        return merged.unionByName(unaffected).select("*", mean_temperature())

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        call_dates, city_count = batch.agg(
            collect_set(call_date), count_distinct(city_key)
        ).first()
        days = {*call_dates, *(day + DAY for day in call_dates if day < date.max)}
        TableRewrite(warehouse, TEMPERATURE_WINDOWS, batch_id).run(
            lambda: merge_windows(batch, days, city_count), days
        )

    readings = build_staging(raw.filter(HAS_CITY_AND_TIMESTAMP), ["temperature"])
    readings_with_hour = readings.select(
        "city_name", start_of_hour(call_time()).alias("call_hour"), "temperature"
    )
    return StreamJob(
        warehouse, TEMPERATURE_WINDOWS.name, readings_with_hour, process_batch
    )


def sliding_24h_windows(hourly_totals: DataFrame) -> DataFrame:
    """Roll up totals per city and ``call_hour`` into all non-empty 24-hour windows, keyed by ``window_end``.

    Each window is generated once, from its last hour with readings, and aggregates the trailing 24 rows.
    Exploding every hour into its 24 windows instead would shuffle 24 times as many rows.
    """
    window_hours = DAY // HOUR
    hour = col("call_hour")
    step = col("step")
    gap_hours = count_whole_units(
        HOUR, lead(hour).over(Window.partitionBy("city_name").orderBy(hour)) - hour
    )
    window_ends = (
        hourly_totals.withColumn("steps", least(gap_hours, lit(window_hours)))
        .withColumn("step", explode(sequence(lit(1), "steps")))
        .select(
            "city_name",
            (hour + step * interval_literal(HOUR)).alias("window_end"),
            *[when(step == 1, col(name)).alias(name) for name in TOTAL_COLUMNS],
        )
    )
    trailing_window = (
        Window.partitionBy("city_name")
        .orderBy("window_end")
        .rowsBetween(1 - window_hours, 0)
    )
    return window_ends.select(
        "city_name", "window_end", *merge_totals(over=trailing_window)
    )
