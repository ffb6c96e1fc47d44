"""Backfill fields that staging does not extract, using the stored payloads instead of calling the service again."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size, coalesce, col, lit, when

from skyledger.functions.numbers import round_as_decimal
from skyledger.functions.times import interval_literal
from skyledger.models.staging import PAYLOAD_COLUMN, call_time
from skyledger.operators.json_fields import (
    DOUBLE,
    INT,
    STRING_ONLY_ARRAY,
    TEXT_ARRAY,
    Field,
    extract_fields,
)

EXTRA_FIELDS = {
    "wind_degree": Field("current.wind_degree", INT),
    "pm2_5": Field("current.air_quality.pm2_5", DOUBLE),
    "utc_offset": Field("location.utc_offset", DOUBLE),
    "descriptions": Field("current.weather_descriptions", STRING_ONLY_ARRAY),
    "alerts": Field("alerts", TEXT_ARRAY),
}

MAX_UTC_OFFSET_HOURS = 14


def local_time(timestamp: Column, utc_offset: Column) -> Column:
    """Shift ``timestamp`` by a UTC offset in hours, rounded to the nearest minute; null if the offset is out of range."""
    offset_minutes = round_as_decimal(utc_offset * 60, 0).cast("int")
    return when(
        F.abs(utc_offset) <= MAX_UTC_OFFSET_HOURS,
        timestamp + offset_minutes * interval_literal(timedelta(minutes=1)),
    )


def extra_fields(raw: DataFrame) -> DataFrame:
    """Extract wind degree, PM2.5, UTC offset, local call time, all descriptions and alert count for each raw row."""
    return extract_fields(raw, PAYLOAD_COLUMN, EXTRA_FIELDS).select(
        "id",
        "wind_degree",
        "pm2_5",
        "utc_offset",
        local_time(call_time(), col("utc_offset")).alias("local_call_time"),
        when(array_size("descriptions") > 0, array_join("descriptions", "|")).alias(
            "descriptions"
        ),
        coalesce(array_size("alerts"), lit(0)).alias("alert_count"),
    )
