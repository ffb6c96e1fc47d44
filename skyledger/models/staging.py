"""Staging: raw rows with their payload flattened into typed columns. Nothing is filtered or deduplicated."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from skyledger.functions.times import timestamp_literal
from skyledger.operators.json_fields import (
    DOUBLE,
    FIRST_TEXT,
    INT,
    TEXT,
    Field,
    extract_fields,
    extract_fields_sql,
)

PAYLOAD_COLUMN = "api_response"
ENVELOPE_COLUMNS = ("id", "city_name", "api_call_timestamp", "ingestion_timestamp")

# JSON path and type of each staging column. Units are as sent by the API: Celsius, %, hPa, km/h, mm and degrees.
FIELDS = {
    "temperature": Field("current.temperature", DOUBLE),
    "feels_like": Field("current.feelslike", DOUBLE),
    "humidity": Field("current.humidity", INT),
    "pressure": Field("current.pressure", INT),
    "wind_speed": Field("current.wind_speed", DOUBLE),
    "wind_direction": Field("current.wind_dir", TEXT),
    "precipitation": Field("current.precip", DOUBLE),
    "cloud_cover": Field("current.cloudcover", INT),
    "uv_index": Field("current.uv_index", INT),
    "visibility": Field("current.visibility", INT),
    "weather_description": Field("current.weather_descriptions", FIRST_TEXT),
    "country": Field("location.country", TEXT),
    "region": Field("location.region", TEXT),
    "latitude": Field("location.lat", DOUBLE),
    "longitude": Field("location.lon", DOUBLE),
}
NUMBER_FIELDS = {name: field for name, field in FIELDS.items() if field.is_number}

# Physically plausible bounds for each measure. Staging keeps out-of-range values; some reports filter them out.
PLAUSIBLE_RANGES = {
    "temperature": (-90, 60),
    "feels_like": (-100, 80),
    "humidity": (0, 100),
    "pressure": (850, 1100),
    "wind_speed": (0, 400),
    "cloud_cover": (0, 100),
}

# Predicate for rows that belong in a city's time series.
HAS_CITY_AND_TIMESTAMP = "city_name IS NOT NULL AND api_call_timestamp IS NOT NULL"


def build_staging(
    raw: DataFrame, columns: Collection[str] = tuple(FIELDS), strict: bool = False
) -> DataFrame:
    """Return the envelope columns and the requested payload columns. Requesting fewer columns makes parsing cheaper.

    A malformed number becomes null without affecting other columns, or fails the job if ``strict`` is set. Existing
    columns are not parsed again, so every report also accepts stored staging rows in place of raw rows.
    """
    existing_columns = set(raw.columns)
    fields = {name: FIELDS[name] for name in columns if name not in existing_columns}
    return extract_fields(raw, PAYLOAD_COLUMN, fields, strict).select(
        *ENVELOPE_COLUMNS, *columns
    )


def staging_view_sql(raw_table: str, strict: bool = False) -> str:
    """Return the SQL for a view of the full staging model over ``raw_table``."""
    return extract_fields_sql(
        raw_table, ENVELOPE_COLUMNS, PAYLOAD_COLUMN, FIELDS, strict
    )


def is_plausible(*columns: str) -> Column:
    """Return a predicate for rows where all the given measures are non-null and within their plausible ranges."""
    return expr(
        " AND ".join(
            "{} BETWEEN {} AND {}".format(name, *PLAUSIBLE_RANGES[name])
            for name in columns
        )
    )


def call_time() -> Column:
    """Return the API call timestamp column."""
    return col("api_call_timestamp")


def call_date() -> Column:
    """Return the UTC date of the API call."""
    return call_time().cast("date").alias("call_date")


def ingested_before(time: datetime) -> Column:
    """Return a predicate for rows ingested before ``time``. Rows with a null ingestion timestamp always match."""
    ingested_at = col("ingestion_timestamp")
    return ingested_at.isNull() | (ingested_at < timestamp_literal(time))
