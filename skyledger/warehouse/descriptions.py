"""Descriptions of the published tables, views and columns, stored as comments in the catalog."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple


class Description(NamedTuple):
    """Descriptions of a table or view and each of its columns."""

    text: str
    columns: Mapping[str, str]


_MEASURE_DESCRIPTIONS = {
    "ingestion_timestamp": "When the reading was loaded, in UTC",
    "temperature": "Air temperature in °C",
    "feels_like": "Felt temperature in °C",
    "humidity": "Relative humidity in percent",
    "pressure": "Air pressure in hPa",
    "wind_speed": "Wind speed in km/h",
    "wind_direction": "Compass point that the wind comes from",
    "precipitation": "Precipitation in mm",
    "cloud_cover": "Percentage of the sky under cloud",
    "uv_index": "Ultraviolet index",
    "visibility": "Visibility in km",
    "weather_description": "First of the service's descriptions of the weather",
}

_COLUMN_DESCRIPTIONS = {
    "raw_weather": {
        "id": "Key of the row, with gaps; a lower id is an earlier write",
        "city_name": "Name that the service was asked about, not its own spelling of the place",
        "api_response": "The service's whole JSON answer, with the collector's _metadata",
        "api_call_timestamp": "When the collector called the service, in UTC",
        "ingestion_timestamp": "When the row was loaded, in UTC",
        "source": "The feed that delivered the answer",
    },
    "cities": {
        "city_id": "Key of the city, given by hand",
        "city_name": "Name under which the city is requested",
        "country": "Country of the city, as the list's keepers spell it",
        "latitude": "Degrees north, entered by hand",
        "longitude": "Degrees east, entered by hand",
    },
    "stg_weather": {
        "id": "Key of the raw row; a lower id is an earlier write",
        "city_name": "Name of the city, as requested from the service",
        "api_call_timestamp": "When the service was called, in UTC",
        "country": "Country of the place that the service answered for, in the service's spelling",
        "region": "Region of the place that the service answered for",
        "latitude": "Degrees north of the place that the service answered for",
        "longitude": "Degrees east of the place that the service answered for",
        **_MEASURE_DESCRIPTIONS,
    },
    "dim_cities": {
        "city_id": "Key of the city in the hand-kept city list",
        "city_name": "Name on the city list, which a requested name must equal exactly",
        "country": "Country of the city, in the city list's spelling",
        "latitude": "Degrees north, according to the city list",
        "longitude": "Degrees east, according to the city list",
    },
    "dim_time": {
        "time_id": "Key of the call instant: MD5 of its text",
        "timestamp": "The call instant, in UTC",
        "hour": "Hour of the day, 0 to 23",
        "day": "Day of the month",
        "month": "Month of the year, 1 to 12",
        "year": "Calendar year",
        "day_of_week": "Sunday 0 to Saturday 6",
        "is_weekend": "Whether the day is a Saturday or a Sunday",
        "month_name": "English name of the month, padded to 9 characters",
        "day_name": "English name of the day, padded to 9 characters",
    },
    "fact_weather": {
        "weather_id": "Key of the fact: MD5 of the raw id and the call time",
        "city_id": "The reading's city in dim_cities",
        "time_id": "The reading's call instant in dim_time",
        **_MEASURE_DESCRIPTIONS,
    },
}

_TABLE_DESCRIPTIONS = {
    "raw_weather": "Every loaded answer of the weather service, as it was received",
    "cities": "The hand-kept list of known cities, as last loaded",
    "stg_weather": "Every raw row, with its payload flattened into typed columns",
    "dim_cities": "The known cities that have at least one reading",
    "dim_time": "Every distinct call instant, with its calendar attributes",
    "fact_weather": "The measures of each timed reading of a known city, under its city and time keys",
}

DESCRIPTIONS = {
    name: Description(text, _COLUMN_DESCRIPTIONS[name])
    for name, text in _TABLE_DESCRIPTIONS.items()
}
