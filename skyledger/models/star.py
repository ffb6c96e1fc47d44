"""The star schema.

The city list is maintained manually, so names and ids may be duplicated or missing. The models leave these issues for
the data quality checks to detect: a duplicate name fans out its readings, and readings with an unknown name are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.functions.calendar import calendar_attributes
from skyledger.functions.keys import fact_key, time_key
from skyledger.models.staging import call_time, build_staging
from skyledger.operators.joins import broadcast_or_salted_join, salted_join

CITY_COLUMNS = ("city_id", "city_name", "country", "latitude", "longitude")

FACT_MEASURES = (
    "temperature",
    "feels_like",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_direction",
    "precipitation",
    "cloud_cover",
    "uv_index",
    "visibility",
    "weather_description",
)

MARTS = ("dim_cities", "dim_time", "fact_weather")


class Models(NamedTuple):
    """The staging model and the three marts, under their published table names."""

    stg_weather: DataFrame
    dim_cities: DataFrame
    dim_time: DataFrame
    fact_weather: DataFrame


def build_models(staged: DataFrame, cities: DataFrame) -> Models:
    """Build all four models from one staging DataFrame, using only the measures it contains."""
    measures = [name for name in FACT_MEASURES if name in staged.columns]
    return Models(
        staged,
        build_city_dimension(cities, staged),
        build_time_dimension(staged),
        facts(staged, cities, measures),
    )


def build_city_dimension(cities: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the rows of ``cities`` whose name has at least one reading. Accepts raw or staged readings."""
    return cities.join(
        readings.select("city_name").distinct(), "city_name", "left_semi"
    ).select(*CITY_COLUMNS)


def build_time_dimension(readings: DataFrame) -> DataFrame:
    """Return one row per distinct call timestamp across all cities, with its key and calendar attributes."""
    timestamp = col("timestamp")
    distinct_timestamps = readings.select(call_time().alias("timestamp")).distinct()
    return distinct_timestamps.select(
        time_key(timestamp).alias("time_id"), timestamp
    ).withColumns(calendar_attributes(timestamp))


def facts(
    readings: DataFrame, cities: DataFrame, measures: Sequence[str] = FACT_MEASURES
) -> DataFrame:
    """Return one fact row per timestamped reading and matching ``cities`` row. Accepts raw or staged readings."""
    return build_facts_with_timestamp(readings, cities, measures).drop(
        "api_call_timestamp"
    )


def build_facts_with_timestamp(
    readings: DataFrame, cities: DataFrame, measures: Sequence[str] = FACT_MEASURES
) -> DataFrame:
    """Build ``facts`` with the call timestamp included, so consumers can avoid joining the time dimension.

    That dimension is nearly as large as the fact table. Its key is a hash of the timestamp, so it needs no lookup.
    """
    timestamped_readings = readings.filter(call_time().isNotNull())
    city_ids = cities.select("city_name", "city_id")
    return broadcast_or_salted_join(
        build_staging(timestamped_readings, measures),
        city_ids,
        ["city_name"],
        keys_from=timestamped_readings,
    ).select(
        fact_key(col("id"), call_time()).alias("weather_id"),
        "city_id",
        time_key(call_time()).alias("time_id"),
        *measures,
        "ingestion_timestamp",
        "api_call_timestamp",
    )


def with_city_ids(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Replace ``city_name`` with ``city_id``, returning one row per exact name match in ``cities``.

    Reports aggregate by name first and call this on the result, which avoids a skewed join on the hot city key.
    """
    return df.join(cities.select("city_name", "city_id"), "city_name").drop("city_name")


def star_join(fact: DataFrame, dim_cities: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Join stored facts to both dimensions. Duplicate keys fan out, and null keys never match."""
    return broadcast_or_salted_join(
        salted_join(fact, dim_time, ["time_id"]),
        dim_cities,
        ["city_id"],
        keys_from=fact,
    )
