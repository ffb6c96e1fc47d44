"""Denormalized export of the star schema, for dashboards that do not support joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.calendar import calendar_attributes
from skyledger.models import star
from skyledger.models.staging import call_time
from skyledger.operators.joins import broadcast_or_salted_join
from skyledger.session import materialize
from skyledger.warehouse.catalog import Day, TableSpec, Warehouse

WEATHER_WIDE = TableSpec(
    "analytics",
    "weather_wide",
    """weather_id string, city_id bigint, city_name string, country string, latitude double, longitude double,
       timestamp timestamp_ntz, hour int, day_name string, is_weekend boolean, temperature double, humidity int,
       pressure int, wind_speed double, precipitation double, weather_description string""",
    day=Day("call_date", "timestamp"),
)


def wide_from_raw(raw_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Build the wide table from raw data. Calendar attributes are derived from the timestamp rather than joined."""
    fact_df = star.build_facts_with_timestamp(
        raw_df,
        cities_df,
        [name for name in star.FACT_MEASURES if name in WEATHER_WIDE.columns],
    )
    dim_cities_df = materialize(star.build_city_dimension(cities_df, raw_df))
    wide_df = broadcast_or_salted_join(
        fact_df,
        dim_cities_df,
        ["city_id"],
        keys_from=star.facts(raw_df, cities_df, measures=[]),
    )
    return wide_df.withColumns(
        {"timestamp": call_time(), **calendar_attributes(call_time())}
    )


def wide_from_marts(warehouse: Warehouse) -> DataFrame:
    """Build the wide table from the published star schema."""
    dim_cities_df, dim_time_df, fact_df = (
        warehouse.read("analytics", mart) for mart in star.MARTS
    )
    return star.star_join(fact_df.drop("call_date"), dim_cities_df, dim_time_df)


def export_wide(warehouse: Warehouse, wide_df: DataFrame) -> DataFrame:
    """Overwrite the export table with ``wide_df`` and return the stored rows."""
    table = warehouse.table(WEATHER_WIDE)
    table.replace(wide_df)
    return table.rows()
