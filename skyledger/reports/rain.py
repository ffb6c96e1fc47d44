"""Reports on the duration and spatial extent of precipitation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from skyledger.cities.sites import get_city_locations
from skyledger.functions.times import interval_literal
from skyledger.models.staging import (
    HAS_CITY_AND_TIMESTAMP,
    call_date,
    call_time,
    build_staging,
)
from skyledger.operators.grouping import with_group_aggregates
from skyledger.operators.proximity import cluster_by_distance
from skyledger.operators.runs import find_runs
from skyledger.session import materialize


def find_rain_spells(
    raw_df: DataFrame, max_gap: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find runs of consecutive readings with precipitation for each city.

    A run ends at a reading with zero precipitation or a gap of at least ``max_gap``. Readings are deduplicated by
    city and timestamp, keeping the first write.
    """
    readings_df = build_staging(
        raw_df.filter(HAS_CITY_AND_TIMESTAMP), ["precipitation"]
    ).filter("precipitation >= 0")
    timestamp_groups = readings_df.groupBy("city_name", call_time().alias("time"))

    def is_same_run(previous: Column, current: Column) -> Column:
        same_rain_state = (previous["precipitation"] > 0) == (
            current["precipitation"] > 0
        )
        return same_rain_state & (
            current["time"] < previous["time"] + interval_literal(max_gap)
        )

    runs_df = find_runs(
        timestamp_groups.agg(min_by("precipitation", "id").alias("precipitation")),
        keys=["city_name"],
        order=["time"],
        continues=is_same_run,
        keep=col("precipitation") > 0,
        peaks=["precipitation"],
    )
    return runs_df.selectExpr(
        "city_name",
        "first.time AS first_call",
        "last.time AS last_call",
        "length AS readings",
        "precipitation AS peak_precipitation",
    )


def find_rain_areas(
    raw_df: DataFrame, cities_df: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Assign each city with precipitation to a rain area for that day.

    An area is a connected component of cities linked within ``radius_km``, identified by its lowest city id.
    """
    rain_df = build_staging(
        raw_df.filter(HAS_CITY_AND_TIMESTAMP), ["precipitation"]
    ).filter("precipitation > 0")
    rain_locations_df = (
        rain_df.select("city_name", call_date())
        .distinct()
        .join(get_city_locations(cities_df), "city_name")
    )
    clustered_df = materialize(
        cluster_by_distance(rain_locations_df, ["call_date"], radius_km)
    )
    areas_df = with_group_aggregates(
        clustered_df, ["cluster"], area_id=F.min("id"), area_size=count("*")
    )
    return areas_df.selectExpr("call_date", "id AS city_id", "area_id", "area_size")
