"""Temperature outlier detection based on a city's own history or on neighbouring cities."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from skyledger.cities.sites import get_city_locations
from skyledger.functions.times import (
    HOUR,
    count_whole_units,
    interval_literal,
    timestamp_literal,
    start_of_hour,
)
from skyledger.models.staging import HAS_CITY_AND_TIMESTAMP, call_time, build_staging
from skyledger.operators.clipping import clip_outliers
from skyledger.operators.proximity import neighbour_medians
from skyledger.session import materialize


def clipped_baselines(
    raw_df: DataFrame, num_stddevs: float = 3, margin: float = 1e-6
) -> DataFrame:
    """Compute baseline temperature statistics per city, applying sigma clipping until no outliers remain."""
    readings_df = build_staging(
        raw_df.filter("city_name IS NOT NULL"), ["temperature"]
    ).filter("temperature IS NOT NULL")
    return clip_outliers(
        readings_df, "city_name", "temperature", num_stddevs, margin
    ).selectExpr(
        "city_name",
        "kept",
        "total - kept AS dropped",
        "passes AS rounds",
        "mean AS avg_temp",
        "stddev AS stddev_temp",
        "min AS min_temp",
        "max AS max_temp",
    )


def compare_with_neighbours(
    raw_df: DataFrame,
    cities_df: DataFrame,
    radius_km: float = 50,
    min_neighbours: int = 2,
    max_difference: float = 8,
) -> DataFrame:
    """Compare each city's hourly temperature with its neighbours' median and flag large differences as ``suspect``."""
    locations_df = materialize(get_city_locations(cities_df))
    epoch = timestamp_literal(datetime(1970, 1, 1))
    readings_df = build_staging(
        raw_df.filter(HAS_CITY_AND_TIMESTAMP), ["temperature"]
    ).filter("temperature IS NOT NULL")
    hourly_groups = readings_df.groupBy(
        "city_name",
        count_whole_units(HOUR, start_of_hour(call_time()) - epoch).alias("step"),
    )
    hourly_df = (
        hourly_groups.agg(avg("temperature").alias("value"))
        .join(locations_df, "city_name")
        .select("id", "step", "value")
    )
    medians_df = neighbour_medians(locations_df, hourly_df, radius_km).filter(
        col("neighbours") >= min_neighbours
    )
    return medians_df.select(
        col("id").alias("city_id"),
        (epoch + col("step") * interval_literal(HOUR)).alias("call_hour"),
        col("value").alias("temperature"),
        "neighbours",
        col("median").alias("neighbour_median"),
        (F.abs(col("value") - col("median")) > max_difference).alias("suspect"),
    )
