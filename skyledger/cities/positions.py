"""Compare city list coordinates with those reported by the API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from skyledger.functions.geo import distance_km, is_valid_coordinate
from skyledger.models.staging import build_staging


def far_answers(
    raw: DataFrame, cities: DataFrame, threshold_km: float = 25
) -> DataFrame:
    """Return cities for which the API reported a location more than ``threshold_km`` from the listed coordinates.

    Readings are pre-aggregated by reported location, so each distance is computed once.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    reported_locations = (
        build_staging(raw, ["latitude", "longitude"])
        .filter(is_valid_coordinate(latitude, longitude))
        .groupBy(
            "city_name",
            latitude.alias("reported_latitude"),
            longitude.alias("reported_longitude"),
        )
        .count()
    )
    distance = distance_km(
        latitude, longitude, col("reported_latitude"), col("reported_longitude")
    )
    return (
        reported_locations.join(
            cities.filter(is_valid_coordinate(latitude, longitude)).distinct(),
            "city_name",
        )
        .withColumn("distance", distance)
        .groupBy("city_name", "city_id")
        .agg(
            F.sum("count").alias("compared"),
            F.sum(when(col("distance") > threshold_km, col("count"))).alias(
                "far_readings"
            ),
            F.max("distance").alias("max_distance_km"),
        )
        .filter("far_readings > 0")
    )
