"""Coordinate and distance calculations using a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Return whether latitude and longitude, in degrees, are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_km(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Compute the great-circle distance in km using the haversine formula."""
    latitude_term = sin(radians(latitude_b - latitude_a) / 2) ** 2
    longitude_term = sin(radians(longitude_b - longitude_a) / 2) ** 2
    haversine = (
        latitude_term
        + cos(radians(latitude_a)) * cos(radians(latitude_b)) * longitude_term
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` in km, which are continuous at the poles and antimeridian."""
    axis_distance = EARTH_RADIUS_KM * cos(radians(latitude))
    return {
        "x": axis_distance * cos(radians(longitude)),
        "y": axis_distance * sin(radians(longitude)),
        "z": EARTH_RADIUS_KM * sin(radians(latitude)),
    }


def chord_km(arc_km: float) -> float:
    """Convert the great-circle distance ``arc_km`` to a straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
