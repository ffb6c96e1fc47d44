"""Row-level validation of the city list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from skyledger.functions.geo import is_valid_coordinate
from skyledger.operators.grouping import join_aggregates, find_duplicate_keys


def with_city_validation(cities: DataFrame) -> DataFrame:
    """Add a ``problem`` column, which is null when the row's id and name are both non-null and unique."""
    annotated, checks = cities, []
    for column in ("city_id", "city_name"):
        count_column = f"repeated_{column}"
        annotated = join_aggregates(
            annotated,
            find_duplicate_keys(cities, [column]).toDF(column, count_column),
            [column],
            "left",
        )
        checks.append(
            when(col(column).isNull(), f"null_{column}").when(
                col(count_column) > 1, count_column
            )
        )
    return annotated.select(*cities.columns, coalesce(*checks).alias("problem"))


def get_city_locations(cities: DataFrame) -> DataFrame:
    """Return ``id``, ``city_name``, ``latitude`` and ``longitude`` for cities with valid keys and coordinates."""
    return (
        with_city_validation(cities)
        .filter(
            col("problem").isNull()
            & is_valid_coordinate(col("latitude"), col("longitude"))
        )
        .select(col("city_id").alias("id"), "city_name", "latitude", "longitude")
    )
