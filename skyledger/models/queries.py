"""Queries that build the four models directly from the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import star
from skyledger.models.staging import build_staging
from skyledger.sources.tables import Inputs, read_for_parsing, read_table


def stg_weather(spark: SparkSession, inputs: Inputs, strict: bool = False) -> DataFrame:
    """Flatten every raw payload into typed columns."""
    return build_staging(read_for_parsing(spark, inputs, "raw_weather"), strict=strict)


def dim_cities(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the known cities that have at least one reading."""
    return star.build_city_dimension(
        read_table(spark, inputs, "cities"), read_table(spark, inputs, "raw_weather")
    )


def dim_time(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each distinct API call timestamp with its key and calendar attributes."""
    return star.build_time_dimension(read_table(spark, inputs, "raw_weather"))


def fact_weather(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the readings of known cities with their surrogate and dimension keys."""
    return star.facts(
        read_for_parsing(spark, inputs, "raw_weather"),
        read_table(spark, inputs, "cities"),
    )
