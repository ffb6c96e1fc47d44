"""Jobs that train and test models on the input tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.learning import climate, forecasts, imputation
from skyledger.sources.tables import SNAPSHOT_TIME, Inputs, read_for_parsing

# The last two days of the snapshot are held out from training.
TEST_START_TIME = SNAPSHOT_TIME - timedelta(days=2)


def temperature_forecast(
    spark: SparkSession, inputs: Inputs, test_from: datetime = TEST_START_TIME
) -> DataFrame:
    """Return each city's three-hour-ahead temperature forecasts and actual values for the holdout period."""
    return forecasts.forecast_temperature(
        read_for_parsing(spark, inputs, "raw_weather"), test_from
    )


def rain_forecast(
    spark: SparkSession, inputs: Inputs, test_from: datetime = TEST_START_TIME
) -> DataFrame:
    """Return each city's three-hour-ahead precipitation probabilities and actual outcomes for the holdout period."""
    return forecasts.forecast_rain(
        read_for_parsing(spark, inputs, "raw_weather"), test_from
    )


def feels_like_imputation(
    spark: SparkSession, inputs: Inputs, test_from: datetime = TEST_START_TIME
) -> DataFrame:
    """Return the feels-like temperature estimated from the other measures, with the observed value if available."""
    return imputation.estimate_feels_like(
        read_for_parsing(spark, inputs, "raw_weather"), test_from
    )


def climate_clusters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group the cities into four climate clusters."""
    return climate.cluster_cities_by_climate(
        read_for_parsing(spark, inputs, "raw_weather")
    )


def city_daily_cycle_fit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit a daily temperature cycle model for each city."""
    return climate.daily_cycles(read_for_parsing(spark, inputs, "raw_weather"))
