"""Weather report queries on the input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.reports import countries, export, last_day, rain, series, summaries
from skyledger.sources.tables import SNAPSHOT_TIME, Inputs, read_for_parsing, read_table
from skyledger.warehouse.catalog import Warehouse


def _read_raw(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_for_parsing(spark, inputs, "raw_weather")


def _read_cities(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_table(spark, inputs, "cities")


def city_temperature_24h(
    spark: SparkSession, inputs: Inputs, as_of: datetime | None = SNAPSHOT_TIME
) -> DataFrame:
    """Return each city's average, maximum and minimum temperature over the last 24 hours, warmest first.

    If ``as_of`` is None, the current UTC time is used.
    """
    return last_day.report_from_raw(
        read_table(spark, inputs, "raw_weather"), _read_cities(spark, inputs), as_of
    )


def star_join_export(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Export the facts with their city and calendar attributes as one wide table."""
    wide_df = export.wide_from_raw(
        _read_raw(spark, inputs), _read_cities(spark, inputs)
    )
    return export.export_wide(Warehouse.scratch(spark), wide_df)


def city_daily_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return a daily weather summary for each known city."""
    return summaries.daily_summary(
        _read_raw(spark, inputs), _read_cities(spark, inputs)
    )


def country_calendar_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Roll up the star schema by country, month and weekend flag, with subtotals."""
    return summaries.calendar_rollup(
        _read_raw(spark, inputs), _read_cities(spark, inputs)
    )


def diurnal_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each known city's temperature and humidity statistics by hour of day."""
    return summaries.hour_of_day_profile(
        _read_raw(spark, inputs), _read_cities(spark, inputs)
    )


def daily_extreme_cities(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the five warmest and five coldest known cities for each day."""
    return summaries.daily_extremes(
        _read_raw(spark, inputs), _read_cities(spark, inputs)
    )


def wind_rose(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each known city's wind distribution by direction and speed band."""
    return summaries.wind_roses(_read_raw(spark, inputs), _read_cities(spark, inputs))


def condition_shares(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the frequency of each weather condition per country."""
    return countries.description_shares(_read_raw(spark, inputs))


def approx_temperature_percentiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate each country's 5th, 50th and 95th temperature percentiles over the full history."""
    return countries.temperature_percentiles(_read_raw(spark, inputs))


def rolling_temperature_24h(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each reading with its city's trailing 24-hour temperature statistics."""
    return series.rolling_temperature(_read_raw(spark, inputs))


def day_over_day_change(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each reading with the same city's reading at about the same time on the previous day."""
    return series.change_since_yesterday(_read_raw(spark, inputs))


def hourly_series_fill(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resample each city's temperatures to an hourly series and interpolate short gaps."""
    return series.fill_hourly_gaps(series.hourly_temperatures(_read_raw(spark, inputs)))


def rain_spells(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find periods of continuous precipitation for each city."""
    return rain.find_rain_spells(_read_raw(spark, inputs))


def rain_areas(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster nearby cities with precipitation on the same day into connected areas."""
    return rain.find_rain_areas(_read_raw(spark, inputs), _read_cities(spark, inputs))
