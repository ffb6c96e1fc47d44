"""Feed monitoring queries over the input tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.monitoring import calls, coverage, readings, volume
from skyledger.sources.tables import SNAPSHOT_TIME, Inputs, read_for_parsing, read_table
from skyledger.warehouse.catalog import Warehouse


def check_freshness(
    spark: SparkSession,
    inputs: Inputs,
    as_of: datetime = SNAPSHOT_TIME,
    max_age: timedelta = coverage.MAX_AGE,
) -> DataFrame:
    """Check whether the latest reading is less than ``max_age`` old, for the whole feed and per polled city."""
    raw_df = read_table(spark, inputs, "raw_weather")
    poll_list_df = read_table(spark, inputs, "poll_list")
    return coverage.freshness(raw_df, poll_list_df, as_of, max_age)


def missed_polls(
    spark: SparkSession, inputs: Inputs, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find gaps of consecutive hours in which a city on the poll list has no readings."""
    raw_df = read_table(spark, inputs, "raw_weather")
    poll_list_df = read_table(spark, inputs, "poll_list")
    return coverage.poll_gaps(poll_list_df, raw_df, as_of)


def poll_coverage(
    spark: SparkSession, inputs: Inputs, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return, per city name, the fraction of scheduled hours with a reading and the hours polled while unlisted."""
    raw_df = read_table(spark, inputs, "raw_weather")
    poll_list_df = read_table(spark, inputs, "poll_list")
    return coverage.coverage_by_name(poll_list_df, raw_df, as_of)


def api_error_rates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return hourly call counts, failures by type and monthly quota usage."""
    return calls.hourly_error_rates(read_for_parsing(spark, inputs, "api_responses"))


def api_outage_episodes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find periods of repeated API failures per city, with their recovery times."""
    return calls.outages(read_for_parsing(spark, inputs, "api_responses"))


def ingestion_lag(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize the lag from API call to ingestion by source and day."""
    return readings.lag_by_source_and_day(read_table(spark, inputs, "raw_weather"))


def stuck_feed_runs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find feeds that look fresh but repeat the same measurement for hours."""
    return readings.stuck_feeds(read_for_parsing(spark, inputs, "raw_weather"))


def approx_dimension_growth(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Store daily sketches and use them to estimate the cumulative distinct city and timestamp counts."""
    table = Warehouse.scratch(spark).table(volume.DAILY_SKETCHES)
    table.replace(volume.daily_sketches(read_table(spark, inputs, "raw_weather")))
    return volume.dimension_growth(table.read())


def approx_heavy_cities(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the cities that account for a disproportionate share of the stored calls."""
    return volume.find_heavy_hitter_cities(read_table(spark, inputs, "raw_weather"))
