"""Queries that replay the input tables through streaming jobs over several runs. Each uses a new scratch warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.models.staging import ENVELOPE_COLUMNS, FIELDS, PAYLOAD_COLUMN
from skyledger.operators.json_fields import extract_fields
from skyledger.sources.tables import Inputs, read_for_parsing, read_table
from skyledger.streaming import conditions, health, loading
from skyledger.streaming.replay import RUNS, Feed, replay_feeds
from skyledger.warehouse.catalog import Warehouse
from skyledger.warehouse.marts import FACT_WEATHER
from skyledger.warehouse.raw import last_id, raw_table, create_scratch_warehouse


def _raw_feed(spark: SparkSession, inputs: Inputs) -> Feed:
    return Feed(read_for_parsing(spark, inputs, "raw_weather"), "id")


def _envelope_feed(spark: SparkSession, inputs: Inputs) -> Feed:
    """Return a feed of the raw rows' envelope columns, for jobs that do not read the payload."""
    return Feed(
        read_table(spark, inputs, "raw_weather").select(*ENVELOPE_COLUMNS), "id"
    )


def _response_feed(spark: SparkSession, inputs: Inputs) -> Feed:
    return Feed(read_for_parsing(spark, inputs, "api_responses"), "arrival_seq")


def incremental_ingest(
    spark: SparkSession, inputs: Inputs, runs: int = RUNS
) -> DataFrame:
    """Stream landed responses into a raw table seeded with historical data and return the inserted rows."""
    warehouse = create_scratch_warehouse(read_table(spark, inputs, "raw_weather"))
    previous_max_id = last_id(warehouse)
    replay_feeds(
        partial(loading.ingest_job, warehouse), _response_feed(spark, inputs), runs=runs
    )
    inserted = raw_table(warehouse).read().filter(f"id > {previous_max_id}")
    staged = extract_fields(
        inserted, PAYLOAD_COLUMN, {"temperature": FIELDS["temperature"]}
    )
    return staged.select(*ENVELOPE_COLUMNS, "source", "temperature")


def stream_star_schema(
    spark: SparkSession, inputs: Inputs, runs: int = RUNS
) -> DataFrame:
    """Stream raw rows into the fact table and both dimensions, and return the fact table."""
    warehouse = Warehouse.scratch(spark)
    cities = read_table(spark, inputs, "cities")
    replay_feeds(
        partial(loading.star_schema_job, warehouse, cities),
        _raw_feed(spark, inputs),
        runs=runs,
    )
    return warehouse.table(FACT_WEATHER).rows()


def stream_latest_conditions(
    spark: SparkSession, inputs: Inputs, runs: int = RUNS
) -> DataFrame:
    """Return each city's latest reading. Late-arriving readings never overwrite newer ones."""
    warehouse = Warehouse.scratch(spark)
    replay_feeds(
        partial(conditions.latest_conditions_job, warehouse),
        _raw_feed(spark, inputs),
        runs=runs,
    )
    return warehouse.table(conditions.LATEST_CONDITIONS).rows()


def stream_sliding_temperature_24h(
    spark: SparkSession, inputs: Inputs, runs: int = RUNS
) -> DataFrame:
    """Return each known city's temperature statistics over 24-hour windows sliding hourly."""
    warehouse = Warehouse.scratch(spark)
    cities = read_table(spark, inputs, "cities")
    replay_feeds(
        partial(conditions.temperature_windows_job, warehouse, cities),
        _raw_feed(spark, inputs),
        runs=runs,
    )
    return (
        warehouse.table(conditions.TEMPERATURE_WINDOWS)
        .rows()
        .drop("temp_count", "temp_sum")
    )


def stream_quality_monitor(
    spark: SparkSession, inputs: Inputs, runs: int = RUNS
) -> DataFrame:
    """Return staging not-null failure counts per ingestion hour."""
    warehouse = Warehouse.scratch(spark)
    replay_feeds(
        partial(health.quality_monitor_job, warehouse),
        _raw_feed(spark, inputs),
        runs=runs,
    )
    return warehouse.table(health.HOURLY_QUALITY).rows()


def stream_feed_sessions(
    spark: SparkSession, inputs: Inputs, runs: int = RUNS
) -> DataFrame:
    """Return the sessions during which each city's feed stayed fresh, and when each went stale."""
    warehouse = Warehouse.scratch(spark)
    replay_feeds(
        partial(health.feed_sessions_job, warehouse),
        _envelope_feed(spark, inputs),
        runs=runs,
    )
    return warehouse.table(health.FEED_SESSIONS).rows()


def stream_load_confirmation(
    spark: SparkSession, inputs: Inputs, runs: int = RUNS
) -> DataFrame:
    """Return each accepted response with its load status: ``on_time``, ``late`` or ``missing``."""
    warehouse = Warehouse.scratch(spark)
    feeds = (_response_feed(spark, inputs), _envelope_feed(spark, inputs))
    replay_feeds(partial(health.load_confirmation_job, warehouse), *feeds, runs=runs)
    return warehouse.table(health.LOAD_CONFIRMATIONS).rows()
