"""Open a warehouse written by another Spark application."""

from __future__ import annotations

from pyspark.sql import SparkSession

from skyledger.ingest import batches, landed, retries
from skyledger.monitoring import volume
from skyledger.plans import collecting
from skyledger.quality import suite
from skyledger.reports import export
from skyledger.session import apply_runtime_settings
from skyledger.sources import city_csv
from skyledger.streaming import conditions, health
from skyledger.warehouse import (
    compaction,
    dictionary,
    layout,
    lineage,
    marts,
    raw,
    recovery,
    releases,
    strict,
)
from skyledger.warehouse.catalog import Warehouse

# Tables that users query by name. Jobs register the others on demand.
PUBLIC_TABLES = (
    raw.RAW_WEATHER,
    batches.BATCH_LOG,
    batches.INVALID_DOCUMENTS,
    landed.REJECTED_RESPONSES,
    retries.FAILED_ATTEMPTS,
    compaction.REMOVED_READINGS,
    collecting.POLL_LOG,
    strict.MALFORMED_READINGS,
    strict.FAILED_BUILDS,
    recovery.DROPPED_READINGS,
    lineage.LINEAGE,
    layout.RAW_BY_CITY,
    marts.CITY_LIST,
    city_csv.REJECTED_EDITIONS,
    releases.SCREENED_READINGS,
    releases.SCREENED_CITIES,
    *marts.MART_SPECS,
    suite.CHECK_RESULTS,
    suite.CHECK_VERDICTS,
    dictionary.DATA_DICTIONARY,
    export.WEATHER_WIDE,
    volume.DAILY_SKETCHES,
    conditions.LATEST_CONDITIONS,
    conditions.TEMPERATURE_WINDOWS,
    health.HOURLY_QUALITY,
    health.FEED_SESSIONS,
    health.LOAD_CONFIRMATIONS,
)


def open_warehouse(
    spark: SparkSession,
    location: str,
    prefix: str = "",
    marts_namespace: str = "analytics",
) -> Warehouse:
    """Register the tables under ``location`` in the catalog, which starts empty in each session without a metastore."""
    warehouse = Warehouse(
        apply_runtime_settings(spark), location, prefix, marts_namespace
    )
    existing_specs = list(filter(warehouse.holds, PUBLIC_TABLES))
    if existing_specs:
        warehouse.create_namespaces()
    for spec in existing_specs:
        warehouse.table(spec)
    if raw.RAW_WEATHER in existing_specs:
        raw.raw_history(warehouse, settle=False)
    has_releases = warehouse.holds(releases.RELEASES)
    if has_releases:
        releases.publish_release_views(warehouse)
    if has_releases or warehouse.holds(marts.FACT_WEATHER):
        marts.publish_staging_view(warehouse)
    return warehouse
