"""Compare every query expressible in SQL with its reference statement, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.cities import queries as cities
from skyledger.ingest import queries as ingest
from skyledger.learning import queries as learning
from skyledger.models import queries as models
from skyledger.monitoring import queries as monitoring
from skyledger.payloads import queries as payloads
from skyledger.plans import queries as plans
from skyledger.quality import queries as quality
from skyledger.reports import queries as reports
from skyledger.sources import queries as sources
from skyledger.statements import statement
from skyledger.streaming import queries as streaming
from skyledger.warehouse import queries as warehouse
from tests.comparison import assert_matches_sql

SNAPSHOTS = ("sample", "awkward", "empty")

STATEMENTS = {
    models.stg_weather: "stg_weather",
    models.dim_cities: "dim_cities",
    models.dim_time: "dim_time",
    models.fact_weather: "fact_weather",
    sources.seed_csv_load: "newest_city_list",
    ingest.extract_documents: "document_stamps",
    ingest.rejected_responses: "rejected_responses",
    ingest.current_conditions: "current_conditions",
    ingest.load_raw_batches: "inserted_documents",
    ingest.load_metrics: "load_metrics",
    ingest.invalid_documents: "document_problems",
    warehouse.warehouse_bootstrap: "rows_by_source",
    warehouse.build_star_schema: "rows_per_build",
    warehouse.incremental_mart_merge: "facts_by_increment",
    warehouse.changed_days_refresh: "refreshed_days",
    warehouse.gated_mart_publish: "release_outcomes",
    warehouse.raw_dedup_compaction: "compacted_readings",
    warehouse.city_time_range_read: "city_time_range",
    warehouse.recover_dropped_readings: "dropped_reading_outcomes",
    warehouse.raw_history_archive: "tier_sizes",
    warehouse.data_dictionary: "model_null_counts",
    plans.validate_warehouse: "validation_outcomes",
    quality.quality_suite: "quality_suite",
    quality.check_not_null: "null_failures",
    quality.check_unique: "repeated_keys",
    quality.check_relationships: "orphaned_facts",
    quality.fact_reconciliation: "fact_balance",
    quality.conflicting_readings: "conflicting_measures",
    quality.staging_profile: "staging_profile",
    quality.neighbour_temperature_check: "neighbour_temperatures",
    quality.clipped_temperature_baseline: "clipped_baselines",
    payloads.payload_search: "probe_matches",
    payloads.staging_cast_failures: "malformed_numbers",
    payloads.envelope_metadata_audit: "metadata_problems",
    payloads.payload_field_backfill: "extra_fields",
    payloads.payload_schema_drift: "schema_drift",
    cities.unknown_city_readings: "unknown_city_readings",
    cities.unknown_name_suggestions: "name_suggestions",
    cities.city_alias_groups: "alias_groups",
    cities.location_mismatch: "far_answers",
    cities.city_list_change_impact: "list_change_impact",
    cities.city_list_history: "city_row_history",
    monitoring.check_freshness: "freshness",
    monitoring.missed_polls: "poll_gaps",
    monitoring.poll_coverage: "poll_coverage",
    monitoring.api_error_rates: "hourly_error_rates",
    monitoring.api_outage_episodes: "outages",
    monitoring.ingestion_lag: "ingestion_lag",
    monitoring.stuck_feed_runs: "stuck_feeds",
    reports.city_temperature_24h: "city_temperature_24h",
    reports.star_join_export: "weather_wide",
    reports.city_daily_summary: "daily_summary",
    reports.country_calendar_rollup: "calendar_rollup",
    reports.diurnal_profile: "hour_of_day_profile",
    reports.daily_extreme_cities: "daily_extremes",
    reports.wind_rose: "wind_roses",
    reports.condition_shares: "description_shares",
    reports.rolling_temperature_24h: "rolling_temperature",
    reports.day_over_day_change: "change_since_yesterday",
    reports.hourly_series_fill: "filled_hourly_series",
    reports.rain_spells: "rain_spells",
    reports.rain_areas: "rain_areas",
    learning.city_daily_cycle_fit: "daily_cycles",
    streaming.incremental_ingest: "ingested_responses",
    streaming.stream_star_schema: "fact_weather",
    streaming.stream_latest_conditions: "latest_conditions",
    streaming.stream_sliding_temperature_24h: "temperature_windows",
    streaming.stream_quality_monitor: "hourly_quality",
    streaming.stream_feed_sessions: "feed_sessions",
    streaming.stream_load_confirmation: "load_confirmations",
}

# Columns not determined by the input tables. Their invariants are covered by other tests.
NONDETERMINISTIC_COLUMNS = {
    ingest.extract_documents: ["document_json"],
    ingest.load_raw_batches: ["id"],
    streaming.incremental_ingest: ["id"],
    warehouse.data_dictionary: [
        "position",
        "data_type",
        "description",
        "derived_from",
        "checks",
    ],
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently and yield their futures. Serial runs would leave most cores idle."""
    data_dirs = {
        snapshot: request.getfixturevalue(f"{snapshot}_dir") for snapshot in SNAPSHOTS
    }

    def compare(query, snapshot):
        data_dir = data_dirs[snapshot]
        sql = statement(STATEMENTS[query])
        assert_matches_sql(
            query(spark, data_dir),
            sql,
            data_dir,
            NONDETERMINISTIC_COLUMNS.get(query, []),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["snapshot"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, snapshot):
    comparisons[query, snapshot].result()
