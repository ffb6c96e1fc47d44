"""Tests for streaming jobs with out-of-order input and simulated crashes between a write and its checkpoint commit."""

from dataclasses import replace
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.ingest.landed import REJECTED_RESPONSES
from skyledger.schemas import RAW_WEATHER
from skyledger.sources.tables import read_table
from skyledger.statements import statement
from skyledger.streaming import conditions, health, loading
from skyledger.streaming.job import read_landing
from skyledger.streaming.replay import Feed, replay_feeds, with_delivery_number
from skyledger.warehouse.marts import CITY_LIST, MART_SPECS, publish_models
from skyledger.warehouse.raw import import_history, last_id
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
)
from tests.rows import time_at, city_row, reading, table, write_rows


def run_with_crash_recovery(job_factory, tmp_path, *sources):
    """Process two deliveries per source, crashing after the second batch is written so that it is replayed."""
    spark = sources[0][0].sparkSession
    landing_dirs = [str(tmp_path / f"landing-{index}") for index in range(len(sources))]

    def land_and_build_job(delivery):
        for source, landing_dir in zip(sources, landing_dirs, strict=True):
            source[delivery].write.parquet(landing_dir, mode="append")
        return job_factory(
            *[
                read_landing(spark, path, source[0].schema)
                for source, path in zip(sources, landing_dirs, strict=True)
            ]
        )

    land_and_build_job(0).catch_up()
    job = land_and_build_job(1)

    def write_and_crash(batch_df, batch_id):
        job.apply(batch_df, batch_id)
        raise OSError("Power cut")

    with pytest.raises(StreamingQueryException, match="Power cut"):
        replace(job, apply=write_and_crash).catch_up()
    job.catch_up()
    job.catch_up()


def halves(df, order_column):
    numbered_df = with_delivery_number(Feed(df, order_column), 2)
    return [
        numbered_df.filter(f"delivery = {delivery}").drop("delivery")
        for delivery in (0, 1)
    ]


@pytest.fixture
def raw(spark, awkward_dir):
    """Split the raw rows into two out-of-order deliveries, with the higher IDs first."""
    return halves(read_table(spark, awkward_dir, "raw_weather"), "id")[::-1]


@pytest.fixture
def responses(spark, awkward_dir):
    return halves(read_table(spark, awkward_dir, "api_responses"), "arrival_seq")


@pytest.fixture
def cities(spark, awkward_dir):
    return read_table(spark, awkward_dir, "cities")


@pytest.fixture
def assert_stored(warehouse, awkward_dir):
    def assert_table_matches_sql(spec, open_columns=()):
        assert_matches_sql(
            warehouse.table(spec).rows(),
            statement(spec.name),
            awkward_dir,
            open_columns,
        )

    return assert_table_matches_sql


def test_ingest_writes_rows_exactly_once(
    spark, warehouse, responses, awkward_dir, tmp_path
):
    raw_table = import_history(warehouse, read_table(spark, awkward_dir, "raw_weather"))
    last_id_before = last_id(warehouse)
    run_with_crash_recovery(partial(loading.ingest_job, warehouse), tmp_path, responses)

    expected = (
        connect_duckdb(awkward_dir)
        .sql(f"SELECT city_name, called_at FROM ({statement('new_responses')})")
        .fetchall()
    )
    assert_same_rows(
        raw_table.read()
        .filter(f"id > {last_id_before}")
        .select("city_name", "api_call_timestamp"),
        expected,
    )
    for df, key in [
        (raw_table.read(), "id"),
        (warehouse.table(REJECTED_RESPONSES).read(), "arrival_seq"),
    ]:
        assert df.count() == df.select(key).distinct().count() > 0


def test_star_schema(warehouse, raw, cities, assert_stored, tmp_path):
    run_with_crash_recovery(
        partial(loading.star_schema_job, warehouse, cities), tmp_path, raw
    )
    for spec in MART_SPECS:
        assert_stored(spec)


def test_stream_inserts_only_missing_rows_into_rebuilt_marts(
    warehouse, raw, cities, assert_stored, tmp_path
):
    import_history(warehouse, raw[0].union(raw[1]).filter("id % 3 < 2"))
    warehouse.table(CITY_LIST).replace(cities)
    publish_models(warehouse)
    deliveries = [delivery.filter("id % 3 > 0") for delivery in raw]
    run_with_crash_recovery(
        partial(loading.star_schema_job, warehouse, cities), tmp_path, deliveries
    )
    for spec in MART_SPECS:
        assert_stored(spec)


def test_latest_conditions(warehouse, raw, assert_stored, tmp_path):
    run_with_crash_recovery(
        partial(conditions.latest_conditions_job, warehouse), tmp_path, raw
    )
    assert_stored(conditions.LATEST_CONDITIONS)


def test_get_latest_calls_does_not_sort_payloads(spark):
    calls = [("Ash", 1), ("Ash", 2), ("Ash", 2), ("Elm", 1)]
    rows = [
        reading(raw_id, name, time_at(hours=hour))
        for raw_id, (name, hour) in enumerate(calls)
    ]
    latest_df = conditions.get_latest_calls(table(spark, "raw_weather", rows))
    assert "Sort" not in get_physical_plan(latest_df)
    assert_same_rows(latest_df.select("id"), [(1,), (2,), (3,)])


def test_late_reading_updates_only_windows_for_its_city(spark, warehouse):
    rows = [
        reading(1, "Ash", time_at(), temperature=1),
        reading(2, "Elm", time_at(), temperature=5),
    ]
    rows += [
        reading(raw_id, "Ash", time_at(minutes=raw_id), temperature=4)
        for raw_id in (3, 4)
    ]
    cities = table(spark, "cities", [city_row(1, "Ash"), city_row(2, "Elm")])
    feed = Feed(table(spark, "raw_weather", rows), "id")
    replay_feeds(
        partial(conditions.temperature_windows_job, warehouse, cities), feed, runs=2
    )
    windows_df = (
        warehouse.table(conditions.TEMPERATURE_WINDOWS)
        .read()
        .select("city_name", "readings", "avg_temp")
    )
    assert_same_rows(windows_df, [("Ash", 3, 3.0), ("Elm", 1, 5.0)] * 24)


def test_temperature_windows(warehouse, raw, cities, assert_stored, tmp_path):
    run_with_crash_recovery(
        partial(conditions.temperature_windows_job, warehouse, cities), tmp_path, raw
    )
    assert_stored(conditions.TEMPERATURE_WINDOWS, ["temp_count", "temp_sum"])


def test_quality_monitor(warehouse, raw, assert_stored, tmp_path):
    run_with_crash_recovery(
        partial(health.quality_monitor_job, warehouse), tmp_path, raw
    )
    assert_stored(health.HOURLY_QUALITY)


def test_feed_sessions(warehouse, raw, assert_stored, tmp_path):
    run_with_crash_recovery(partial(health.feed_sessions_job, warehouse), tmp_path, raw)
    assert_stored(health.FEED_SESSIONS)


@pytest.mark.parametrize("responses_first", [True, False])
def test_load_confirmation_is_independent_of_arrival_order(
    spark, warehouse, awkward_dir, assert_stored, tmp_path, responses_first
):
    responses = read_table(spark, awkward_dir, "api_responses")
    raw = read_table(spark, awkward_dir, "raw_weather")
    step = 1 if responses_first else -1
    sources = [responses, responses.limit(0)][::step], [raw.limit(0), raw][::step]
    run_with_crash_recovery(
        partial(health.load_confirmation_job, warehouse), tmp_path, *sources
    )
    assert_stored(health.LOAD_CONFIRMATIONS)


def test_late_row_merges_sessions_across_days_without_rewriting_other_partitions(
    spark, warehouse, tmp_path
):
    def process_readings(filename, *hours):
        write_rows(
            tmp_path / filename,
            "raw_weather",
            [reading(1, "Ash", time_at(hours=hour)) for hour in hours],
        )
        health.feed_sessions_job(
            warehouse, read_landing(spark, str(tmp_path), RAW_WEATHER)
        ).catch_up()
        return warehouse.table(health.FEED_SESSIONS).read()

    files = process_readings("early.parquet", -48, 21, 24, 96).inputFiles()
    unaffected_files = {
        path for path in files if "2024-02-28" in path or "2024-03-05" in path
    }
    sessions_df = process_readings("late.parquet", 22.5)
    assert_same_rows(
        sessions_df.select("first_call", "last_call", "readings"),
        [
            (time_at(hours=-48), time_at(hours=-48), 1),
            (time_at(hours=21), time_at(hours=24), 3),
            (time_at(hours=96), time_at(hours=96), 1),
        ],
    )
    assert len(unaffected_files) == 2 and unaffected_files < set(
        sessions_df.inputFiles()
    )


def test_streams_handle_max_timestamp(spark, warehouse):
    feed = Feed(
        table(
            spark,
            "raw_weather",
            [reading(raw_id, "Ash", datetime.max) for raw_id in (1, 2)],
        ),
        "id",
    )
    cities = table(spark, "cities", [city_row(1, "Ash")])
    replay_feeds(
        partial(conditions.temperature_windows_job, warehouse, cities), feed, runs=2
    )
    replay_feeds(partial(health.feed_sessions_job, warehouse), feed, runs=2)
    assert_same_rows(
        warehouse.table(conditions.TEMPERATURE_WINDOWS).read().select("readings"),
        [(2,)] * 24,
    )
    assert_same_rows(
        warehouse.table(health.FEED_SESSIONS).read().select("readings"), [(2,)]
    )
