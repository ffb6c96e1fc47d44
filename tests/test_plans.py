"""Tests for the hourly job and warehouse validation."""

import json
import os
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from skyledger.files import LockHeldError, sole_writer
from skyledger.plans.hourly import rebuild_and_check, run_gated_rebuild, run_hourly_job
from skyledger.plans.queries import hourly_elt_run
from skyledger.plans.validation import validate
from skyledger.quality.suite import CHECK_RESULTS, CHECK_VERDICTS
from skyledger.session import shared_folder
from skyledger.statements import statement
from skyledger.streaming.loading import star_schema_job
from skyledger.warehouse.catalog import Warehouse
from skyledger.warehouse.marts import (
    CITY_LIST,
    FACT_WEATHER,
    publish_models,
    lock_marts,
)
from skyledger.warehouse.raw import RAW_WEATHER, import_history
from skyledger.warehouse.recovery import recover_readings
from tests.comparison import assert_same_rows, connect_duckdb, collect_rows
from tests.rows import (
    START_TIME,
    time_at,
    city_row,
    reading,
    response,
    table,
    write_rows,
)


def test_hourly_job_builds_facts_from_history_and_new_responses(spark, data_dir):
    conn = connect_duckdb(data_dir)
    old_facts = conn.sql(statement("fact_weather")).fetchall()
    conn.sql(f"""CREATE TABLE grown AS FROM raw_weather UNION ALL
            SELECT NULL, city_name, body, called_at, called_at, NULL FROM ({statement("new_responses")});
            CREATE OR REPLACE VIEW raw_weather AS FROM grown""")
    facts = collect_rows(hourly_elt_run(spark, data_dir))
    expected = conn.sql(statement("fact_weather")).fetchall()
    assert_same_rows([row[1:] for row in facts], [row[1:] for row in expected])
    assert set(old_facts) <= set(facts)


@pytest.fixture
def inputs(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    body = json.dumps({"current": {"temperature": 5, "humidity": 50}})
    write_rows(
        tmp_path / "landing/first.parquet",
        "api_responses",
        [response(1, "Ash", START_TIME, body)],
    )
    (tmp_path / "cities.csv").write_text(
        "city_id,city_name,country,latitude,longitude\n1,Ash,Norland,1.5,2\n"
    )
    return tmp_path / "landing", tmp_path / "cities.csv"


def test_hourly_job_is_idempotent_and_publishes_despite_failed_checks(
    warehouse, inputs
):
    assert run_hourly_job(warehouse, *map(str, inputs), run_no=1)
    facts = collect_rows(warehouse.table(FACT_WEATHER).rows())
    assert run_hourly_job(warehouse, *map(str, inputs), run_no=2)
    assert collect_rows(warehouse.table(FACT_WEATHER).rows()) == facts

    write_rows(
        inputs[0] / "second.parquet",
        "api_responses",
        [response(2, "Ash", time_at(hours=1), "{}")],
    )
    assert not run_hourly_job(warehouse, *map(str, inputs), run_no=3)
    assert warehouse.table(FACT_WEATHER).rows().count() == 2
    assert_same_rows(
        warehouse.table(CHECK_VERDICTS).read(),
        [(0, True, 1), (0, True, 2), (4, False, 3)],
    )


def test_malformed_city_file_does_not_overwrite_stored_list(spark, warehouse, inputs):
    warehouse.table(CITY_LIST).replace(table(spark, "cities", [city_row(7, "Elm")]))
    inputs[1].write_text(
        "city_id,city_name,country,latitude,longitude\n1,Ash,Norland,12.5N,2\n"
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        run_hourly_job(warehouse, *map(str, inputs))
    assert_same_rows(warehouse.table(CITY_LIST).read(), [city_row(7, "Elm")])


def test_header_only_city_file_does_not_overwrite_stored_list(spark, warehouse, inputs):
    warehouse.table(CITY_LIST).replace(table(spark, "cities", [city_row(7, "Elm")]))
    inputs[1].write_text("city_id,city_name,country,latitude,longitude\n")
    with pytest.raises(ValueError, match="lists no city"):
        run_hourly_job(warehouse, *map(str, inputs))
    assert_same_rows(warehouse.table(CITY_LIST).read(), [city_row(7, "Elm")])


def test_incremental_and_full_runs_count_all_failures_and_clean_up_scratch_tables(
    spark, warehouse, inputs
):
    history = [
        reading(1, "Ash", time_at(days=-3)),
        reading(1, "Ash", time_at(days=-2), temperature=1, humidity=2),
    ]
    import_history(warehouse, table(spark, "raw_weather", history))
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    scratch_tables = set(shared_dir.glob("scratch-*"))
    for run_no, changed_days_only in enumerate([True, True, False]):
        assert not run_hourly_job(
            warehouse, *map(str, inputs), run_no, changed_days_only
        )
    results_df = (
        warehouse.table(CHECK_RESULTS).rows().groupBy(CHECK_RESULTS.columns).count()
    )
    assert (
        results_df.filter("count = 3").count() == 19
        and results_df.filter("NOT passed").count() == 5
    )
    assert set(shared_dir.glob("scratch-*")) == scratch_tables


def test_strict_mode_fails_on_malformed_number_before_building(
    spark, warehouse, inputs
):
    import_history(
        warehouse,
        table(
            spark, "raw_weather", [reading(1, "Ash", time_at(days=-1), humidity="N/A")]
        ),
    )
    with pytest.raises(SparkRuntimeException, match="Malformed number for humidity"):
        run_hourly_job(warehouse, *map(str, inputs), strict=True)
    with pytest.raises(SparkRuntimeException, match="Malformed number for humidity"):
        run_gated_rebuild(warehouse, strict=True)
    assert not warehouse.holds(FACT_WEATHER)


def test_concurrent_writer_is_rejected_unless_lock_is_stale(spark, warehouse):
    raw_df = table(spark, "raw_weather", [reading(1, "Ash", START_TIME)])
    table_path = warehouse.path(RAW_WEATHER)
    with sole_writer(spark, table_path), pytest.raises(LockHeldError):
        import_history(warehouse, raw_df)
    stale_lock = Path(f"{urlparse(table_path).path}.lock")
    stale_lock.touch()
    os.utime(stale_lock, (1, 1))
    assert (
        import_history(warehouse, raw_df).read().count() == 1
        and not stale_lock.exists()
    )


def test_jobs_cannot_write_to_locked_marts(spark, warehouse):
    raw_df = table(spark, "raw_weather", [reading(1, "Ash", START_TIME)])
    import_history(warehouse, raw_df)
    stream_job = star_schema_job(
        warehouse, table(spark, "cities", [city_row(1, "Ash")]), raw_df
    )
    with lock_marts(warehouse):
        with pytest.raises(LockHeldError):
            rebuild_and_check(warehouse, run_no=1)
        with pytest.raises(LockHeldError):
            stream_job.apply(stream_job.rows, 0)
        with pytest.raises(LockHeldError):
            recover_readings(warehouse)
    assert not warehouse.holds(FACT_WEATHER)


def get_validation_results(warehouse, as_of):
    return {
        name: (outcome, amount)
        for name, outcome, amount in collect_rows(validate(warehouse, as_of))
    }


def test_validation_continues_when_warehouse_is_missing(spark, tmp_path):
    results = get_validation_results(
        Warehouse(spark, str(tmp_path), prefix="absent_"), START_TIME
    )
    assert [outcome for outcome, _ in results.values()] == ["missing"] * 8 + [
        "failed"
    ] * 2
    assert list(tmp_path.iterdir()) == []


def test_validation_finds_marts_in_fallback_namespace(spark, warehouse):
    import_history(
        warehouse,
        table(
            spark,
            "raw_weather",
            [reading(1, "Ash", START_TIME), reading(2, "Ash", time_at(days=-1))],
        ),
    )
    warehouse.table(CITY_LIST).replace(table(spark, "cities", [city_row(1, "Ash")]))
    publish_models(replace(warehouse, marts_namespace="staging"))

    fresh_results = get_validation_results(warehouse, time_at(hours=2, microseconds=-1))
    assert fresh_results["fact_weather"] == ("present", None)
    assert (fresh_results["freshness"], fresh_results["report"]) == (
        ("fresh", 7_199_999_999),
        ("rows", 1),
    )
    assert get_validation_results(warehouse, time_at(hours=2))["freshness"] == (
        "stale",
        7_200_000_000,
    )
    assert get_validation_results(warehouse, time_at(hours=25))["report"] == (
        "no_rows",
        0,
    )
