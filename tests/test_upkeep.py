"""Tests for archiving, recovery, strict builds, lineage and poll retries. All readings and the access key are fake."""

import json
import uuid
from datetime import timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from skyledger.cli import ACCESS_KEY_VARIABLE, EXIT_CHECKS_FAILED, main
from skyledger.ingest.batches import load_batches
from skyledger.ingest.retries import FAILED_ATTEMPTS
from skyledger.plans.collecting import POLL_LOG, run_hourly_polls
from skyledger.plans.hourly import rebuild_and_check
from skyledger.plans.queries import strict_build_recovery
from skyledger.sources.http import WeatherService
from skyledger.warehouse import marts
from skyledger.warehouse.archive import archive_history
from skyledger.warehouse.catalog import Table
from skyledger.warehouse.lineage import LINEAGE_NODES, publish_lineage
from skyledger.warehouse.raw import import_history, raw_history
from skyledger.warehouse.recovery import recover_readings
from skyledger.warehouse.refresh import refresh_marts
from skyledger.warehouse.rewrite import TableRewrite
from skyledger.warehouse.strict import (
    FAILED_BUILDS,
    MALFORMED_READINGS,
    quarantine_malformed,
)
from tests.comparison import assert_same_rows
from tests.rows import (
    START_TIME,
    time_at,
    city_row,
    document,
    reading,
    response,
    table,
    write_snapshot,
)

RETENTION_READINGS = [
    reading(raw_id, "Ash", time)
    for raw_id, time in {
        9: time_at(days=-1),
        2: START_TIME,
        3: time_at(hours=1),
        4: None,
    }.items()
]


def populate_warehouse(warehouse, readings, cities=(city_row(1, "Ash"),)):
    import_history(warehouse, table(warehouse.spark, "raw_weather", readings))
    warehouse.table(marts.CITY_LIST).replace(table(warehouse.spark, "cities", cities))


def test_archived_rows_remain_visible_to_loads_and_refreshes(
    spark, warehouse, tmp_path
):
    populate_warehouse(warehouse, RETENTION_READINGS)
    with pytest.raises(ValueError, match="needs a new folder"):
        archive_history(warehouse, START_TIME, raw_history(warehouse).live.location)
    assert archive_history(warehouse, time_at(hours=1), str(tmp_path / "cold")) == 2
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "cold")).drop("call_date"),
        RETENTION_READINGS[:2],
    )
    assert_same_rows(raw_history(warehouse).live.rows(), RETENTION_READINGS[2:])
    documents_df = table(
        spark,
        "load_documents",
        [document(1, 1, "Ash", START_TIME), document(2, 1, "Ash", time_at(days=-5))],
    )
    assert_same_rows(load_batches(warehouse, documents_df).inserted, [(2, 1, 10)])
    assert refresh_marts(warehouse).models.fact_weather.count() == 4
    assert warehouse.read("staging", "stg_weather").count() == 5


@pytest.mark.parametrize(
    ("owner", "method", "fault", "error"),
    [
        (Table, "append", lambda *_, **__: None, RuntimeError),
        (TableRewrite, "run", lambda *_, **__: 1 / 0, ArithmeticError),
    ],
)
def test_failed_archive_does_not_lose_or_duplicate_rows(
    warehouse, monkeypatch, owner, method, fault, error
):
    populate_warehouse(warehouse, RETENTION_READINGS)
    marts.publish_staging_view(warehouse)
    with monkeypatch.context() as patch, pytest.raises(error):
        patch.setattr(owner, method, fault)
        archive_history(warehouse, time_at(hours=1))
    assert_same_rows(
        raw_history(warehouse).read().drop("call_date"), RETENTION_READINGS
    )
    assert warehouse.read("staging", "stg_weather").count() == len(RETENTION_READINGS)
    assert archive_history(warehouse, time_at(days=-9)) == 2
    assert_same_rows(raw_history(warehouse).archive.rows(), RETENTION_READINGS[:2])
    assert_same_rows(raw_history(warehouse).live.rows(), RETENTION_READINGS[2:])


def test_recovery_of_dropped_readings_is_idempotent(warehouse):
    def make_dropped_reading(raw_id, name, time, location_name=None, **metadata):
        return (
            raw_id,
            name,
            json.dumps({"location": {"name": location_name}, "_metadata": metadata}),
            time,
            START_TIME,
            None,
        )

    readings = [
        reading(1, "Ash", START_TIME),
        make_dropped_reading(2, "ash", START_TIME, "Ash"),
        make_dropped_reading(
            3, "Ash", None, "Elm", api_call_timestamp="2024-03-01T02:00:00"
        ),
        make_dropped_reading(4, None, START_TIME, "Ash", city_name="Elm"),
        make_dropped_reading(5, "elm", START_TIME, "Elm"),
        make_dropped_reading(6, "Oak", START_TIME, 7),
        make_dropped_reading(7, "Oak", None, api_call_timestamp="2024-02-30T00:00:00"),
    ]
    populate_warehouse(
        warehouse,
        readings,
        [
            city_row(1, "Ash"),
            city_row(2, "Elm"),
            city_row(3, "Elm"),
            city_row(4, "7"),
            city_row(5, None),
        ],
    )
    marts.publish_models(warehouse)
    expected = [
        (2, "Ash", START_TIME, "duplicate", 0),
        (3, "Ash", time_at(hours=2), "recovered", 1),
    ]
    expected += [
        (4, "Elm", START_TIME, "recovered", 2),
        (5, "Elm", START_TIME, "duplicate", 0),
    ]
    expected += [(6, None, START_TIME, "no_city", 0), (7, None, None, "no_time", 0)]
    for _ in range(2):
        assert_same_rows(recover_readings(warehouse).drop("weather_id"), expected)
        assert [mart.read().count() for mart in marts.mart_tables(warehouse)] == [
            3,
            3,
            4,
        ]
    assert_same_rows(raw_history(warehouse).live.rows(), readings)


def test_strict_build_fails_until_malformed_rows_are_removed(spark, tmp_path):
    malformed_location_row = (
        2,
        "Oak",
        '{"location": {"lat": "7,5"}}',
        START_TIME,
        START_TIME,
        None,
    )
    tables = {
        "raw_weather": [
            reading(1, "Ash", START_TIME, temperature=1, humidity=2),
            malformed_location_row,
        ],
        "api_responses": [
            response(
                1,
                "Ash",
                time_at(hours=1),
                '{"current": {"humidity": 3.5, "pressure": "N/A"}}',
            ),
            response(2, "Ash", time_at(hours=2), '{"current": {"humidity": 3}}'),
        ],
        "cities": [city_row(1, "Ash")],
    }
    expected = [(1, 2, 1, "failed", None, None), (2, 1, 0, "built", 0, 1)]
    expected += [(3, 3, 1, "failed", None, 1), (4, 2, 0, "built", 2, 2)]
    assert_same_rows(
        strict_build_recovery(spark, write_snapshot(tmp_path, tables)), expected
    )


def test_archived_malformed_row_is_reported_and_fails_strict_view_until_quarantined(
    warehouse,
):
    malformed_row = reading(5, "Ash", time_at(days=-1), humidity="N/A")
    populate_warehouse(warehouse, [*RETENTION_READINGS, malformed_row])
    archive_history(warehouse, START_TIME)
    with pytest.raises(SparkRuntimeException):
        rebuild_and_check(warehouse, 7, strict=True)
    assert_same_rows(warehouse.table(FAILED_BUILDS).read(), [(1, 5, "humidity", 7)])
    marts.publish_staging_view(warehouse)
    with pytest.raises(SparkRuntimeException, match="Malformed number for humidity"):
        warehouse.read("staging", "stg_weather").collect()
    assert quarantine_malformed(warehouse) == 1
    assert_same_rows(warehouse.table(MALFORMED_READINGS).read(), [malformed_row])
    assert len(warehouse.read("staging", "stg_weather").collect()) == len(
        RETENTION_READINGS
    )


def test_lineage_matches_catalog(spark, warehouse):
    populate_warehouse(warehouse, RETENTION_READINGS)
    marts.publish_models(warehouse)
    publish_lineage(warehouse)
    rows = publish_lineage(warehouse).collect()
    expected = [
        (
            "raw_weather",
            "source",
            None,
            "dim_cities,dim_time,fact_weather,stg_weather",
            4,
            0,
        ),
        ("cities", "seed", None, "dim_cities,fact_weather", 1, 0),
        (
            "stg_weather",
            "view",
            "raw_weather",
            "dim_cities,dim_time,fact_weather",
            4,
            6,
        ),
        ("dim_cities", "table", "cities,stg_weather", "fact_weather", 1, 3),
        ("dim_time", "table", "stg_weather", "fact_weather", 4, 2),
        ("fact_weather", "table", "dim_cities,dim_time,stg_weather", None, 3, 8),
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    comments = {}
    for row in rows:
        name = warehouse.qualified(
            LINEAGE_NODES[row.object_name].layer, row.object_name
        )
        assert spark.catalog.getTable(name).description == row.description
        comments[row.object_name] = {
            field.name: field.metadata.get("comment")
            for field in spark.table(name).schema
        }
    assert (
        len({row.description for row in rows}) == len(rows)
        and comments["raw_weather"]["api_response"]
    )
    assert (
        len({None, comments["cities"]["country"], comments["stg_weather"]["country"]})
        == 3
    )


def test_polling_continues_with_next_hour_after_retries_are_exhausted(
    spark, warehouse, tmp_path
):
    access_keys = iter([None, None, None, "made-up-key"])
    poll_list = table(spark, "poll_list", [(1, "Ash", START_TIME, None)])

    def connect():
        return WeatherService(
            "http://weather.invalid",
            next(access_keys),
            transport=lambda *_: (200, "{}"),
        )

    run_hourly_polls(
        warehouse,
        lambda: poll_list,
        connect,
        str(tmp_path),
        [START_TIME, time_at(hours=1)],
        1,
        timedelta(0),
    )
    polls_df = (
        warehouse.table(POLL_LOG).read().select("poll_hour", "attempts", "loaded")
    )
    assert_same_rows(polls_df, [(START_TIME, 2, False), (time_at(hours=1), 2, True)])
    failures_df = (
        warehouse.table(FAILED_ATTEMPTS)
        .read()
        .filter("error LIKE '%access key%'")
        .select("step", "attempt")
    )
    assert_same_rows(
        failures_df,
        [
            (f"fetch {START_TIME}", 1),
            (f"fetch {START_TIME}", 2),
            (f"fetch {time_at(hours=1)}", 1),
        ],
    )
    assert raw_history(warehouse).read().count() == 1


def test_cli_commands_discover_archive_with_empty_catalog(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_cli(*args):
        return main(
            [
                *args,
                "--warehouse",
                warehouse.location,
                "--prefix",
                f"blank_{uuid.uuid4().hex}_",
            ],
            spark,
        )

    misspelled_row = (
        6,
        "ash",
        '{"location": {"name": "Ash"}}',
        time_at(days=-2),
        START_TIME,
        None,
    )
    populate_warehouse(
        warehouse,
        [
            *RETENTION_READINGS,
            reading(5, "Ash", time_at(days=-1), humidity="N/A"),
            misspelled_row,
        ],
    )
    assert (
        run_cli(
            "archive", "--before", "2024-03-01", "--location", str(tmp_path / "cold")
        )
        == run_cli("quarantine")
        == 0
    )
    marts.publish_models(warehouse)
    assert (
        run_cli("recover")
        == run_cli("reconcile")
        == run_cli("lineage", "--output", str(tmp_path / "lineage"))
        == 0
    )
    counts = dict(
        spark.read.parquet(str(tmp_path / "lineage"))
        .select("object_name", "row_count")
        .collect()
    )
    assert (counts["raw_weather"], counts["stg_weather"], counts["fact_weather"]) == (
        3,
        5,
        4,
    )

    monkeypatch.delenv(ACCESS_KEY_VARIABLE, raising=False)
    input_args = (
        "--poll-list",
        f"{write_snapshot(tmp_path, {})}/poll_list.parquet",
        "--landing",
        str(tmp_path / "landed"),
    )
    assert (
        run_cli(
            "collect", "--url", "http://weather.invalid", "--retries", "0", *input_args
        )
        == EXIT_CHECKS_FAILED
    )
