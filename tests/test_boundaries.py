"""Edge case tests for each job, with hand-computed expected results. All payloads and failures are synthetic."""

import time
from datetime import timedelta

import pytest

from skyledger.ingest.responses import documents, classify_responses
from skyledger.learning.regression import fit
from skyledger.models.staging import build_staging
from skyledger.reports.series import fill_hourly_gaps
from skyledger.session import create_small_dataframe
from skyledger.sources.http import WeatherService
from skyledger.sources.tables import read_landed
from skyledger.streaming.polling import start_polling
from skyledger.warehouse.marts import publish_staging_view
from skyledger.warehouse.raw import import_history
from tests.comparison import assert_same_rows, collect_rows
from tests.rows import START_TIME, time_at, response, make_raw_df, table

HOURLY_SCHEMA = (
    "city_name string, call_hour timestamp_ntz, readings bigint, temperature double"
)


def landed(spark, *bodies):
    return table(
        spark,
        "api_responses",
        [response(seq, "Ash", START_TIME, body) for seq, body in enumerate(bodies)],
    )


def test_string_fields_preserve_numeric_literals(spark, warehouse):
    literals = ["1.50", "1e2", "12345678.5", "1e999", "-0", '[1.50,{"a":"2.0"}]']
    template = '{"current":{"wind_dir":%s,"weather_descriptions":[%s]}}'
    raw_df = make_raw_df(
        spark, [template % (value, value) for value in [*literals, '"1.50 m"', '""']]
    )
    import_history(warehouse, raw_df)
    publish_staging_view(warehouse)
    for staging_df in (build_staging(raw_df), warehouse.read("staging", "stg_weather")):
        actual_df = staging_df.select("wind_direction", "weather_description")
        assert_same_rows(
            actual_df, [(value, value) for value in [*literals, "1.50 m", ""]]
        )


def test_end_sentinel_in_body_does_not_bypass_json_validation(spark):
    spoofed_body = '{"current":{"temperature":5},"~end of text~":true} junk }'
    valid_body = '{"~end of text~":[true]}'
    classified_df = classify_responses(landed(spark, spoofed_body, valid_body))
    assert_same_rows(
        classified_df.select("arrival_seq", "reason"), [(0, "unparsable"), (1, None)]
    )
    assert_same_rows(
        build_staging(make_raw_df(spark, [spoofed_body])).select("temperature"),
        [(None,)],
    )


def test_replacing_metadata_preserves_other_fields_verbatim(spark):
    other_fields = '"a":1e999', ' "b" : [0.12345678901234567890123,{"_metadata":"},"}]'
    (document,) = documents(
        landed(spark, '{%s,"_metadata":{"x":[1,2]},%s}' % other_fields)
    ).collect()
    assert document.document_json.startswith(
        '{%s,%s,"_metadata":{"city_name":"Ash"' % other_fields
    )
    assert document.top_level_keys == 3


@pytest.mark.parametrize(
    "extra", ["7" * 1_200, "[" * 1_100 + "]" * 1_100], ids=["long number", "deep lists"]
)
def test_long_numbers_and_deep_nesting_do_not_break_parsing(spark, extra):
    valid_body = f'{{"x":{extra},"current":{{"temperature":5}}}}'
    error_body = f'{{"x":{extra},"error":{{"info":"no"}}}}'
    responses_df = landed(spark, valid_body, error_body)
    assert_same_rows(
        classify_responses(responses_df).select("reason", "detail"),
        [(None, None), ("api_error", "no")],
    )
    (document,) = documents(responses_df).collect()
    assert document.top_level_keys == 3
    assert_same_rows(
        build_staging(make_raw_df(spark, [document.document_json])).select(
            "temperature"
        ),
        [(5.0,)],
    )


@pytest.mark.parametrize("count", [2, 59, 60])
def test_regression_fits_small_training_sets(spark, count):
    df = spark.range(count)
    features = {f"mod_{n}": f"id % {n}" for n in (2, 3, 5, 7, 11, 13)}
    linear_model = fit(df, features, "1 + 2 * (id % 5)")
    assert all(
        abs(prediction - 1 - 2 * (n % 5)) < 0.01
        for n, prediction in collect_rows(df.select("id", linear_model.prediction()))
    )
    logistic_model = fit(df, features, "id % 2", logistic=True)
    assert all(
        abs(probability - n % 2) < 0.1
        for n, probability in collect_rows(df.select("id", logistic_model.prediction()))
    )


def test_interpolates_six_hour_gap_but_not_seven_hour_gap(spark):
    observed = [
        ("Ash", time_at(hours=hour), 1, temperature)
        for hour, temperature in [(0, 0.0), (7, 14.0), (15, 1.0)]
    ]
    series_df = fill_hourly_gaps(
        create_small_dataframe(spark, observed, HOURLY_SCHEMA)
    ).orderBy("call_hour")
    assert collect_rows(series_df.select("temperature", "origin")) == [
        (0.0, "observed"),
        *[(2.0 * hour, "filled") for hour in range(1, 7)],
        (14.0, "observed"),
        *[(None, "missing")] * 7,
        (1.0, "observed"),
    ]


def test_very_long_gap_is_distributed_across_partitions(spark):
    hours = 2_000_000
    series_df = fill_hourly_gaps(
        create_small_dataframe(
            spark,
            [("Ash", time_at(hours=hour), 1, 0.0) for hour in (0, hours)],
            HOURLY_SCHEMA,
        )
    )
    partition_counts_df = (
        series_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [count for _, count in collect_rows(partition_counts_df)]
    assert sum(partition_sizes) == hours + 1 and max(partition_sizes) < hours / 4


def test_poller_continues_after_failed_poll(spark, tmp_path):
    failures = [OSError("The list is unreachable")]

    def read_poll_list():
        if failures:
            raise failures.pop()
        return table(spark, "poll_list", [(1, "Ash", time_at(days=-1), None)])

    service = WeatherService(
        "http://weather.invalid", "made-up-key", transport=lambda *_: (200, "{}")
    )
    poller = start_polling(
        spark,
        read_poll_list,
        service,
        str(tmp_path),
        timedelta(seconds=0.2),
        clock=lambda: START_TIME,
    )
    deadline = time.monotonic() + 60
    while len(poller.recentProgress) < 3 and time.monotonic() < deadline:
        poller.awaitTermination(0.1)
    poller.stop()
    assert_same_rows(
        read_landed(spark, str(tmp_path)).select("city_name", "status_code"),
        [("Ash", 200)],
    )
