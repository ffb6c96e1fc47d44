"""Tests for the HTTP source, the poller and the city list CSV files. The URL, access key and responses are fake."""

import csv
import io
import math
import random
import re
import time
import urllib.error
import urllib.request
import urllib.response
from datetime import timedelta
from email.message import Message

import pytest
from pyspark.errors import AnalysisException

from skyledger.sources import city_csv
from skyledger.sources.http import WeatherService, http_get, land_responses
from skyledger.sources.tables import read_landed
from skyledger.streaming.polling import poll_once, start_polling
from skyledger.warehouse.marts import CITY_LIST
from tests.awkward import CITIES
from tests.comparison import assert_same_rows, collect_rows
from tests.rows import START_TIME, time_at, city_row, table

URL = "http://weather.invalid/current"
KEY = "made up/key"


def make_poll_list(spark, names):
    return table(
        spark,
        "poll_list",
        [(index, name, START_TIME, None) for index, name in enumerate(names)],
    )


def make_echo_service(**limits):
    return WeatherService(
        URL,
        KEY,
        transport=lambda url, params, timeout: (200, params["query"]),
        **limits,
    )


@pytest.mark.parametrize("key", [None, ""])
def test_missing_access_key_fails_before_any_request(key):
    with pytest.raises(ValueError, match="access key"):
        WeatherService(URL, key)


def test_failed_requests_are_recorded_with_access_key_redacted(spark, tmp_path):
    def transport(url, params, timeout):
        if params["query"] == "slow":
            raise TimeoutError(f"{url}?access_key=made+up%2Fkey after {timeout}")
        return (
            (401, f"Bad key {params['access_key']}")
            if params["query"] == "denied"
            else (200, "{}")
        )

    service = WeatherService(URL, KEY, transport=transport)
    landed_df = land_responses(
        make_poll_list(spark, ["slow", "denied", "Ash", "Ash"]),
        service,
        str(tmp_path / "landed"),
    )
    assert_same_rows(
        landed_df.select(
            "request_id", "status_code", "body", "transport_error", "failed"
        ),
        [
            (0, None, None, f"TimeoutError: {URL}?access_key=*** after 10", True),
            (1, 401, "Bad key ***", None, True),
            (2, 200, "{}", None, False),
            (3, 200, "{}", None, False),
        ],
    )
    assert KEY not in repr(service)


def test_reading_landed_responses_does_not_resend_requests(spark, tmp_path):
    landing_dir = str(tmp_path / "landed")
    landed_df = land_responses(
        make_poll_list(spark, ["Ash"]), make_echo_service(), landing_dir
    )
    assert landed_df.first().called_at == landed_df.first().called_at
    with pytest.raises(AnalysisException, match="already exists"):
        land_responses(make_poll_list(spark, ["Ash"]), make_echo_service(), landing_dir)


def test_requests_respect_concurrency_limit(spark, tmp_path):
    def transport(url, params, timeout):
        start_time = time.time()
        time.sleep(0.05)
        return 200, f"{start_time} {time.time()}"

    service = WeatherService(URL, KEY, max_simultaneous_requests=2, transport=transport)
    landed_df = land_responses(
        make_poll_list(spark, ["Ash"] * 16).repartition(8),
        service,
        str(tmp_path / "landed"),
    )
    intervals = [tuple(map(float, row.body.split())) for row in landed_df.collect()]
    assert (
        max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 2
    )


def test_requests_respect_rate_limit(spark, tmp_path):
    service = make_echo_service(max_simultaneous_requests=2, max_requests_per_second=20)
    landed_df = land_responses(
        make_poll_list(spark, ["Ash"] * 12), service, str(tmp_path / "landed")
    )
    call_times = sorted(row.called_at for row in landed_df.collect())
    assert call_times[-1] - call_times[0] >= timedelta(seconds=0.49)


def test_default_transport_encodes_query_and_returns_error_statuses(monkeypatch):
    def fake_urlopen(url, timeout):
        body = io.BytesIO(f"{url} {timeout}".encode())
        if "Nowhere" in url:
            raise urllib.error.HTTPError(url, 404, "Not Found", Message(), body)
        return urllib.response.addinfourl(body, Message(), url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get(URL, {"query": "São & Co"}, 10) == (
        200,
        f"{URL}?query=S%C3%A3o+%26+Co 10",
    )
    assert http_get(f"{URL}?units=m", {"query": "Nowhere"}, 3) == (
        404,
        f"{URL}?units=m&query=Nowhere 3",
    )


def test_polls_once_per_hour_without_backfilling_missed_hours(spark, tmp_path):
    entries = [
        (1, "Ash", START_TIME, None),
        (2, "Ash", START_TIME, None),
        (3, "Old", START_TIME, time_at(hours=3)),
    ]
    poll_list_df = table(
        spark, "poll_list", [*entries, (4, "New", time_at(minutes=1), None)]
    )
    for now in (time_at(minutes=5), time_at(minutes=40), time_at(hours=3)):
        poll_once(poll_list_df, make_echo_service(), str(tmp_path), now)
    landed_rows = read_landed(spark, str(tmp_path)).orderBy("arrival_seq").collect()
    assert [row.body for row in landed_rows] == ["Ash", "Old", "Ash", "New"]
    assert len({row.arrival_seq for row in landed_rows}) == 4


def test_poller_polls_immediately_on_start(spark, tmp_path):
    query = start_polling(
        spark,
        lambda: make_poll_list(spark, ["Ash", "Elm"]),
        make_echo_service(),
        str(tmp_path),
    )
    deadline = time.monotonic() + 60
    while query.isActive and not query.lastProgress and time.monotonic() < deadline:
        time.sleep(0.1)
    query.stop()
    assert {row.body for row in read_landed(spark, str(tmp_path)).collect()} == {
        "Ash",
        "Elm",
    }


def test_city_list_csv_round_trip(spark, tmp_path):
    header_like_row = (None, "city_name", "#1", math.inf, 1e-7)
    edge_cases = [
        city_row(0, name)
        for name in [
            "a\rb",
            "a\r\nb",
            "\n",
            " ",
            '""',
            '"',
            "\\",
            "\ufeffa",
            "\\N",
            "a\0",
        ]
    ]
    cities_df = table(
        spark,
        "cities",
        [*CITIES, *edge_cases, header_like_row, (None, None, None, None, None)],
    )
    city_csv.write_city_list(cities_df.repartition(2), str(tmp_path / "list"))
    assert_same_rows(city_csv.read_city_list(spark, str(tmp_path / "list")), cities_df)


def test_parse_lines_matches_python_csv_reader(spark):
    numbers = ["", "1", "-2", '"3"', "+4"] * 6 + [
        " 5",
        "1.5",
        "x",
        "1e999",
        "NaN",
        str(2**63),
    ]
    texts = [
        "",
        "a",
        " a ",
        '""',
        '"a,b"',
        '"a""b"',
        '""""',
        "#a",
        "\\",
        '"\\"',
        "é",
        'a"b',
        ' "a"',
        '"a',
        '"a"b',
        ",",
    ]
    rng = random.Random(5)
    lines = [
        ",".join(map(rng.choice, (numbers, texts, texts, numbers, numbers)))
        for _ in range(2000)
    ] + [" ", "1,a"]

    def parse_number(text, pattern, convert):
        if text and not re.fullmatch(pattern, text):
            raise ValueError(text)
        return convert(text) if text else None

    def parse_with_csv_reader(line):
        try:
            city_id, name, country, latitude, longitude = next(
                csv.reader([line], strict=True)
            )
            coordinates = [
                parse_number(angle, r"[-+]?\d+(\.5)?", float)
                for angle in (latitude, longitude)
            ]
            return (
                parse_number(city_id, r"[-+]?\d{1,18}", int),
                name or None,
                country or None,
                *coordinates,
            )
        except (csv.Error, ValueError):
            return None

    parsed_df = city_csv.parse_lines(
        table(spark, "city_csv_lines", [(0, 1, line) for line in lines])
    )
    for _, line, *fields, _, malformed in collect_rows(parsed_df):
        assert (None if malformed else tuple(fields)) == parse_with_csv_reader(
            line
        ), line


def test_rejected_editions_are_reported_and_do_not_overwrite_city_list(
    spark, warehouse, tmp_path
):
    for edition, text in {
        1: "1,Elm,Norland,1,2\r\n2,Fir,Norland,12.5N,2\r\n",
        2: "\n",
    }.items():
        (tmp_path / f"edition={edition}").mkdir()
        (tmp_path / f"edition={edition}/cities.csv").write_text(
            f"{city_csv.HEADER}\n{text}"
        )
    warehouse.table(CITY_LIST).replace(table(spark, "cities", [city_row(1, "Ash")]))

    city_csv.load_city_editions(warehouse, str(tmp_path))

    assert_same_rows(warehouse.table(CITY_LIST).read(), [city_row(1, "Ash")])
    expected_rejections = [
        (1, "malformed_line", "2,Fir,Norland,12.5N,2"),
        (2, "no_records", None),
    ]
    assert_same_rows(
        warehouse.table(city_csv.REJECTED_EDITIONS).read(), expected_rejections
    )
