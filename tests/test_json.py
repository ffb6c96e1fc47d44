"""Tests comparing JSON expressions and operators with Python's parser. All valid and malformed inputs are synthetic."""

import json
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from skyledger.functions.json_text import (
    has_key,
    is_object_sql,
    quote_numbers,
    drop_key,
)
from skyledger.models.staging import build_staging
from skyledger.operators.containment import search
from skyledger.operators.json_fields import STRING, Field, extract_fields
from skyledger.payloads.audits import malformed_numbers
from skyledger.payloads.drift import schema_drift
from tests.comparison import assert_same_rows, collect_rows
from tests.rows import make_raw_df

KEYS = ["a", "b", "A", "a.b", "", 'q"', "é", "1", "x:y"]
SCALARS = [
    None,
    True,
    False,
    0,
    1,
    -7,
    1.0,
    2.5,
    1e30,
    2**63 + 1,
    "1",
    "",
    "a",
    'say "x": 1',
    "\\",
    "é\n",
    "null",
]
NOISE_TOKENS = [*"{}[]\",:'\\ \t\n0-.e", "NaN", "null", "/**/", "\x01", " ", "﻿"]
EDGE_CASES = [
    "{}",
    " { }\r\n",
    "{} {}",
    "{},{}",
    '{"a":1},"b":{}',
    '{"a":1}]}',
    '{"a":1,}',
    '{"a":[1,]}',
    '{"a":01}',
    '{"a":1.5.3}',
    '{"a":Infinity}',
    "{'a':1}",
    '{"a":{"b":"x"}',
    '{"a":{"b":"x"},"A":{"b":tru}}',
    '{"\\u0061":{"b":"\\u0061"}}',
    '{"a":{"b":"x","b":"y"}}',
    '{"a":"x","a":{"b":"y"}}',
    '{"b":1e2,"A":3.50,"a":81.0,"1":-0}',
    None,
]


def random_json_value(rng, depth):
    draw = rng.random()
    if depth and draw < 0.5:
        return {
            key: random_json_value(rng, depth - 1)
            for key in rng.choices(KEYS, [6, 6] + [1] * 7, k=rng.randrange(4))
        }
    if depth and draw < 0.7:
        return [random_json_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return rng.choice(SCALARS)


def random_json_text(rng):
    value = {
        "a": random_json_value(rng, 3),
        rng.choice(KEYS): random_json_value(rng, 2),
    }
    text = json.dumps(
        value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    if rng.random() < 0.5:
        offset = rng.randrange(len(text) + 1)
        text = (
            text[:offset]
            + rng.choice(NOISE_TOKENS)
            + text[offset + rng.choice([0, 1, 1000]) :]
        )
    return text


def as_object(text, **hooks):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant, **hooks)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


JSON_TEXTS = EDGE_CASES + [
    random_json_text(random.Random(seed)) for seed in range(6000)
]
PARSED_OBJECTS = {
    index: value
    for index, value in enumerate(map(as_object, JSON_TEXTS))
    if value is not None
}


@pytest.fixture(scope="module")
def raw(spark):
    return make_raw_df(spark, JSON_TEXTS)


@pytest.fixture(scope="module")
def valid(raw):
    return raw.filter(is_object_sql("api_response"))


def test_only_single_json_objects_are_valid(valid):
    assert_same_rows(valid.select("id"), [(index,) for index in PARSED_OBJECTS])


def test_extracts_fields_only_from_valid_objects(raw):
    def get_expected_value(index):
        nested = PARSED_OBJECTS.get(index, {}).get("a")
        value = nested.get("b") if isinstance(nested, dict) else None
        return value if isinstance(value, str) else None

    actual_df = extract_fields(
        raw, "api_response", {"value": Field("a.b", STRING)}
    ).select("id", "value")
    assert_same_rows(
        actual_df,
        [(index, get_expected_value(index)) for index in range(len(JSON_TEXTS))],
    )


def test_has_key_checks_only_top_level_keys(valid):
    actual_df = valid.select("id", has_key(col("api_response"), "b"))
    assert_same_rows(
        actual_df, [(index, "b" in value) for index, value in PARSED_OBJECTS.items()]
    )


def test_drop_key_preserves_other_fields_and_their_types(valid):
    for index, text in collect_rows(
        valid.select("id", drop_key(col("api_response"), "b"))
    ):
        expected = {
            key: value for key, value in PARSED_OBJECTS[index].items() if key != "b"
        }
        assert json.dumps(json.loads(text), sort_keys=True) == json.dumps(
            expected, sort_keys=True
        )


def test_quote_numbers_preserves_numeric_literals_and_strings(valid):
    for index, text in collect_rows(
        valid.select("id", quote_numbers(col("api_response")))
    ):
        assert json.loads(text) == as_object(
            JSON_TEXTS[index], parse_int=str, parse_float=str
        )


def test_schema_drift_counts_each_path_once_per_payload(raw):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
    }

    def iter_fields(value, prefix=""):
        for key, child in value.items():
            yield prefix + key, type_names.get(type(child), "null")
            if isinstance(child, dict):
                yield from iter_fields(child, f"{prefix}{key}.")

    counts = Counter(
        field for value in PARSED_OBJECTS.values() for field in set(iter_fields(value))
    )
    expected = [
        (*field, count, count / len(PARSED_OBJECTS)) for field, count in counts.items()
    ]
    assert_same_rows(
        schema_drift(raw).select("path", "json_type", "payloads", "share"), expected
    )


def contains(value, pattern):
    if isinstance(pattern, dict):
        return isinstance(value, dict) and all(
            key in value and contains(value[key], pattern[key]) for key in pattern
        )
    if isinstance(pattern, list):
        return isinstance(value, list) and all(
            any(contains(item, subpattern) for item in value) for subpattern in pattern
        )
    if type(pattern) in (int, float):
        return type(value) in (int, float) and Decimal(str(value)) == Decimal(
            str(pattern)
        )
    return type(value) is type(pattern) and value == pattern


def test_search_matches_reference_containment_check(raw):
    search_values = [
        *SCALARS,
        2**63,
        {},
        [],
        [1, "a"],
        [[]],
        [{"b": None}],
        {"b": 1},
        {"a.b": {}},
        {'q"': True},
        {"b": "a"},
    ]
    patterns = dict(
        enumerate([*({"a": value} for value in search_values), {"a": [], "b": {}}])
    )
    expected = [
        (n, index)
        for n, pattern in patterns.items()
        for index, value in PARSED_OBJECTS.items()
        if contains(value, pattern)
    ]
    assert_same_rows(
        search(raw, "api_response", patterns).select("probe", "id"), expected
    )
    assert search(raw, "api_response", {1: {}}).count() == len(PARSED_OBJECTS)


NUMBER_CASES = [
    ("81", 81.0, 81),
    ('" +068 "', 68.0, 68),
    ("81.0", 81.0, None),
    ("3.50", 3.5, None),
    ("1e2", 100.0, None),
    ('"-.5"', -0.5, None),
    ("-2147483648", -2147483648.0, -2147483648),
    ("2147483648", 2147483648.0, None),
    ("1e999", None, None),
    *[
        (json.dumps(text), None, None)
        for text in ("", "NaN", "Infinity", "1d", "0x1p3", "7,5", "5\n", "\t5", "٥")
    ],
    ("true", None, None),
    ("[5]", None, None),
    ('{"v":5}', None, None),
    ("null", None, None),
]


@pytest.fixture(scope="module")
def numbers(spark):
    return make_raw_df(
        spark,
        [
            f'{{"current":{{"temperature":{text},"humidity":{text}}}}}'
            for text, *_ in NUMBER_CASES
        ],
    )


def test_malformed_numbers_become_null(numbers):
    expected = [
        (index, as_double, as_int)
        for index, (_, as_double, as_int) in enumerate(NUMBER_CASES)
    ]
    assert_same_rows(
        build_staging(numbers).select("id", "temperature", "humidity"), expected
    )


def test_malformed_numbers_are_reported_verbatim(numbers):
    expected = []
    for index, (text, *values) in enumerate(NUMBER_CASES):
        raw_value = (
            json.loads(text)
            if text.startswith('"')
            else None if text[0] in "[{" else text
        )
        for name, value in zip(("temperature", "humidity"), values, strict=True):
            if value is None and text != "null":
                expected.append((index, name, raw_value))
    assert_same_rows(malformed_numbers(numbers), expected)


def test_strict_staging_rejects_malformed_numbers_but_allows_missing_values(spark):
    raw_df = make_raw_df(
        spark, ['{"current":{"humidity":"81","pressure":null}}', "[]", None]
    )
    assert_same_rows(build_staging(raw_df, strict=True), build_staging(raw_df))
    with pytest.raises(
        SparkRuntimeException, match="Malformed number for humidity: 3.5"
    ):
        build_staging(
            make_raw_df(spark, ['{"current":{"humidity":3.5}}']), strict=True
        ).collect()


def test_large_payloads_are_parsed_without_truncation(spark):
    alerts = [{"level": 1, "text": '\\"é' * 200_000}] + [
        {"level": index % 3} for index in range(50_000)
    ]
    raw_df = make_raw_df(
        spark,
        [
            json.dumps(
                {"alerts": [*alerts, {"level": 4}], "current": {"humidity": 3.5}}
            )
            + "\n"
        ],
    )
    assert_same_rows(malformed_numbers(raw_df), [(0, "humidity", "3.5")])
    assert search(raw_df, "api_response", {1: {"alerts": [{"level": 4}]}}).count() == 1
    assert_same_rows(
        schema_drift(raw_df).select("path"),
        [("alerts",), ("current",), ("current.humidity",)],
    )
