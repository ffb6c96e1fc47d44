"""Tests for the prefilter that skips parsing well-formed payloads. All payloads, even corrupt ones, are synthetic."""

import itertools
import json

from pyspark.sql.functions import lit

from skyledger.models.staging import NUMBER_FIELDS
from skyledger.payloads import audits
from tests.comparison import assert_same_rows, collect_rows
from tests.rows import make_raw_df


def test_only_payloads_with_suspect_numbers_are_parsed(spark, monkeypatch):
    parsed_counts = []
    extract_fields = audits.extract_fields

    def spy_extract_fields(df, *args):
        parsed_counts.append(df.count())
        return extract_fields(df, *args)

    monkeypatch.setattr(audits, "extract_fields", spy_extract_fields)
    valid = json.dumps(
        {
            "location": {"name": "Åsh", "lat": "-1.5"},
            "current": {"humidity": 81, "precip": None},
        }
    )
    raw_df = make_raw_df(
        spark,
        [
            '{"current":{"humidity":3.5}}',
            '{"current":{"humidity":" 3"}}',
            *[valid] * 100,
        ],
    )
    assert_same_rows(audits.malformed_numbers(raw_df), [(0, "humidity", "3.5")])
    assert parsed_counts == [2, 1]


def test_prefilter_has_no_false_negatives(spark, monkeypatch):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("-+01.e ,", repeat=length)
    ]
    texts += [
        "2147483648",
        "-2147483649",
        "9" * 400,
        "1.5e999",
        "1.2.3",
        "null",
        "true",
        "[]",
        "{}",
        "5\\n",
        "\\u0035",
    ]
    values = [*texts, *(f'"{text}"' for text in texts), '"5é"', '"٥"', '"1.5é"']
    payloads = [
        f'{{"current":{{"{key}":{value}}}}}'
        for key in ("humidity", "precip")
        for value in values
    ]
    for field in NUMBER_FIELDS.values():
        parent, key = field.path.split(".")
        escaped_keys = [
            f"{key[:n]}\\u{ord(key[n]):04{case}}{key[n + 1 :]}"
            for n in range(len(key))
            for case in "xX"
        ]
        payloads += [
            f'{{"{parent}":{{"{key}":1,"{name}" \r\n:\t"N/A"}}}}'
            for name in (key, *escaped_keys)
        ]
    raw_df = make_raw_df(spark, [*payloads, None, ""])
    actual = collect_rows(audits.malformed_numbers(raw_df))
    monkeypatch.setattr(audits, "may_hold_malformed_number", lambda *_: lit(True))
    assert_same_rows(actual, audits.malformed_numbers(raw_df))
