"""Tests for the models, report and quality checks against hand-calculated results for seven readings."""

from datetime import datetime

import pytest

from skyledger.functions.times import utc_now
from skyledger.models.staging import build_staging
from skyledger.models.star import build_models
from skyledger.monitoring.coverage import freshness
from skyledger.quality.checks import NotNull, Relationship, Unique, run_checks
from skyledger.quality.suite import check_models
from skyledger.reports.last_day import report_from_raw
from skyledger.session import create_small_dataframe
from tests.comparison import assert_same_rows, collect_rows
from tests.rows import city_row, reading, table

AS_OF = datetime(2024, 1, 7, 11)

READINGS = [
    reading(1, "Ash", datetime(2024, 1, 6, 10), temperature=4, humidity=81),
    reading(2, "Ash", datetime(2024, 1, 6, 11), temperature=5, humidity=81),
    reading(3, "Ash", datetime(2024, 1, 7, 9), temperature=6, humidity=81),
    reading(
        4, "Ash", datetime(2024, 1, 7, 10, 0, 0, 120000), temperature=6, humidity=81
    ),
    reading(
        5, "Birch", datetime(2024, 1, 7, 10, 0, 0, 120000), temperature=9, humidity=81
    ),
    reading(6, "ash", datetime(2024, 1, 7, 10, 30), temperature=7, humidity=81),
    reading(7, "Cedar", datetime(2024, 1, 7, 10, 45), humidity=81),
]


@pytest.fixture
def raw(spark):
    return table(spark, "raw_weather", READINGS)


@pytest.fixture
def cities(spark):
    return table(
        spark,
        "cities",
        [
            city_row(1, "Ash"),
            city_row(2, "Birch"),
            city_row(3, "Cedar"),
            city_row(4, "Dale"),
        ],
    )


def test_models_and_checks(raw, cities):
    models = build_models(build_staging(raw), cities)
    assert [model.count() for model in models] == [7, 3, 6, 6]
    assert (
        models.fact_weather.filter(
            "time_id = '9cf2b13589cf7332b6a3d41509e11fbf'"
        ).count()
        == 2
    )

    summary = check_models(models)
    assert (summary.passed, summary.failed_checks, summary.results.count()) == (
        False,
        2,
        19,
    )
    expected_failures = [
        (model, "temperature", "not_null", 1, False)
        for model in ("stg_weather", "fact_weather")
    ]
    assert_same_rows(summary.results.filter("NOT passed"), expected_failures)


def test_report_sorts_null_temperatures_first(raw, cities):
    assert collect_rows(report_from_raw(raw, cities, AS_OF)) == [
        ("Cedar", None, None, None, 1, 1),
        ("Birch", 9.0, 9.0, 9.0, 1, 2),
        ("Ash", 5.67, 6.0, 5.0, 3, 3),
    ]


def test_report_as_of_defaults_to_now(spark, cities):
    raw = table(
        spark, "raw_weather", [*READINGS, reading(8, "Dale", utc_now(), temperature=1)]
    )
    assert collect_rows(report_from_raw(raw, cities)) == [("Dale", 1.0, 1.0, 1.0, 1, 1)]


def test_freshness(spark, raw):
    freshness_df = freshness(raw, table(spark, "poll_list", []), AS_OF)
    assert collect_rows(freshness_df) == [
        ("all", None, datetime(2024, 1, 7, 10, 45), 900.0, "fresh")
    ]


def test_failure_counts_by_check_type(spark):
    tables = {
        "child": create_small_dataframe(
            spark, [(1,), (99,), (99,), (99,), (None,), (None,)], "key int"
        ),
        "parent": create_small_dataframe(spark, [(1,), (1,), (None,)], "id int"),
    }
    expected_counts = {
        NotNull("child", "key"): 2,
        Unique("child", "key"): 1,
        Relationship("child", "key", "parent", "id"): 3,
    }
    results_df = run_checks(tables, list(expected_counts)).select(
        "check_name", "failures"
    )
    assert_same_rows(
        results_df, [(check.name, count) for check, count in expected_counts.items()]
    )
    assert {
        check: check.failures(tables).count() for check in expected_counts
    } == expected_counts


def test_batched_checks_on_shared_keys_match_individual_runs(spark):
    tables = {
        "child": create_small_dataframe(
            spark,
            [(1, 2), (99, 1), (99, None), (None, 7), (2, 7)],
            "key int, other int",
        ),
        "parent": create_small_dataframe(
            spark, [(1,), (1,), (2,), (None,)], "id bigint"
        ),
        "empty": create_small_dataframe(spark, [], "id int"),
    }
    checks = [
        Relationship("child", "key", "parent", "id"),
        Relationship("child", "other", "child", "key"),
        Relationship("parent", "id", "empty", "id"),
        *[
            check_cls(model, column)
            for check_cls in (Unique, NotNull)
            for model, df in tables.items()
            for column in df.columns
        ],
    ]
    expected = [
        (check.model, check.column, check.name, check.failures(tables).count())
        for check in checks
    ]
    assert_same_rows(run_checks(tables, checks).drop("passed"), expected)
    assert_same_rows(
        run_checks(tables, [NotNull("empty", "id")]),
        [("empty", "id", "not_null", 0, True)],
    )
    assert run_checks(tables, []).isEmpty()
