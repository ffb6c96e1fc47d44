"""Tests that tasks buffering rows in memory receive a bounded row count, regardless of compression ratio."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from skyledger.monitoring.readings import stuck_feeds
from skyledger.operators import ordered, runs
from skyledger.operators.grouping import find_duplicate_keys
from skyledger.reports.series import rolling_temperature
from tests.comparison import assert_same_rows, collect_rows, count_shuffled_rows
from tests.rows import time_at, reading, session_settings, table

ROWS_PER_TASK = 500


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with session_settings(spark, {"spark.skyledger.rowsPerTask": str(ROWS_PER_TASK)}):
        yield


def test_find_duplicate_keys_bounds_task_size(spark):
    duplicates_df = find_duplicate_keys(
        spark.range(20_000).selectExpr("id div 2 AS key"), ["key"]
    )
    assert_same_rows(duplicates_df, [(key, 2) for key in range(10_000)])
    partition_sizes_df = duplicates_df.groupBy(spark_partition_id()).agg(
        F.sum("occurrences")
    )
    assert max(size for _, size in collect_rows(partition_sizes_df)) < 2 * ROWS_PER_TASK


def test_skewed_key_is_aggregated_before_shuffle(spark):
    skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
        "IF(id < 100, nullif(id % 99, 1), -1) AS key"
    )
    assert_same_rows(find_duplicate_keys(skewed_df, ["key"]), [(-1, 49_900), (0, 2)])
    assert count_shuffled_rows(find_duplicate_keys(skewed_df, ["key"])) < 200


def record_chunk_sizes(monkeypatch, module):
    """Spy on the module's `one_task_per_chunk` and return a list that collects the row count of each windowed chunk."""
    sizes, original = [], module.one_task_per_chunk

    def spy(chunked_df, *args):
        sizes.extend(
            size for _, size in collect_rows(chunked_df.groupBy(ordered.CHUNK).count())
        )
        return original(chunked_df, *args)

    monkeypatch.setattr(module, "one_task_per_chunk", spy)
    return sizes


def test_stuck_feeds_bounds_chunk_size_for_long_runs(spark, monkeypatch):
    sizes = record_chunk_sizes(monkeypatch, runs)
    constant_measures = {"humidity": 1, "pressure": 2, "wind_speed": 3}
    readings = [
        reading(
            n, "Ash", time_at(minutes=n), temperature=n // 9_900, **constant_measures
        )
        for n in range(10_000)
    ]
    stuck_df = stuck_feeds(table(spark, "raw_weather", readings))
    assert_same_rows(
        stuck_df, [(0, "Ash", time_at(), time_at(minutes=9_899), 9_900, 0.0)]
    )
    assert max(sizes) < 2 * ROWS_PER_TASK


def test_rolling_temperature_bounds_chunk_size(spark, monkeypatch):
    sizes = record_chunk_sizes(monkeypatch, ordered)
    expected = []
    readings = [
        reading(n, "Ash", time_at(minutes=n), temperature=n) for n in range(5_000)
    ]
    for n in range(5_000):
        window_start = max(n - 24 * 60, 0)
        expected.append(
            (
                n,
                "Ash",
                time_at(minutes=n),
                n - window_start + 1,
                (window_start + n) / 2,
                float(window_start),
                float(n),
            )
        )
    assert_same_rows(
        rolling_temperature(table(spark, "raw_weather", readings)), expected
    )
    assert max(sizes) < 2 * ROWS_PER_TASK
