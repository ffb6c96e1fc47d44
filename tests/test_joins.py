"""Tests that salted joins match regular joins and distribute skewed keys without adaptive query execution."""

import pytest
from pyspark.sql.functions import spark_partition_id

from skyledger.operators import joins
from skyledger.operators.joins import (
    MAX_BROADCAST_SETTING,
    broadcast_or_salted_join,
    salted_join,
)
from skyledger.session import create_small_dataframe
from tests.comparison import assert_same_rows, get_physical_plan
from tests.rows import session_settings

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(autouse=True)
def few_rows_count_as_many(monkeypatch):
    monkeypatch.setattr(joins, "MAX_ROWS_UNSALTED", 0)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_handles_duplicate_unmatched_and_null_skewed_keys(spark, how):
    name_expr = "CASE id % 4 WHEN 0 THEN 'twice' WHEN 1 THEN 'unlisted' WHEN 2 THEN NULL ELSE string(id % 100) END"
    skewed_df = spark.range(12_000, numPartitions=7).selectExpr(
        "id", f"{name_expr} AS name", "0 AS day"
    )
    lookup_rows = [
        ("twice", 0, 1),
        ("twice", 0, 1),
        ("twice", 1, 2),
        (None, 0, 3),
        ("7", 0, 4),
        ("unused", 0, 5),
    ]
    lookup_df = create_small_dataframe(
        spark, lookup_rows, "name string, day int, value int"
    )
    joined_df = salted_join(skewed_df, lookup_df, ["name", "day"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, ["name", "day"], how))


@pytest.mark.parametrize(
    ("partitions", "other"), [(32, "0"), (1, "id")], ids=["copies", "one partition"]
)
def test_skewed_key_is_distributed_across_partitions(spark, partitions, other):
    skewed_df = spark.range(60_000, numPartitions=partitions).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", f"{other} AS other"
    )
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined_df = salted_join(skewed_df, spark.range(60_000).toDF("key"), ["key"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 7_500


@pytest.mark.parametrize("count", [0, 20_000])
def test_skips_salting_without_skewed_keys(spark, count):
    joined_df = salted_join(spark.range(count), spark.range(5), ["id"])
    assert "_salt" not in get_physical_plan(joined_df) and joined_df.count() == min(
        count, 5
    )


@pytest.mark.parametrize(("count", "is_broadcast"), [(10, True), (1_000, False)])
def test_broadcast_decision_skips_scan_when_row_count_is_known(
    spark, count, is_broadcast
):
    unreadable_df = spark.range(count).filter("assert_true(id < 0) IS NULL")
    with session_settings(spark, {MAX_BROADCAST_SETTING: "1000"}):
        joined_df = broadcast_or_salted_join(
            spark.range(5), unreadable_df, ["id"], table_rows=count
        )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
