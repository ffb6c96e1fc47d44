"""Cardinality growth and heavy hitter estimates based on fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from skyledger.models.staging import call_date, call_time
from skyledger.warehouse.catalog import TableSpec

DAILY_SKETCHES = TableSpec(
    "analytics",
    "daily_sketches",
    "call_date date, readings bigint, names binary, instants binary",
)

# 2^14 HyperLogLog registers take 16 KB and give a standard error of 0.8 percent.
_HLL_PRECISION = 14
# Upper bound on the number of sketches in the final merge stage.
_SKETCH_MERGE_PARTITIONS = 256


def daily_sketches(raw_df: DataFrame) -> DataFrame:
    """Return the reading count and mergeable HyperLogLog sketches of city names and timestamps per call date."""

    def build_sketch(column: str, alias: str) -> Column:
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _HLL_PRECISION
        ).alias(alias)

    grouped_by_date = raw_df.filter(call_time().isNotNull()).groupBy(call_date())
    return grouped_by_date.agg(
        count("*").alias("readings"),
        build_sketch("city_name", "names"),
        build_sketch("api_call_timestamp", "instants"),
    )


def dimension_growth(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct city names and timestamps. The window has only one row per day."""
    running_window = Window.orderBy("call_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sketch_cols = ("names", "instants")
    return sketches_df.select(
        "call_date",
        "readings",
        *[hll_sketch_estimate(name).alias(f"day_{name}") for name in sketch_cols],
        *[
            hll_sketch_estimate(hll_union_agg(name).over(running_window)).alias(
                f"{name}_so_far"
            )
            for name in sketch_cols
        ],
    )


def find_heavy_hitter_cities(raw_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every city name with more than ``min_share`` of the readings, and none with less than half of that.

    A single pass builds a frequent-items sketch per task, which avoids shuffling the names; the sketches are then
    merged in two stages. A sketch of k names overcounts by at most 2.7 / k of the rows, which here is under a
    tenth of ``min_share``.
    """
    max_items_tracked = math.ceil(30 / min_share)
    top_k = math.ceil(2 / min_share)
    sketches_df = (
        raw_df.filter("city_name IS NOT NULL")
        .withColumn("merger", pmod(spark_partition_id(), _SKETCH_MERGE_PARTITIONS))
        .groupBy("merger")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(city_name, {max_items_tracked}) AS sketch"),
        )
    )
    return (
        # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
        sketches_df.groupBy(lit(True))
        .agg(
            F.sum("rows").alias("total"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr("total", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(col("count") > 0.75 * min_share * col("total"))
        .selectExpr("item AS city_name", "count AS estimated_readings")
    )
