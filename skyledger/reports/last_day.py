"""The 24-hour temperature report: each city's average, maximum and minimum temperature, warmest first."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.functions.numbers import round_as_decimal
from skyledger.functions.times import DAY, interval_literal, timestamp_literal, utc_now
from skyledger.models import star
from skyledger.models.staging import call_time, build_staging
from skyledger.operators.grouping import with_group_aggregates
from skyledger.operators.joins import salted_join
from skyledger.operators.ordered import number_rows
from skyledger.reports.totals import (
    mean_temperature,
    merge_totals,
    temperature_aggregates,
)


def report_from_raw(
    raw_df: DataFrame, cities_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Build the report from raw data, parsing only payloads in the reporting period. ``as_of`` defaults to now."""
    recent_df = build_staging(
        raw_df.filter(call_time() >= _period_start(as_of)), ["temperature"]
    )
    name_totals_df = recent_df.groupBy("city_name").agg(*temperature_aggregates())
    id_totals_df = (
        star.with_city_ids(name_totals_df, cities_df)
        .groupBy("city_id")
        .agg(*merge_totals())
    )
    return _rank_cities(id_totals_df, star.build_city_dimension(cities_df, raw_df))


def report_from_marts(
    dim_cities_df: DataFrame,
    dim_time_df: DataFrame,
    fact_df: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the report from the published marts, pruning partitions outside the period. ``as_of`` defaults to now."""
    start_time = _period_start(as_of)
    partition_filter = col("call_date") >= start_time.cast("date")
    time_ids_df = dim_time_df.filter(
        partition_filter & (col("timestamp") >= start_time)
    ).select("time_id")
    id_totals_df = (
        salted_join(fact_df.filter(partition_filter), time_ids_df, ["time_id"])
        .groupBy("city_id")
        .agg(*temperature_aggregates())
    )
    return _rank_cities(id_totals_df, dim_cities_df)


def _period_start(as_of: datetime | None) -> Column:
    """Return ``as_of`` minus 24 hours. The period has no upper bound, so readings after ``as_of`` are included."""
    return timestamp_literal(as_of or utc_now()) - interval_literal(DAY)


def _rank_cities(id_totals_df: DataFrame, dim_cities_df: DataFrame) -> DataFrame:
    """Merge totals by city name and rank by descending average temperature, nulls first. Ties share a rank."""
    avg_temp = round_as_decimal(mean_temperature(), 2).alias("avg_temp_24h")
    name_totals_df = (
        id_totals_df.join(dim_cities_df, "city_id")
        .groupBy("city_name")
        .agg(*merge_totals())
    )
    city_stats_df = name_totals_df.select(
        "city_name", avg_temp, "max_temp", "min_temp", "readings"
    )
    numbered_df, _ = number_rows(
        city_stats_df.withColumn("coldness", -col("avg_temp_24h")),
        ["coldness", "city_name"],
        "place",
    )
    ranked_df = with_group_aggregates(
        numbered_df, ["coldness"], position=F.min("place")
    )
    return ranked_df.orderBy("place").drop("coldness", "place")
