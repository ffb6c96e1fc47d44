"""Ingestion lag metrics and stuck feed detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from skyledger.functions.times import MICROSECOND, count_whole_units, interval_literal
from skyledger.models.staging import HAS_CITY_AND_TIMESTAMP, call_time, build_staging
from skyledger.monitoring.coverage import MAX_AGE
from skyledger.operators.quantiles import percentile, with_ranks
from skyledger.operators.runs import find_runs

_CHANGING_MEASURES = ["temperature", "humidity", "pressure", "wind_speed"]


def lag_by_source_and_day(
    raw_df: DataFrame, late_threshold: timedelta = MAX_AGE
) -> DataFrame:
    """Compute exact percentiles of call-to-ingestion lag in microseconds, per source and ingestion date."""
    ingested_at = col("ingestion_timestamp")
    group_cols = ["source", "ingestion_date"]
    lag = count_whole_units(MICROSECOND, ingested_at - call_time())
    valid_df = raw_df.filter(ingested_at.isNotNull() & call_time().isNotNull())
    histogram_df = valid_df.groupBy(
        "source", ingested_at.cast("date").alias("ingestion_date"), lag.alias("lag")
    ).count()
    late_count = when(
        col("lag") >= late_threshold // MICROSECOND, col("count")
    ).otherwise(0)
    return (
        with_ranks(histogram_df, group_cols, "lag", "count")
        .groupBy(group_cols)
        .agg(
            F.sum("count").alias("readings"),
            F.sum(late_count).alias("late_readings"),
            percentile("lag", 50).alias("median_lag_us"),
            percentile("lag", 95).alias("p95_lag_us"),
            F.max("lag").alias("max_lag_us"),
        )
    )


def stuck_feeds(
    raw_df: DataFrame, min_duration: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Find runs of readings per city in which all four measures are unchanged for at least ``min_duration``.

    A reading with a missing measure is ignored, so it neither extends nor breaks a run.
    """
    readings_df = (
        build_staging(raw_df.filter(HAS_CITY_AND_TIMESTAMP), _CHANGING_MEASURES)
        .dropna(subset=_CHANGING_MEASURES)
        .select(
            "city_name",
            call_time().alias("time"),
            "id",
            struct(_CHANGING_MEASURES).alias("measures"),
        )
    )
    runs_df = find_runs(
        readings_df,
        keys=["city_name"],
        order=["time", "id"],
        continues=lambda previous, current: previous["measures"] == current["measures"],
        keep=col("last.time") >= col("first.time") + interval_literal(min_duration),
    )
    return runs_df.selectExpr(
        "first.id AS first_id",
        "city_name",
        "first.time AS first_call",
        "last.time AS last_call",
        "length AS readings",
        "first.measures.temperature AS temperature",
    )
