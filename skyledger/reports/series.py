"""Temperature time series for each requested city name."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    when,
)

from skyledger.functions.times import (
    DAY,
    HOUR,
    count_whole_units,
    interval_literal,
    start_of_hour,
)
from skyledger.models.staging import (
    HAS_CITY_AND_TIMESTAMP,
    call_time,
    is_plausible,
    build_staging,
)
from skyledger.operators.joins import salted_join
from skyledger.operators.time_series import trailing_statistics, with_nearest_earlier
from skyledger.session import shuffle_partitions

_HOURS_PER_BLOCK = 4096


def rolling_temperature(
    raw_df: DataFrame, window_duration: timedelta = DAY
) -> DataFrame:
    """Compute each city's temperature statistics over the trailing ``window_duration`` ending at each reading."""
    valid_df = raw_df.filter(HAS_CITY_AND_TIMESTAMP)
    readings_df = build_staging(valid_df, ["temperature"])
    stats_df = trailing_statistics(
        readings_df, ["city_name"], "api_call_timestamp", "temperature", window_duration
    )
    return salted_join(
        valid_df, stats_df, ["city_name", "api_call_timestamp"]
    ).selectExpr(
        "id",
        "city_name",
        "api_call_timestamp",
        "`rows` AS readings",
        "try_divide(sum, count) AS avg_temp",
        "min AS min_temp",
        "max AS max_temp",
    )


def change_since_yesterday(
    raw_df: DataFrame, tolerance: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compare each temperature with the same city's reading closest to 24 hours earlier, within ``tolerance``."""
    readings_df = build_staging(
        raw_df.filter(HAS_CITY_AND_TIMESTAMP), ["temperature"]
    ).filter("temperature IS NOT NULL")
    matched_df = with_nearest_earlier(
        readings_df.drop("ingestion_timestamp"),
        ["city_name"],
        "api_call_timestamp",
        "id",
        DAY,
        tolerance,
    )
    return matched_df.selectExpr(
        "id",
        "temperature",
        "match.id AS previous_id",
        "match.temperature AS previous_temperature",
        "temperature - match.temperature AS temperature_change",
    )


def hourly_temperatures(raw_df: DataFrame) -> DataFrame:
    """Return the count (``readings``) and mean of plausible temperatures per city name and ``call_hour``."""
    readings_df = build_staging(
        raw_df.filter(HAS_CITY_AND_TIMESTAMP), ["temperature"]
    ).filter(is_plausible("temperature"))
    hourly_groups = readings_df.groupBy(
        "city_name", start_of_hour(call_time()).alias("call_hour")
    )
    return hourly_groups.agg(
        count("*").alias("readings"), avg("temperature").alias("temperature")
    )


def fill_hourly_gaps(hourly_df: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Add rows for the missing hours in each city's series and label every row with its ``origin``.

    Gaps of up to ``max_gap_hours`` are linearly interpolated and marked ``filled``. Longer gaps stay null and are
    marked ``missing``. The window processes one row per city name and hour, regardless of the number of readings.
    Long gaps are split into blocks across tasks, because one bad timestamp can create a gap of centuries.
    """
    city_window = Window.partitionBy("city_name").orderBy("call_hour")
    hour, temperature, hour_offset, hours_to_next = map(
        col, ("call_hour", "temperature", "step", "steps")
    )
    is_observed = hour_offset == 0
    can_interpolate = hours_to_next <= max_gap_hours + 1
    intervals_df = hourly_df.withColumns(
        {
            "steps": coalesce(
                count_whole_units(HOUR, lead(hour).over(city_window) - hour), lit(1)
            ),
            "rise": lead(temperature).over(city_window) - temperature,
        }
    )
    blocks_df = intervals_df.withColumn(
        "block", explode(expr(f"sequence(0, int(steps) - 1, {_HOURS_PER_BLOCK})"))
    )
    # Set the partition count explicitly, or AQE would coalesce partitions based on their size before the explode below.
    repartitioned_df = blocks_df.repartition(
        shuffle_partitions(hourly_df.sparkSession), "city_name", "call_hour", "block"
    )
    offsets_in_block = expr(
        f"sequence(block, least(block + {_HOURS_PER_BLOCK}, int(steps)) - 1)"
    )
    return repartitioned_df.withColumn("step", explode(offsets_in_block)).select(
        "city_name",
        (hour + hour_offset * interval_literal(HOUR)).alias("call_hour"),
        when(is_observed, col("readings")).otherwise(0).alias("readings"),
        when(is_observed, temperature)
        .when(can_interpolate, temperature + col("rise") * hour_offset / hours_to_next)
        .alias("temperature"),
        when(is_observed, "observed")
        .when(can_interpolate, "filled")
        .otherwise("missing")
        .alias("origin"),
    )
