"""Aggregate weather reports for known cities.

Each report pre-aggregates the readings by requested city name before joining the city ids. This gives the same
result as aggregating the fact table, even with duplicate names and ids, and avoids joining individual readings.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    floor,
    grouping,
    hour,
    least,
    lit,
    row_number,
    struct,
    trim,
    upper,
    when,
)

from skyledger.functions.calendar import calendar_attributes
from skyledger.models.staging import (
    HAS_CITY_AND_TIMESTAMP,
    call_date,
    call_time,
    is_plausible,
    build_staging,
)
from skyledger.models.star import build_city_dimension, with_city_ids
from skyledger.operators.quantiles import median, with_ranks
from skyledger.reports.totals import (
    mean_temperature,
    merge_totals,
    temperature_aggregates,
)

# The 16 compass points, clockwise from north.
COMPASS_POINTS = "N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW".split()
SPEED_BAND_KMH = 10
TOP_SPEED_BAND_KMH = 50

_MEAN_HUMIDITY = "try_divide(sum(humidity_sum), sum(humidity_count)) AS avg_humidity"


def _stage_readings(raw_df: DataFrame, measures: Collection[str]) -> DataFrame:
    return build_staging(raw_df.filter(HAS_CITY_AND_TIMESTAMP), measures)


def _join_city_ids(name_totals_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    return with_city_ids(name_totals_df, cities_df.filter("city_id IS NOT NULL"))


def _humidity_aggregates() -> list[Column]:
    return [
        F.sum("humidity").alias("humidity_sum"),
        count("humidity").alias("humidity_count"),
    ]


def daily_summary(raw_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Summarize temperature, humidity, peak wind and rain, and the most frequent description per city and day."""
    readings_df = _stage_readings(
        raw_df,
        [
            "temperature",
            "humidity",
            "wind_speed",
            "precipitation",
            "weather_description",
        ],
    )
    max_aggs = [F.max(name).alias(name) for name in ("wind_speed", "precipitation")]
    name_totals_df = readings_df.groupBy(
        "city_name", call_date(), "weather_description"
    ).agg(*temperature_aggregates(), *_humidity_aggregates(), *max_aggs)
    description_totals_df = (
        _join_city_ids(name_totals_df, cities_df)
        .groupBy("city_id", "call_date", "weather_description")
        .agg(
            *merge_totals(),
            *[F.sum(name).alias(name) for name in ("humidity_sum", "humidity_count")],
            *max_aggs,
        )
    )
    description = col("weather_description")
    frequency_sort_key = when(
        description.isNotNull(), struct(-col("readings"), description)
    )
    return (
        description_totals_df.groupBy("city_id", "call_date")
        .agg(
            *merge_totals(),
            *max_aggs,
            expr(_MEAN_HUMIDITY),
            F.min(frequency_sort_key).alias("usual"),
        )
        .select(
            "city_id",
            "call_date",
            "readings",
            "min_temp",
            "max_temp",
            mean_temperature(),
            "avg_humidity",
            col("wind_speed").alias("max_wind_speed"),
            col("precipitation").alias("max_precipitation"),
            col("usual.weather_description").alias("usual_description"),
        )
    )


def calendar_rollup(raw_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Roll up reading counts, city counts and temperatures by country, month and weekend flag, with a grand total."""
    calendar_columns = ["year", "month", "is_weekend"]
    readings_df = _stage_readings(raw_df, ["temperature"]).withColumns(
        calendar_attributes(call_time())
    )
    name_totals_df = readings_df.groupBy("city_name", *calendar_columns).agg(
        *temperature_aggregates()
    )
    id_totals_df = (
        _join_city_ids(name_totals_df, cities_df)
        .groupBy("city_id", *calendar_columns)
        .agg(*merge_totals())
    )
    grouping_sets = [
        [],
        ["country"],
        ["country", "year", "month"],
        ["country", *calendar_columns],
    ]
    metric_columns = [
        "readings",
        "city_count",
        mean_temperature(),
        "min_temp",
        "max_temp",
    ]
    return (
        id_totals_df.join(
            build_city_dimension(cities_df, raw_df).select("city_id", "country"),
            "city_id",
        )
        .groupingSets(grouping_sets, "country", *calendar_columns)
        .agg(
            (
                3 - grouping("country") - grouping("month") - grouping("is_weekend")
            ).alias("detail_level"),
            count_distinct("city_id").alias("city_count"),
            *merge_totals(),
        )
        .select("detail_level", "country", *calendar_columns, *metric_columns)
    )


def hour_of_day_profile(raw_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Compute the exact median temperature, mean temperature and mean humidity per city and hour of day."""
    histogram_df = (
        _stage_readings(raw_df, ["temperature", "humidity"])
        .groupBy("city_name", hour(call_time()).alias("hour"), "temperature")
        .agg(
            count("*").alias("readings"),
            count("temperature").alias("weight"),
            *_humidity_aggregates(),
        )
    )
    group_keys = ["city_id", "hour"]
    ranked_df = with_ranks(
        _join_city_ids(histogram_df, cities_df), group_keys, "temperature", "weight"
    )
    return ranked_df.groupBy(group_keys).agg(
        F.sum("readings").alias("readings"),
        median("temperature").alias("median_temp"),
        expr("try_divide(sum(temperature * weight), sum(weight)) AS avg_temp"),
        expr(_MEAN_HUMIDITY),
    )


def daily_extremes(
    raw_df: DataFrame, cities_df: DataFrame, top_n: int = 5
) -> DataFrame:
    """Rank each day's warmest and coldest cities by max and min plausible temperature, breaking ties by lowest id."""
    min_max_aggs = [
        F.max("warmest").alias("warmest"),
        F.min("coldest").alias("coldest"),
    ]
    readings_df = _stage_readings(raw_df, ["temperature"]).filter(
        is_plausible("temperature")
    )
    name_extremes_df = (
        readings_df.withColumns(
            {"warmest": col("temperature"), "coldest": col("temperature")}
        )
        .groupBy("city_name", call_date())
        .agg(*min_max_aggs)
    )
    id_extremes_df = (
        _join_city_ids(name_extremes_df, cities_df)
        .groupBy("call_date", "city_id")
        .agg(*min_max_aggs)
    )
    # Spark applies the row_number limit in each task before the shuffle, so no task has to process all of a day's cities.
    position = row_number().over(
        Window.partitionBy("call_date", "ranking").orderBy("score", "city_id")
    )
    return (
        id_extremes_df.unpivot(
            ["call_date", "city_id"], ["warmest", "coldest"], "ranking", "temperature"
        )
        .withColumn("score", expr("IF(ranking = 'warmest', -temperature, temperature)"))
        .select(
            "call_date", "ranking", position.alias("position"), "city_id", "temperature"
        )
        .filter(col("position") <= top_n)
    )


def wind_roses(raw_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Count readings per city, compass point and speed band, with their share of the city total."""
    direction = upper(trim("wind_direction"))
    band_lower_bound = (
        floor(least("wind_speed", lit(TOP_SPEED_BAND_KMH)) / SPEED_BAND_KMH)
        * SPEED_BAND_KMH
    )
    name_totals_df = (
        _stage_readings(raw_df, ["wind_speed", "wind_direction"])
        .filter((col("wind_speed") >= 0) & direction.isin(COMPASS_POINTS))
        .groupBy(
            "city_name",
            direction.alias("direction"),
            band_lower_bound.cast("int").alias("speed_from"),
        )
        .count()
    )
    wind_bins = _join_city_ids(name_totals_df, cities_df).groupBy(
        "city_id", "direction", "speed_from"
    )
    # Window partitions stay small: a city has at most 96 bins (16 directions x 6 speed bands).
    share = col("readings") / F.sum("readings").over(Window.partitionBy("city_id"))
    return wind_bins.agg(F.sum("count").alias("readings")).withColumn("share", share)
