"""Three-hour-ahead forecasts, each using one global model for all cities.

Readings are aggregated to one row per city and hour, so window partitions are bounded by the hours of history. An
example is a target hour with observations both then and three hours earlier, at the forecast origin. To avoid
leakage, features use only data up to the origin, and the model trains only on examples before ``test_from``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    expr,
    hour,
    last,
    radians,
    sin,
    when,
)

from skyledger.functions.times import (
    HOUR,
    timestamp_literal,
    time_bucket_index,
    start_of_hour,
)
from skyledger.learning.regression import fit
from skyledger.models.staging import (
    HAS_CITY_AND_TIMESTAMP,
    call_time,
    is_plausible,
    build_staging,
)
from skyledger.session import checkpoint

LEAD_HOURS = 3

# A change of more than this many degrees from the preceding hours is more likely a faulty reading than real weather.
_SPIKE_THRESHOLD = 8

TEMPERATURE_FEATURES = {
    "sun_sine": "sin(day_angle + radians(longitude))",
    "sun_cosine": "cos(day_angle + radians(longitude))",
    "usual_change": "usual_sine * sin(day_angle) + usual_cosine * cos(day_angle)",
    "below_day_mean": "day_mean - earlier_value",
    "step": "earlier_value - hours_before",
    "spike": f"IF(abs(earlier_value - hours_before) > {_SPIKE_THRESHOLD}, earlier_value - hours_before, 0)",
}

# Measures are centred on typical values, so filling nulls with zero imputes typical weather.
RAIN_FEATURES = {
    "wet": "wet_before",
    "amount": "log1p(precipitation)",
    "humidity": "humidity - 70",
    "pressure": "pressure - 1013",
    "cloud_cover": "cloud_cover - 50",
    "pressure_tendency": "pressure - pressure_before",
}


def forecast_temperature(raw: DataFrame, test_from: datetime) -> DataFrame:
    """Return the predicted and actual hourly temperature for each example at or after ``test_from``.

    The model predicts the temperature change, mainly from the sun's position over the city and the city's
    historical change at that time of day.
    """
    readings = build_staging(
        raw.filter(HAS_CITY_AND_TIMESTAMP), ["temperature", "longitude"]
    ).filter(is_plausible("temperature"))
    longitude = expr("min(longitude) FILTER (WHERE abs(longitude) <= 180) AS longitude")
    hourly_features = _aggregate_hourly(
        readings, avg("temperature").alias("actual"), longitude
    ).withColumns(
        {
            "earlier_value": _trailing_aggregate(avg("actual")),
            "hours_before": _trailing_aggregate(avg("actual"), hours=3, skip=1),
            "day_mean": _trailing_aggregate(avg("actual"), hours=24),
            "longitude": _trailing_aggregate(
                last("longitude", ignorenulls=True), hours=None
            ),
            "day_angle": radians(hour("target_hour") * 15),
        }
    )
    change = expr(
        f"IF(abs(actual - earlier_value) <= {_SPIKE_THRESHOLD}, actual - earlier_value, NULL)"
    )

    def estimate_fourier_coefficient(basis: Column) -> Column:
        # Add 12 hours of zero-valued pseudo-observations to shrink estimates from short histories towards zero.
        return (
            2
            * _trailing_aggregate(F.sum(change * basis), hours=None)
            / (_trailing_aggregate(count(change), hours=None) + 12)
        )

    with_seasonality = hourly_features.withColumns(
        {
            "usual_sine": estimate_fourier_coefficient(sin("day_angle")),
            "usual_cosine": estimate_fourier_coefficient(cos("day_angle")),
        }
    )
    training, test = _train_test_split(
        with_seasonality.filter("earlier_value IS NOT NULL"), test_from
    )
    predicted = (
        col("earlier_value")
        + fit(training, TEMPERATURE_FEATURES, "actual - earlier_value").prediction()
    )
    return test.select(
        "city_name",
        "target_hour",
        "earlier_value",
        "actual",
        predicted.alias("predicted"),
    )


def forecast_rain(raw: DataFrame, test_from: datetime) -> DataFrame:
    """Return the predicted precipitation probability and actual outcome for each example at or after ``test_from``."""
    atmospheric_cols = ["humidity", "pressure", "cloud_cover"]
    readings = build_staging(
        raw.filter(HAS_CITY_AND_TIMESTAMP), ["precipitation", *atmospheric_cols]
    ).filter("precipitation >= 0")
    means = [
        avg(when(is_plausible(name), col(name))).alias(name)
        for name in atmospheric_cols
    ]
    hourly_features = _aggregate_hourly(
        readings, F.max("precipitation").alias("precipitation"), *means
    ).withColumns(
        {
            "wet": col("precipitation") > 0,
            "wet_before": _trailing_aggregate(F.max("precipitation")) > 0,
            "pressure_before": _trailing_aggregate(avg("pressure"), hours=3, skip=1),
            **{
                name: _trailing_aggregate(F.max(name))
                for name in ("precipitation", *atmospheric_cols)
            },
        }
    )
    training, test = _train_test_split(
        hourly_features.filter("wet_before IS NOT NULL"), test_from
    )
    probability = fit(training, RAIN_FEATURES, "wet", logistic=True).prediction()
    return test.select(
        "city_name",
        "target_hour",
        "wet_before",
        "wet",
        probability.alias("probability"),
    )


def _aggregate_hourly(readings: DataFrame, *aggregates: Column) -> DataFrame:
    hourly = readings.groupBy(
        "city_name", start_of_hour(call_time()).alias("target_hour")
    ).agg(*aggregates)
    return hourly.withColumn("hour_no", time_bucket_index(col("target_hour"), HOUR))


def _trailing_aggregate(
    aggregate: Column, hours: int | None = 1, skip: int = 0
) -> Column:
    """Aggregate per city over a window of ``hours`` (None: unbounded) ending ``skip`` hours before the forecast origin."""
    frame_end = -LEAD_HOURS - skip
    frame_start = Window.unboundedPreceding if hours is None else frame_end - hours + 1
    return aggregate.over(
        Window.partitionBy("city_name")
        .orderBy("hour_no")
        .rangeBetween(frame_start, frame_end)
    )


def _train_test_split(
    examples: DataFrame, test_from: datetime
) -> tuple[DataFrame, DataFrame]:
    examples = checkpoint(examples)
    is_test = col("target_hour") >= timestamp_literal(test_from)
    return examples.filter(~is_test), examples.filter(is_test)
