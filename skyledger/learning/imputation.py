"""Imputation of feels-like temperatures missing from API responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from skyledger.functions.times import timestamp_literal
from skyledger.learning.regression import fit
from skyledger.models.staging import call_time, is_plausible, build_staging
from skyledger.session import checkpoint

# Wind chill grows sublinearly with wind speed. Humidity acts through vapour pressure (Magnus formula, in hPa).
FEATURES = {
    "temperature": "temperature",
    "humidity": "humidity",
    "wind": "wind_speed",
    "wind_root": "sqrt(wind_speed)",
    "wind_chill": "temperature * sqrt(wind_speed)",
    "vapour_pressure": "humidity / 100 * 6.105 * exp(17.27 * temperature / (237.7 + temperature))",
}


def estimate_feels_like(raw: DataFrame, test_from: datetime) -> DataFrame:
    """Train on data before ``test_from`` and predict ``feels_like`` where temperature, humidity and wind are plausible."""
    input_cols = ["temperature", "humidity", "wind_speed"]
    valid_readings = build_staging(
        raw.filter(call_time().isNotNull()), [*input_cols, "feels_like"]
    ).filter(is_plausible(*input_cols))
    is_test = (call_time() >= timestamp_literal(test_from)).alias("is_test")
    observed = when(is_plausible("feels_like"), col("feels_like")).alias("observed")
    readings = checkpoint(valid_readings.select("id", is_test, observed, *input_cols))
    model = fit(
        readings.filter("observed IS NOT NULL AND NOT is_test"),
        FEATURES,
        "observed - temperature",
    )
    return readings.select(
        "id",
        "is_test",
        "observed",
        (col("temperature") + model.prediction()).alias("predicted"),
    )
