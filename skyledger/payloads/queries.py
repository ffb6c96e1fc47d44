"""Entry points that run the payload jobs on the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.models.staging import PAYLOAD_COLUMN
from skyledger.operators.containment import search
from skyledger.payloads import audits, backfill, drift
from skyledger.sources.tables import Inputs, read_for_parsing

# Thunder, full cloud cover with a westerly wind, an explicit null temperature, and a level 4 alert.
DEFAULT_PROBES = {
    1: {"current": {"weather_descriptions": ["Thunder"]}},
    2: {"current": {"cloudcover": 100, "wind_dir": "W"}},
    3: {"current": {"temperature": None}},
    4: {"alerts": [{"level": 4}]},
}


def payload_search(
    spark: SparkSession,
    inputs: Inputs,
    probes: Mapping[int, Mapping[str, Any]] = DEFAULT_PROBES,
) -> DataFrame:
    """Return the raw rows whose payload contains a probe, once per matching probe."""
    matches = search(
        read_for_parsing(spark, inputs, "raw_weather"), PAYLOAD_COLUMN, probes
    )
    return matches.select("probe", "id", "city_name", "api_call_timestamp")


def staging_cast_failures(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return every malformed number that would fail strict staging."""
    return audits.malformed_numbers(read_for_parsing(spark, inputs, "raw_weather"))


def envelope_metadata_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report raw columns that do not match the payload's metadata or could be restored from it."""
    return audits.metadata_problems(read_for_parsing(spark, inputs, "raw_weather"))


def payload_field_backfill(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Backfill the fields that staging does not extract, over the full history."""
    return backfill.extra_fields(read_for_parsing(spark, inputs, "raw_weather"))


def payload_schema_drift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the fields and types the service has sent, and when each was first and last seen."""
    return drift.schema_drift(read_for_parsing(spark, inputs, "raw_weather"))
