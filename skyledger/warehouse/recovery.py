"""Recover readings dropped from the fact table, using the call timestamp and city names in their payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, isnull, posexplode, when

from skyledger.functions.keys import fact_key
from skyledger.functions.times import parse_iso
from skyledger.ingest.batches import ENVELOPE_FIELDS
from skyledger.models.staging import FIELDS, PAYLOAD_COLUMN, call_time
from skyledger.models.star import FACT_MEASURES
from skyledger.operators.grouping import first_per_key
from skyledger.operators.joins import broadcast_or_salted_join
from skyledger.operators.json_fields import STRING, Field, extract_fields
from skyledger.session import materialize
from skyledger.warehouse.catalog import TableSpec, Warehouse
from skyledger.warehouse.marts import (
    CITY_LIST,
    FACT_WEATHER,
    readings_missing_from_rebuild,
    merge_increment,
    lock_marts,
)
from skyledger.warehouse.raw import NATURAL_KEY, raw_history

# Increment number for recovered facts, distinct from those used by rebuilds and streams.
RECOVERY_INCREMENT_NO = -1

DROPPED_READINGS = TableSpec(
    "staging",
    "dropped_readings",
    "id bigint, known_name string, call_time timestamp_ntz, status string, facts_added bigint, weather_id string",
)

_RECOVERY_FIELDS = {
    "stated_time": ENVELOPE_FIELDS["api_call_timestamp"],
    "stated_name": ENVELOPE_FIELDS["city_name"],
    "answered_name": Field("location.name", STRING),
}


def recover_readings(warehouse: Warehouse) -> DataFrame:
    """Merge the recoverable readings into the marts, and store and return the outcome for every dropped row.

    Raw rows are not modified. The facts are written as one increment, so the job is idempotent.
    """
    cities = warehouse.table(CITY_LIST).read()
    outcomes = warehouse.table(DROPPED_READINGS)
    repaired = materialize(repair_dropped(raw_history(warehouse).read(), cities))
    is_recovered = col("status") == "recovered"
    with lock_marts(warehouse):
        merge_increment(
            warehouse,
            readings_missing_from_rebuild(warehouse, repaired.filter(is_recovered)),
            cities,
            RECOVERY_INCREMENT_NO,
        )
    outcome_columns = {
        "known_name": col("city_name"),
        "call_time": call_time(),
        "facts_added": when(is_recovered, col("listings")).otherwise(0),
        "weather_id": when(is_recovered, fact_key(col("id"), call_time())),
    }
    outcomes.replace(repaired.withColumns(outcome_columns))
    return outcomes.read()


def repair_dropped(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Stage the raw rows that produce no fact, repairing their city name and call timestamp.

    The name is the first to match the city list among the requested name, the metadata name and the API response
    name; ``listings`` counts its matches. A missing timestamp comes from the metadata. ``status`` is ``no_time`` or
    ``no_city`` if either is still null, ``duplicate`` if a row with facts or an earlier dropped row has the same
    natural key, and otherwise ``recovered``.
    """
    city_counts = materialize(
        cities.groupBy("city_name").agg(count("*").alias("listings"))
    )
    dropped = broadcast_or_salted_join(raw, city_counts, ["city_name"], "left").filter(
        isnull("listings") | call_time().isNull()
    )
    parsed = extract_fields(
        dropped,
        PAYLOAD_COLUMN,
        _RECOVERY_FIELDS | {name: FIELDS[name] for name in FACT_MEASURES},
    )
    repaired_time = coalesce(call_time(), parse_iso(col("stated_time"))).alias(
        "api_call_timestamp"
    )
    candidate_names = array("city_name", "stated_name", "answered_name").alias("names")
    staged = materialize(
        parsed.select(
            "id", repaired_time, candidate_names, "ingestion_timestamp", *FACT_MEASURES
        )
    )

    candidates = staged.select(
        "id", "api_call_timestamp", posexplode("names").alias("turn", "city_name")
    )
    matched = materialize(
        first_per_key(
            broadcast_or_salted_join(candidates, city_counts, ["city_name"]),
            ["id"],
            ["turn"],
        )
    )
    deduplicated = matched.groupBy(NATURAL_KEY).agg(F.min("id").alias("id"))
    new_readings = deduplicated.join(
        raw.select(NATURAL_KEY).distinct(), NATURAL_KEY, "left_anti"
    )
    status = (
        when(call_time().isNull(), "no_time")
        .when(isnull("city_name"), "no_city")
        .when(isnull("unseen"), "duplicate")
        .otherwise("recovered")
    )
    return (
        staged.join(matched.select("id", "city_name", "listings"), "id", "left")
        .join(new_readings.selectExpr("id", "true AS unseen"), "id", "left")
        .withColumn("status", status)
        .drop("names", "unseen")
    )


def exclude_recovered_facts(fact: DataFrame) -> DataFrame:
    """Filter out the facts added by recovery. A release contains none, so it is returned unchanged."""
    return (
        fact.filter(col(FACT_WEATHER.version) != RECOVERY_INCREMENT_NO)
        if FACT_WEATHER.version in fact.columns
        else fact
    )
