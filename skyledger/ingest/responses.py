"""Validate API responses and convert the valid ones into documents.

A response may land more than once. Rows with the same ``arrival_seq`` are duplicates and are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, expr, regexp_replace, size, when

from skyledger.functions.json_text import (
    insert_before_last_brace_sql,
    has_key,
    is_object_sql,
    parse_object_sql,
    top_level_keys,
    drop_key,
)
from skyledger.functions.times import iso_text
from skyledger.models.staging import FIELDS
from skyledger.operators.json_fields import TEXT, TEXT_ARRAY, Field, extract_fields

METADATA = "_metadata"
CALL_COLUMNS = ("arrival_seq", "city_name", "called_at", "status_code")

_ACCESS_KEY = r"(access_key=)[^&\s]*"


def is_http_error(status_code: Column) -> Column:
    """Return whether the status code is a client (4xx) or server (5xx) error."""
    return status_code.between(400, 599)


def reject_reason() -> Column:
    """Return the rejection reason (``transport``, ``http``, ``unparsable`` or ``api_error``), or null if valid.

    The API reports some errors, such as an exceeded quota, in an ``error`` field with status 200.
    """
    return (
        when(expr("transport_error IS NOT NULL OR status_code IS NULL"), "transport")
        .when(is_http_error(col("status_code")), "http")
        .when(~expr(is_object_sql("body")), "unparsable")
        .when(has_key(col("body"), "error"), "api_error")
    )


def accepted(responses: DataFrame) -> DataFrame:
    """Return the valid responses, including duplicates."""
    return responses.filter(reject_reason().isNull())


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return one row per call, replacing the body with a rejection ``reason`` and a ``detail`` that is safe to store."""
    reason = col("reason")
    detail = when(
        reason == "transport", regexp_replace("transport_error", _ACCESS_KEY, "$1***")
    ).when(
        reason == "api_error",
        expr(parse_object_sql("body", ["error: struct<info: string>"]))["error"][
            "info"
        ],
    )
    classified = responses.withColumn("reason", reject_reason())
    return classified.select(*CALL_COLUMNS, reason, detail.alias("detail")).distinct()


def with_document(valid_responses: DataFrame) -> DataFrame:
    """Convert ``body`` to ``document_json``, with ``_metadata`` set to the requested city, call time and status.

    The metadata is spliced into the JSON string, so fields that are not yet used are preserved exactly as sent.
    Also adds ``call_time_text`` (the formatted call time) and ``top_level_keys`` (the document's top-level key count).
    """
    metadata_sql = (
        "to_json(named_struct('city_name', city_name, 'api_call_timestamp', call_time_text,"
        " 'ingestion_timestamp', call_time_text, 'status_code', status_code))"
    )
    metadata_field_sql = (
        f"""concat(IF(top_level_keys > 1, ',', ''), '"{METADATA}":', {metadata_sql})"""
    )
    return (
        valid_responses.withColumn("call_time_text", iso_text(col("called_at")))
        .withColumn("body", drop_key(col("body"), METADATA))
        .withColumn(
            "top_level_keys", size(array_distinct(top_level_keys(col("body")))) + 1
        )
        .withColumn(
            "document_json",
            expr(insert_before_last_brace_sql("body", metadata_field_sql)),
        )
        .drop("body")
    )


def documents(responses: DataFrame) -> DataFrame:
    """Build one document with call metadata per valid response, ready for loading."""
    enriched = with_document(
        accepted(responses).select(*CALL_COLUMNS, "body").distinct()
    )
    return enriched.select(
        "arrival_seq",
        "city_name",
        "call_time_text",
        "status_code",
        "top_level_keys",
        "document_json",
    )


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Extract location, temperature, humidity and description (``N/A`` if none is listed) from each valid response."""
    fields = {
        "location_name": Field("location.name", TEXT),
        "temperature": FIELDS["temperature"],
        "humidity": FIELDS["humidity"],
        "description": FIELDS["weather_description"],
    }
    return (
        extract_fields(
            accepted(responses),
            "body",
            {**fields, "listed": Field(fields["description"].path, TEXT_ARRAY)},
        )
        .withColumn(
            "description", when(size("listed") > 0, col("description")).otherwise("N/A")
        )
        .select("arrival_seq", "city_name", *fields)
        .distinct()
    )
