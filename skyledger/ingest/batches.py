"""Loader for queued document batches, with all-or-nothing batch validation and first-write-wins deduplication."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, when

from skyledger.functions.times import timestamp_literal, parse_iso, utc_now
from skyledger.ingest.responses import METADATA
from skyledger.models.staging import call_date
from skyledger.operators.joins import broadcast_or_salted_join
from skyledger.operators.json_fields import STRING, Field, extract_fields
from skyledger.session import checkpoint, run_concurrently, materialize
from skyledger.warehouse.catalog import TableSpec, Warehouse
from skyledger.warehouse.raw import append_unseen, bootstrap, exceeds_max_length

log = logging.getLogger(__name__)

# Document metadata fields that become columns in the raw table.
TIMESTAMP_FIELDS = ("api_call_timestamp", "ingestion_timestamp")
ENVELOPE_FIELDS = {
    name: Field(f"{METADATA}.{name}", STRING)
    for name in ("city_name", *TIMESTAMP_FIELDS)
}

BATCH_LOG = TableSpec(
    "raw",
    "batch_log",
    """batch_id bigint, status string, offered bigint, invalid bigint, inserted bigint, skipped bigint,
       loaded_at timestamp_ntz""",
)
INVALID_DOCUMENTS = TableSpec(
    "raw",
    "invalid_documents",
    "document_seq bigint, batch_id bigint, problem string, loaded_at timestamp_ntz",
)


class LoadResult(NamedTuple):
    """The inserted row keys and per-batch metrics of a load."""

    inserted: DataFrame  # document_seq, batch_id, id
    batches: DataFrame  # batch_id, status, offered, invalid, inserted, skipped


def parse_envelopes(documents: DataFrame) -> DataFrame:
    """Extract each document's city and timestamps, drop the payload, and set ``problem`` to the first validation error.

    A missing field, non-string value or invalid timestamp produces an error code such as ``no_city_name``.
    """
    parsed = extract_fields(documents, "document_json", ENVELOPE_FIELDS).drop(
        "document_json"
    )
    typed = parsed.withColumns(
        {name: parse_iso(col(name)) for name in TIMESTAMP_FIELDS}
    )
    null_checks = [when(col(name).isNull(), f"no_{name}") for name in ENVELOPE_FIELDS]
    return typed.withColumn(
        "problem",
        coalesce(
            *null_checks, when(exceeds_max_length("city_name"), "city_name_too_long")
        ),
    )


def get_invalid_envelopes(envelopes: DataFrame) -> DataFrame:
    """Return the envelopes that cause their batch to be rejected, with their validation errors."""
    return envelopes.filter("problem IS NOT NULL").select(
        "document_seq", "batch_id", "problem"
    )


def load_batches(warehouse: Warehouse, documents: DataFrame) -> LoadResult:
    """Append new documents from all valid batches, ordered by batch and queue position, and log every batch.

    Any invalid document is logged and causes its whole batch to be rejected. Documents whose city and call time
    are already stored are skipped, so inserts are idempotent and an interrupted load can be completed by
    rerunning it.
    """
    bootstrap(warehouse)
    envelopes = checkpoint(parse_envelopes(documents))
    invalid_envelopes = get_invalid_envelopes(envelopes)
    rejected_batch_ids = materialize(invalid_envelopes.select("batch_id").distinct())
    loadable = broadcast_or_salted_join(
        envelopes.drop("problem"), rejected_batch_ids, ["batch_id"], "left_anti"
    )
    payloads = documents.selectExpr("document_seq", "document_json AS api_response")
    order_by = ["batch_id", "document_seq"]
    inserted = append_unseen(
        warehouse,
        loadable,
        order_by,
        lambda new_records: new_records.rows.join(payloads, "document_seq"),
    )

    batch_metrics = checkpoint(_batch_counts(envelopes, inserted))
    now = timestamp_literal(utc_now())
    status_counts = dict(batch_metrics.groupBy("status").count().collect())
    if status_counts:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(BATCH_LOG).append(
                batch_metrics.withColumn("loaded_at", now)
            ),
            lambda: warehouse.table(INVALID_DOCUMENTS).append(
                invalid_envelopes.withColumn("loaded_at", now).hint("rebalance")
            ),
        )
    if "refused" in status_counts:
        log.warning(
            "%d batches were refused; see %s",
            status_counts["refused"],
            warehouse.table(INVALID_DOCUMENTS).name,
        )
    return LoadResult(inserted.select("document_seq", "batch_id", "id"), batch_metrics)


def _batch_counts(envelopes: DataFrame, inserted: DataFrame) -> DataFrame:
    input_flags = envelopes.selectExpr(
        "batch_id",
        "1 AS offered",
        "int(problem IS NOT NULL) AS invalid",
        "0 AS inserted",
    )
    by_batch = input_flags.union(
        inserted.selectExpr("batch_id", "0", "0", "1")
    ).groupBy("batch_id")
    return by_batch.agg(
        *[F.sum(name).alias(name) for name in ("offered", "invalid", "inserted")]
    ).selectExpr(
        "batch_id",
        "IF(invalid > 0, 'refused', 'loaded') AS status",
        "offered",
        "invalid",
        "inserted",
        "IF(invalid > 0, 0, offered - inserted) AS skipped",
    )


def growth_by_city_and_day(raw: DataFrame, last_id_before: int) -> DataFrame:
    """Count rows up to and after ``last_id_before`` per city and call date. ``distinct_ids`` must equal their sum."""
    return raw.groupBy("city_name", call_date()).agg(
        count_if(col("id") <= last_id_before).alias("rows_before"),
        count_if(col("id") > last_id_before).alias("rows_added"),
        count_distinct("id").alias("distinct_ids"),
    )
