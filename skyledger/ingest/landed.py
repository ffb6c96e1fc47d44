"""Jobs that store valid landed responses as documents or raw rows and quarantine the rest."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, when

from skyledger.ingest.responses import (
    CALL_COLUMNS,
    documents,
    classify_responses,
    with_document,
)
from skyledger.operators.joins import broadcast_or_salted_join
from skyledger.operators.ordered import NumberedRows
from skyledger.session import checkpoint, run_concurrently
from skyledger.warehouse.catalog import Day, TableSpec, Warehouse, distinct_dates
from skyledger.warehouse.raw import append_unseen, exceeds_max_length

log = logging.getLogger(__name__)

REJECTED_RESPONSES = TableSpec(
    "raw",
    "rejected_responses",
    "arrival_seq bigint, city_name string, called_at timestamp_ntz, status_code int, reason string, detail string",
    day=Day("call_date", "called_at"),
)


def write_documents(responses: DataFrame, output_dir: str) -> DataFrame:
    """Write valid responses to a new directory as documents with metadata, log the row count, and return them."""
    enriched = documents(responses)
    enriched.write.parquet(output_dir)
    written = responses.sparkSession.read.schema(enriched.schema).parquet(output_dir)
    log.info("Extracted %d documents to %s", written.count(), output_dir)
    return written


def quarantine(warehouse: Warehouse, classified: DataFrame) -> None:
    """Quarantine calls with a rejection ``reason``, skipping those already stored. ``classified`` may be read twice."""
    table = warehouse.table(REJECTED_RESPONSES)
    rejected = classified.filter("reason IS NOT NULL")
    if table.days():
        existing_keys = table.read_days(distinct_dates(rejected, "called_at")).select(
            "arrival_seq"
        )
        rejected = rejected.join(existing_keys, "arrival_seq", "left_anti")
    table.append(rejected)


def ingest_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Append the first valid response for each call missing from the raw table, and quarantine failed calls.

    City names over the table's length limit are also quarantined, so they do not block other cities' readings.
    The job is idempotent: rerunning it on the same responses adds nothing to either table.

    Calls are classified, deduplicated and assigned ids without their bodies, which are joined back only for new rows.
    """
    reason = coalesce("reason", when(exceeds_max_length("city_name"), "name_too_long"))
    classified = checkpoint(classify_responses(responses).withColumn("reason", reason))
    call_time_expr = "called_at AS api_call_timestamp"
    valid_calls = classified.filter("reason IS NULL").selectExpr(
        "arrival_seq", "city_name", call_time_expr
    )

    def build_raw_rows(new_records: NumberedRows) -> DataFrame:
        bodies = broadcast_or_salted_join(
            responses,
            new_records.rows.select("arrival_seq", "id"),
            ["arrival_seq"],
            table_rows=new_records.size,
        )
        return with_document(
            bodies.select("id", *CALL_COLUMNS, "body").distinct()
        ).selectExpr(
            "id",
            "city_name",
            "document_json AS api_response",
            call_time_expr,
            "called_at AS ingestion_timestamp",
        )

    run_concurrently(
        warehouse.spark,
        lambda: append_unseen(warehouse, valid_calls, ["arrival_seq"], build_raw_rows),
        lambda: quarantine(warehouse, classified),
    )
