"""Ingestion jobs that read the input tables and write any output to the cluster's shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.ingest import landed, responses
from skyledger.ingest.batches import (
    parse_envelopes,
    get_invalid_envelopes,
    load_batches,
)
from skyledger.session import checkpoint, scratch_folder
from skyledger.sources.tables import Inputs, read_for_parsing, read_table
from skyledger.warehouse.catalog import Warehouse
from skyledger.warehouse.raw import (
    RAW_WEATHER,
    last_id,
    raw_table,
    create_scratch_warehouse,
)


def extract_documents(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Add the requested city, call time and status to each valid response, and write the documents for the loader."""
    return landed.write_documents(
        read_for_parsing(spark, inputs, "api_responses"), scratch_folder(spark)
    )


def rejected_responses(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Quarantine every failed call with its rejection reason and an error message that is safe to store."""
    warehouse = Warehouse.scratch(spark)
    landed.quarantine(
        warehouse,
        checkpoint(
            responses.classify_responses(
                read_for_parsing(spark, inputs, "api_responses")
            )
        ),
    )
    return warehouse.table(landed.REJECTED_RESPONSES).rows()


def current_conditions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the location, temperature, humidity and description from each valid response."""
    return responses.summarize_responses(
        read_for_parsing(spark, inputs, "api_responses")
    )


def load_raw_batches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Append the queued batches to the historical data and return the inserted rows."""
    warehouse = create_scratch_warehouse(read_table(spark, inputs, "raw_weather"))
    last_id_before = last_id(warehouse)
    load_result = load_batches(
        warehouse, read_for_parsing(spark, inputs, "load_documents")
    )
    new_rows = raw_table(warehouse).read().filter(f"id > {last_id_before}")
    return new_rows.join(load_result.inserted, "id").select(
        "document_seq", "batch_id", *RAW_WEATHER.columns
    )


def load_metrics(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Append the queued batches to the historical data and return each batch's status and document counts."""
    warehouse = create_scratch_warehouse(read_table(spark, inputs, "raw_weather"))
    return load_batches(
        warehouse, read_for_parsing(spark, inputs, "load_documents")
    ).batches


def invalid_documents(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the queued documents that would cause their batch to be rejected, with their validation errors."""
    return get_invalid_envelopes(
        parse_envelopes(read_for_parsing(spark, inputs, "load_documents"))
    )
