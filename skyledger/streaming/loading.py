"""Streaming jobs that load API responses into the raw table and raw rows into the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.ingest.landed import ingest_responses
from skyledger.models.staging import build_staging
from skyledger.models.star import FACT_MEASURES
from skyledger.streaming.job import StreamJob
from skyledger.warehouse.catalog import Warehouse
from skyledger.warehouse.marts import (
    REBUILD_INCREMENT_NO,
    readings_missing_from_rebuild,
    merge_increment,
    lock_marts,
)


def ingest_job(warehouse: Warehouse, responses: DataFrame) -> StreamJob:
    """Build a job that appends new responses to the raw table, deduplicating against it with no lateness limit."""
    return StreamJob(
        warehouse,
        "ingest",
        responses,
        lambda batch, _: ingest_responses(warehouse, batch),
    )


def star_schema_job(
    warehouse: Warehouse, cities: DataFrame, raw: DataFrame
) -> StreamJob:
    """Build a job that merges each batch of raw rows into the marts as its own increment, separate from any rebuild."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with lock_marts(warehouse):
            merge_increment(
                warehouse,
                readings_missing_from_rebuild(warehouse, batch),
                cities,
                REBUILD_INCREMENT_NO + 1 + batch_id,
            )

    return StreamJob(
        warehouse, "star_schema", build_staging(raw, FACT_MEASURES), merge_batch
    )
