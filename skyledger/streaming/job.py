"""Shared streaming utilities for reading a landing directory and starting, stopping and resuming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.warehouse.catalog import Warehouse


def read_landing(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path`` recursively. Set ``max_batch_bytes`` to split a backlog into batches."""
    # The default maxFileAge would skip files copied in with a modification time more than a week old.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes each micro-batch of ``rows`` with ``apply(batch, batch_id)``.

    On restart, Spark replays an unfinished batch with the same batch ID, so ``apply`` must be idempotent.
    The job's checkpoint is stored in the warehouse, alongside its target tables.
    """

    warehouse: Warehouse
    name: str
    rows: DataFrame
    apply: Callable[[DataFrame, int], None]
    output_mode: str = "append"
    caches_batch: bool = True

    def start(self, interval: timedelta | None = None) -> StreamingQuery:
        """Start the query with the given trigger interval. Without one, process all available files and stop."""
        trigger = (
            {"processingTime": f"{interval.total_seconds()} seconds"}
            if interval
            else {"availableNow": True}
        )
        return (
            self.rows.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", f"{self.warehouse.location}/streams/{self.name}"
            )
            .trigger(**trigger)
            .foreachBatch(self._apply_cached if self.caches_batch else self.apply)
            .start()
        )

    def catch_up(self) -> None:
        """Process all new files and block until the results are written."""
        self.start().awaitTermination()

    def _apply_cached(self, batch: DataFrame, batch_id: int) -> None:
        try:
            self.apply(batch.persist(), batch_id)
        finally:
            batch.unpersist()
