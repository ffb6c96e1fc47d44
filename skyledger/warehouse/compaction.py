"""Validate and deduplicate a raw table that was populated without the loader's constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from skyledger import schemas
from skyledger.operators.joins import broadcast_or_salted_join
from skyledger.session import run_concurrently, materialize
from skyledger.warehouse.catalog import TableSpec, Warehouse
from skyledger.warehouse.raw import (
    NATURAL_KEY,
    first_constraint_violation,
    raw_rewrite,
    raw_table,
    writes_raw_table,
)

# For a duplicate, ``kept_id`` is the id of the reading's earliest row. It is null for constraint violations.
REMOVED_READINGS = TableSpec(
    "raw", "removed_readings", f"{schemas.RAW_WEATHER}, reason string, kept_id bigint"
)


@writes_raw_table
def compact_raw_table(warehouse: Warehouse) -> DataFrame:
    """Move invalid rows and duplicates to a quarantine table, keeping the earliest valid row for each reading.

    Only affected date partitions are rewritten, and only if the retained and removed counts reconcile with their total.
    Returns the retained rows with ``copies``, the number of valid rows per reading before deduplication.
    """
    table = raw_table(warehouse)
    quarantine_table = warehouse.table(REMOVED_READINGS)
    removed_df = materialize(rows_to_remove(table.read()))
    removed_per_day = dict(removed_df.groupBy("call_date").count().collect())

    if removed_per_day:
        affected_df = table.read_days(removed_per_day)
        retained_df = broadcast_or_salted_join(
            affected_df, removed_df.select("id"), ["id"], "left_anti"
        )
        total_count, retained_count = run_concurrently(
            warehouse.spark, affected_df.count, retained_df.count
        )
        if retained_count + sum(removed_per_day.values()) != total_count:
            raise RuntimeError(
                "Kept and removed rows don't add up; are ids repeated? The raw table is unchanged."
            )
        quarantine_table.append(
            removed_df.join(quarantine_table.read().select("id"), "id", "left_anti")
        )
        rewrite = raw_rewrite(warehouse)
        rewrite.run(lambda: retained_df, days=removed_per_day)
        rewrite.forget()

    duplicate_counts_df = (
        removed_df.filter("kept_id IS NOT NULL")
        .groupBy(col("kept_id").alias("id"))
        .count()
    )
    compacted_df = table.read().join(duplicate_counts_df, "id", "left")
    return compacted_df.select(
        *table.spec.columns, (coalesce("count", lit(0)) + 1).alias("copies")
    )


def rows_to_remove(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows the loader would have rejected, with a ``reason`` and, for duplicates, ``kept_id``."""
    flagged_df = raw_df.withColumn("reason", first_constraint_violation())
    valid_by_key = flagged_df.filter("reason IS NULL").groupBy(NATURAL_KEY)
    # Join back only the duplicated keys, which avoids shuffling payloads as long as there are few enough to broadcast.
    duplicate_keys_df = materialize(
        valid_by_key.agg(
            F.min("id").alias("kept_id"), count("*").alias("copies")
        ).filter("copies > 1")
    )
    return (
        broadcast_or_salted_join(flagged_df, duplicate_keys_df, NATURAL_KEY, "left")
        .filter("reason IS NOT NULL OR id <> kept_id")
        .selectExpr(
            *raw_df.columns,
            "coalesce(reason, 'duplicate') AS reason",
            "nvl2(reason, NULL, kept_id) AS kept_id",
        )
    )
