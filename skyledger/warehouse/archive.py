"""Archive old raw rows to keep the live table small.

Loads, staging and rebuilds read both tiers as one history (``raw.RawHistory``), so an archived reading is never
reloaded and remains in the marts.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    xxhash64,
)

from skyledger.files import path_exists
from skyledger.functions.times import timestamp_literal
from skyledger.models.staging import PAYLOAD_COLUMN, call_time
from skyledger.warehouse.catalog import Days, Table, Warehouse, is_in_dates
from skyledger.warehouse.marts import STAGING_VIEW, publish_staging_view
from skyledger.warehouse.raw import (
    RAW_ARCHIVE,
    RawHistory,
    save_archive_location,
    save_archive_move_state,
    raw_history,
    raw_rewrite,
    writes_raw_table,
)

log = logging.getLogger(__name__)


@writes_raw_table
def archive_history(
    warehouse: Warehouse, cut_off: datetime, location: str | None = None
) -> int:
    """Archive live rows with a call time before ``cut_off`` and return the number of rows moved.

    Rows with a null call time stay in the live table. The first run sets the archive's ``location``, by default next
    to the live table. Rows are deleted only after being verified in the archive, and only their date partitions are
    scanned. An interrupted run is completed by the next one, even if that run has an earlier cutoff.
    """
    live_table, archive_table, pending_cut_off = _ensure_archive(warehouse, location)
    if cut_off.tzinfo:
        cut_off = cut_off.astimezone(UTC).replace(tzinfo=None)
    cut_off = max(cut_off, pending_cut_off or cut_off)
    is_expired = call_time() < timestamp_literal(cut_off)
    expired_df = live_table.read_days(
        [day for day in live_table.days() if day and day <= cut_off.date()]
    ).filter(is_expired)
    rows_per_day = dict(expired_df.groupBy("call_date").count().collect())

    if rows_per_day:
        _publish_move_state(warehouse, cut_off)
        _copy_and_verify(expired_df, archive_table, rows_per_day)
        rewrite = raw_rewrite(warehouse)
        rewrite.run(
            lambda: live_table.read_days(rows_per_day).filter(~is_expired),
            days=rows_per_day,
        )
        rewrite.forget()
    _publish_move_state(warehouse, None)
    log.info("Moved %d rows to %s", sum(rows_per_day.values()), archive_table.location)
    return sum(rows_per_day.values())


def tier_sizes(warehouse: Warehouse, previous_max_id: int) -> DataFrame:
    """Return the row count, rows added (id above ``previous_max_id``) and payload bytes per tier and call date."""
    tiers = zip(("live", "archive"), raw_history(warehouse).tiers, strict=False)
    history_df = reduce(
        DataFrame.unionByName,
        [table.read().withColumn("tier", lit(name)) for name, table in tiers],
    )
    return history_df.groupBy("tier", "call_date").agg(
        count("*").alias("row_count"),
        count_if(col("id") > previous_max_id).alias("rows_added"),
        F.sum(coalesce(octet_length(PAYLOAD_COLUMN), lit(0))).alias("payload_bytes"),
    )


def _ensure_archive(warehouse: Warehouse, location: str | None) -> RawHistory:
    history = raw_history(warehouse)
    if history.archive:
        if location not in (None, history.archive.location):
            raise ValueError(
                f"This warehouse's archive is in {history.archive.location}."
            )
        return history
    location = location or warehouse.path(RAW_ARCHIVE)
    if path_exists(warehouse.spark, location):
        raise ValueError(f"A new archive needs a new folder, but {location} exists.")
    save_archive_location(warehouse, location)
    return raw_history(warehouse)


def _publish_move_state(warehouse: Warehouse, cut_off: datetime | None) -> None:
    save_archive_move_state(warehouse, cut_off)
    if warehouse.kind_of("staging", STAGING_VIEW):
        publish_staging_view(warehouse)


def _copy_and_verify(expired_df: DataFrame, archive_table: Table, days: Days) -> None:
    """Copy rows to the archive and verify them by id and row hash.

    New date partitions are copied file by file. Only existing partitions can contain rows from an earlier attempt,
    so only those need the anti join.
    """
    existing_days = archive_table.days() & set(days)
    missing_df = expired_df.filter(~is_in_dates("call_date", existing_days))
    if existing_days:
        archived_ids_df = archive_table.read_days(existing_days).select("id")
        missing_df = missing_df.unionByName(
            expired_df.filter(is_in_dates("call_date", existing_days)).join(
                archived_ids_df, "id", "left_anti"
            )
        )
    archive_table.append(missing_df, gather=False)

    checksum_cols = "id", xxhash64(*archive_table.spec.columns)
    if (
        not expired_df.select(*checksum_cols)
        .subtract(archive_table.read_days(days).select(*checksum_cols))
        .isEmpty()
    ):
        raise RuntimeError(
            f"{archive_table.location} does not hold all rows as they were copied; none left the live table."
        )
