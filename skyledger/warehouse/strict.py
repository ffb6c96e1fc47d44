"""Strict typing: record build failures caused by malformed numbers, and quarantine the offending rows."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, struct

from skyledger import schemas
from skyledger.operators.joins import broadcast_or_salted_join
from skyledger.operators.json_fields import MALFORMED_NUMBER
from skyledger.payloads.audits import malformed_numbers
from skyledger.session import materialize
from skyledger.warehouse.catalog import Table, TableSpec, Warehouse
from skyledger.warehouse.marts import set_view_strictness
from skyledger.warehouse.raw import raw_history, raw_rewrite, writes_raw_table

log = logging.getLogger(__name__)

MALFORMED_READINGS = TableSpec("raw", "malformed_readings", schemas.RAW_WEATHER)
# ``id`` and ``column_name`` identify the first malformed number.
FAILED_BUILDS = TableSpec(
    "staging",
    "failed_builds",
    "bad_rows bigint, id bigint, column_name string",
    "run_no",
)


@contextmanager
def typed_build(warehouse: Warehouse, run_no: int, strict: bool) -> Iterator[None]:
    """Wrap a build, applying ``strict`` to its staging view and recording any failure caused by a malformed number."""
    set_view_strictness(warehouse, strict)
    try:
        yield
    except SparkRuntimeException as error:
        if MALFORMED_NUMBER in str(error):
            failure_summary = malformed_numbers(raw_history(warehouse).read()).agg(
                count_distinct("id").alias("bad_rows"),
                F.min(struct("id", "column_name")).alias("cause"),
            )
            warehouse.table(FAILED_BUILDS).replace(
                failure_summary.select("bad_rows", "cause.*"), version=run_no
            )
        raise


@writes_raw_table
def quarantine_malformed(warehouse: Warehouse) -> int:
    """Move every live or archived row with a malformed number to quarantine, unchanged, and return the row count.

    Only the affected partitions are rewritten, after the rows are quarantined. An interrupted run is safe to retry.
    """
    moved_count = sum(
        _quarantine_from(warehouse, tier) for tier in raw_history(warehouse).tiers
    )
    log.info(
        "Moved %d rows to %s", moved_count, warehouse.table(MALFORMED_READINGS).name
    )
    return moved_count


def _quarantine_from(warehouse: Warehouse, tier: Table) -> int:
    malformed_ids = materialize(malformed_numbers(tier.read()).select("id").distinct())
    counts_by_day = dict(
        broadcast_or_salted_join(tier.read(), malformed_ids, ["id"], "left_semi")
        .groupBy("call_date")
        .count()
        .collect()
    )
    if counts_by_day:
        affected = tier.read_days(counts_by_day)
        quarantine = warehouse.table(MALFORMED_READINGS)
        ids_to_quarantine = malformed_ids.join(
            quarantine.read().select("id"), "id", "left_anti"
        )
        quarantine.append(
            broadcast_or_salted_join(
                affected, ids_to_quarantine, ["id"], "left_semi"
            ).hint("rebalance")
        )
        rewrite = raw_rewrite(warehouse, tier.spec)
        rewrite.run(
            lambda: broadcast_or_salted_join(
                affected, malformed_ids, ["id"], "left_anti"
            ),
            days=counts_by_day,
        )
        rewrite.forget()
    return sum(counts_by_day.values())
