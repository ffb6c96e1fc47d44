"""The raw table: one immutable row per loaded API response.

Parquet enforces neither constraints nor identity columns, so this module does: it deduplicates incoming readings
and assigns their ids.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from typing import Concatenate, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    length,
    lit,
    when,
    xxhash64,
)

from skyledger import schemas
from skyledger.files import read_metadata, sole_writer, write_metadata
from skyledger.functions.times import timestamp_literal
from skyledger.models.staging import call_date, call_time
from skyledger.operators.grouping import first_per_key
from skyledger.operators.ordered import NumberedRows, number_rows
from skyledger.session import run_concurrently
from skyledger.warehouse.catalog import (
    Day,
    Days,
    Table,
    TableSpec,
    Warehouse,
    is_in_dates,
)
from skyledger.warehouse.descriptions import DESCRIPTIONS
from skyledger.warehouse.rewrite import TableRewrite

log = logging.getLogger(__name__)

NATURAL_KEY = ["city_name", "api_call_timestamp"]
REQUIRED_COLUMNS = (
    "city_name",
    "api_response",
    "api_call_timestamp",
    "ingestion_timestamp",
)
MAX_LENGTHS = {"city_name": 100, "source": 50}
DEFAULT_SOURCE = "primary_api"
# Broadcasting this many key hashes takes about 100 MB.
MAX_BROADCAST_OFFERS = 2_000_000

RAW_WEATHER = TableSpec(
    "raw",
    "raw_weather",
    schemas.RAW_WEATHER,
    day=Day("call_date", "api_call_timestamp"),
    sort_by=("city_name",),
    defaults={
        "source": f"'{DEFAULT_SOURCE}'",
        "ingestion_timestamp": "convert_timezone('UTC', localtimestamp())",
    },
    description=DESCRIPTIONS["raw_weather"],
)
RAW_ARCHIVE = TableSpec(
    "raw",
    "raw_archive",
    schemas.RAW_WEATHER,
    day=RAW_WEATHER.day,
    sort_by=RAW_WEATHER.sort_by,
)


class RawHistory(NamedTuple):
    """The live raw table and its optional archive, read as one table.

    ``moving_before`` is the cut-off of an unfinished archive move. Until it finishes, a row may exist in both tiers
    but is returned only once.
    """

    live: Table
    archive: Table | None = None
    moving_before: datetime | None = None

    @property
    def tiers(self) -> list[Table]:
        return [self.live, self.archive] if self.archive else [self.live]

    def relation_sql(self) -> str:
        """Return the SQL relation covering all tiers, for use in a FROM clause."""
        if not self.archive:
            return self.live.name
        anti_join = (
            f" LEFT ANTI JOIN {self.live.name} USING (id)" if self.moving_before else ""
        )
        return f"(SELECT * FROM {self.live.name} UNION ALL SELECT * FROM {self.archive.name}{anti_join})"

    def read(self) -> DataFrame:
        """Read all rows, including the ``call_date`` partition column."""
        return (
            self.live.spark.sql(f"SELECT * FROM {self.relation_sql()}")
            if self.archive
            else self.live.read()
        )

    def read_days(self, days: Days) -> DataFrame:
        """Read the given date partitions."""
        return self.read().filter(is_in_dates(RAW_WEATHER.day.name, days))

    def file_fingerprints(self) -> dict[date | None, int]:
        """Return a fingerprint per date partition that changes with every write to it in either tier."""
        combined = {}
        for tier in self.tiers:
            combined |= {
                day: value ^ combined.get(day, 0)
                for day, value in tier.file_fingerprints().items()
            }
        return combined


def bootstrap(warehouse: Warehouse) -> Table:
    """Create the namespaces and the raw table if they do not exist. Existing rows are preserved."""
    warehouse.create_namespaces()
    return raw_table(warehouse)


def raw_table(warehouse: Warehouse) -> Table:
    """Return the raw table, first completing any rewrite interrupted by a crash."""
    return _recover_table(warehouse, RAW_WEATHER)


def raw_history(warehouse: Warehouse, settle: bool = True) -> RawHistory:
    """Return both tiers, first completing interrupted rewrites. Read-only callers skip that with ``settle=False``."""
    get_table = (
        functools.partial(_recover_table, warehouse) if settle else warehouse.table
    )
    metadata = read_metadata(
        warehouse.spark, _archive_state_path(warehouse, "location")
    )
    if not metadata:
        return RawHistory(get_table(RAW_WEATHER))
    cut_off = read_metadata(
        warehouse.spark, _archive_state_path(warehouse, "move")
    ).get("before")
    archive = get_table(replace(RAW_ARCHIVE, location=metadata["location"]))
    return RawHistory(
        get_table(RAW_WEATHER), archive, cut_off and datetime.fromisoformat(cut_off)
    )


def save_archive_location(warehouse: Warehouse, location: str) -> None:
    """Save the archive location for later jobs."""
    write_metadata(
        warehouse.spark, _archive_state_path(warehouse, "location"), location=location
    )


def save_archive_move_state(warehouse: Warehouse, cut_off: datetime | None) -> None:
    """Record for later jobs that rows before ``cut_off`` are being archived. None marks the move as complete."""
    write_metadata(
        warehouse.spark,
        _archive_state_path(warehouse, "move"),
        before=cut_off and cut_off.isoformat(),
    )


def _archive_state_path(warehouse: Warehouse, state_name: str) -> str:
    return f"{warehouse.path(RAW_ARCHIVE)}_{state_name}.json"


def _recover_table(warehouse: Warehouse, tier: TableSpec) -> Table:
    rewrite = raw_rewrite(warehouse, tier)
    if rewrite.resume():
        rewrite.forget()
    return warehouse.table(tier)


def raw_rewrite(warehouse: Warehouse, tier: TableSpec = RAW_WEATHER) -> TableRewrite:
    """Return the rewrite used by maintenance jobs. Its state is cleared once applied, so they can share a step id."""
    return TableRewrite(warehouse, tier, step="maintenance")


def writes_raw_table[**P, R](
    job: Callable[Concatenate[Warehouse, P], R],
) -> Callable[Concatenate[Warehouse, P], R]:
    """Make a job fail fast if another holds the raw table's write lock, since both would assign the same ids."""

    @functools.wraps(job)
    def run_with_lock(warehouse: Warehouse, *args: P.args, **kwargs: P.kwargs) -> R:
        with sole_writer(warehouse.spark, warehouse.path(RAW_WEATHER)):
            return job(warehouse, *args, **kwargs)

    return run_with_lock


def exceeds_max_length(column: str) -> Column:
    """Return whether a value exceeds the raw table's length limit for its column."""
    return length(column) > MAX_LENGTHS[column]


def first_constraint_violation() -> Column:
    """Return the first constraint that a raw row violates, such as ``null_city_name``, or null if the row is valid."""
    null_checks = [
        when(col(name).isNull(), f"null_{name}") for name in REQUIRED_COLUMNS
    ]
    return coalesce(
        *null_checks,
        *[when(exceeds_max_length(name), f"{name}_too_long") for name in MAX_LENGTHS],
    )


@writes_raw_table
def import_history(warehouse: Warehouse, rows: DataFrame) -> Table:
    """Append rows that already have ids, such as an export of an earlier database, without modifying them.

    Existing ids are skipped, so the import is idempotent. The payloads are shuffled only if some ids already exist,
    or if the timestamps show that the write would produce many small files.
    """
    history = raw_history(warehouse)
    table = history.live
    existing_ids = history.read().select("id")
    last_reserved_id, max_incoming_id, has_overlap, needs_repartition = (
        run_concurrently(
            warehouse.spark,
            lambda: last_id(warehouse),
            lambda: _max_id(rows),
            lambda: any(map(Table.days, history.tiers))
            and not existing_ids.join(rows, "id", "left_semi").isEmpty(),
            lambda: table.would_scatter(rows),
        )
    )
    _reserve_ids_up_to(warehouse, max(last_reserved_id, max_incoming_id))
    if has_overlap:
        table.append(rows.join(existing_ids, "id", "left_anti"))
    else:
        table.append(rows, gather=needs_repartition)
    return table


def create_scratch_warehouse(rows: DataFrame) -> Warehouse:
    """Create a warehouse in the shared scratch directory and import ``rows`` into its raw table."""
    warehouse = Warehouse.scratch(rows.sparkSession)
    import_history(warehouse, rows)
    return warehouse


def last_id(warehouse: Warehouse) -> int:
    """Return the id high-water mark from its metadata file. The table is scanned only if that file is missing."""
    metadata = read_metadata(warehouse.spark, _last_id_path(warehouse))
    return (
        metadata["last_id"]
        if metadata
        else _max_id(raw_history(warehouse, settle=False).read())
    )


def _reserve_ids_up_to(warehouse: Warehouse, max_id: int) -> None:
    write_metadata(warehouse.spark, _last_id_path(warehouse), last_id=max_id)


def _last_id_path(warehouse: Warehouse) -> str:
    return f"{warehouse.path(RAW_WEATHER)}_last_id.json"


def _max_id(rows: DataFrame) -> int:
    return rows.agg(F.max("id")).first()[0] or 0


@writes_raw_table
def append_unseen(
    warehouse: Warehouse,
    offers: DataFrame,
    order: Sequence[str],
    as_raw_rows: Callable[[NumberedRows], DataFrame],
) -> DataFrame:
    """Append the first incoming row for each new natural key, and return those rows with their assigned ``id``.

    ``offers`` holds the incoming rows' natural key and ``order`` columns, which must have no ties. Omit the payload
    and checkpoint it, since it is read twice. ``as_raw_rows`` then fetches payloads only for the rows to insert.

    Ids increase with ``order`` and are reserved before use, so a failed load leaves a gap but never causes a
    collision. Only the key columns of the matching date partitions are read from the history.
    """
    history = raw_history(warehouse)
    batch_stats = offers.agg(
        count("*"), collect_set(call_date()), F.min(call_time()), F.max(call_time())
    )
    incoming_count, days, earliest, latest = batch_stats.first()
    if not incoming_count:
        log.info("No readings were offered")
        return offers.withColumn("id", lit(None).cast("bigint"))

    existing = history.read_days(days).filter(
        call_time().between(timestamp_literal(earliest), timestamp_literal(latest))
    )
    if incoming_count <= MAX_BROADCAST_OFFERS:
        # A few late readings can span the whole history. Prefilter by key hash to avoid shuffling unrelated keys.
        key_hash = xxhash64(*NATURAL_KEY)
        existing = existing.join(
            broadcast(offers.select(key_hash.alias("hash"))),
            key_hash == col("hash"),
            "left_semi",
        )
    existing_keys = existing.select(NATURAL_KEY).distinct()
    new_rows = first_per_key(offers, NATURAL_KEY, order).join(
        existing_keys, NATURAL_KEY, "left_anti"
    )
    last_reserved_id = last_id(warehouse)
    inserts = number_rows(new_rows, order, "id", last_reserved_id)
    if inserts.size:
        _reserve_ids_up_to(warehouse, last_reserved_id + inserts.size)
        history.live.append(as_raw_rows(inserts))
    log.info(
        "Inserted %d of %d offered readings into %s",
        inserts.size,
        incoming_count,
        history.live.name,
    )
    return inserts.rows


def rows_by_source(raw: DataFrame) -> DataFrame:
    """Return the row count, null ingestion timestamp count and id range for each source."""
    return raw.groupBy("source").agg(
        count("*").alias("row_count"),
        count_if(col("ingestion_timestamp").isNull()).alias("null_ingestion_times"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
