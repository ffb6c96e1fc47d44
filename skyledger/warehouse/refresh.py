"""Refresh the marts incrementally by rebuilding only the date partitions that have changed.

A day's fact and time dimension rows depend only on its raw files and the ids that its city names map to in the
city list. A state file stores a fingerprint of both per day. Loads, late rows, imports, compaction and city list
edits are therefore all detected in the same way, and the result always matches a full rebuild.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, coalesce, lit, xxhash64

from skyledger.files import read_metadata, write_metadata
from skyledger.functions.times import start_of_day
from skyledger.models import star
from skyledger.models.staging import call_time
from skyledger.session import checkpoint, run_concurrently
from skyledger.warehouse.catalog import Day, TableSpec, Warehouse
from skyledger.warehouse.marts import (
    CITY_LIST,
    STAGED_READINGS,
    refresh_state_path,
    mart_tables,
    publish_staging_view,
    build_rebuild_facts,
    restage,
)
from skyledger.warehouse.raw import raw_history

# Avoids scanning the raw history when only its city names are needed.
NAMES_BY_DAY = TableSpec(
    "staging",
    "names_by_day",
    "city_name string, day timestamp_ntz",
    day=Day("call_date", "day"),
)

Fingerprints = Mapping[date | None, int]


class _SourceFingerprints(NamedTuple):
    """Fingerprints of each day's raw files and city ids, and of the city list those ids came from."""

    files: Fingerprints
    ids: Fingerprints
    city_list: int | None


class RefreshResult(NamedTuple):
    """The rebuilt date partitions, and the full models as stored after the refresh."""

    days: set[date | None]
    models: star.Models


def refresh_marts(warehouse: Warehouse) -> RefreshResult:
    """Rebuild the partitions whose raw rows or city ids changed since the last refresh, or all on the first run.

    Payloads in other partitions are not read. Rerunning an interrupted refresh completes it.
    """
    with refreshed_marts(warehouse) as result:
        return result


@contextmanager
def refreshed_marts(
    warehouse: Warehouse, strict: bool = False
) -> Iterator[RefreshResult]:
    """Context manager form of ``refresh_marts``. If the block raises, the next refresh rebuilds these days again."""
    raw = raw_history(warehouse)
    cities = warehouse.table(CITY_LIST).read()
    names = warehouse.table(NAMES_BY_DAY)
    dim_cities, dim_time, fact = mart_tables(warehouse)
    previous = _read_fingerprints(warehouse)
    listed = cities.groupBy("city_name", "city_id").count()

    file_hashes, (city_list_hash,) = run_concurrently(
        warehouse.spark, raw.file_fingerprints, listed.agg(_fingerprint(listed)).first
    )
    deleted_days = (
        dim_time.days() | fact.days() | names.days() | set(previous.files)
    ) - set(file_hashes)
    changed_raw_days = _changed_days(file_hashes, previous.files) | deleted_days
    updated_names = (
        raw.read_days(changed_raw_days)
        .select("city_name", start_of_day(call_time()).alias("day"))
        .distinct()
    )
    names.replace(updated_names, days=changed_raw_days)
    # If the city list is unchanged, city ids can differ only on days whose raw rows changed.
    days_to_check = (
        changed_raw_days
        if city_list_hash == previous.city_list
        else changed_raw_days | set(file_hashes)
    )
    id_hashes = {
        day: value
        for day, value in previous.ids.items()
        if day in file_hashes and day not in days_to_check
    }
    id_hashes |= _id_fingerprints(names.read_days(days_to_check), listed)
    stale_days = (
        changed_raw_days
        | _changed_days(id_hashes, previous.ids)
        | (names.days() ^ warehouse.table(STAGED_READINGS).days())
    )

    _write_fingerprints(
        warehouse,
        _SourceFingerprints(
            {day: value for day, value in file_hashes.items() if day not in stale_days},
            id_hashes,
            city_list_hash,
        ),
    )
    history = restage(warehouse, stale_days, strict)
    staged = history.read_days(stale_days)
    run_concurrently(
        warehouse.spark,
        lambda: fact.replace(build_rebuild_facts(staged, cities), days=stale_days),
        lambda: dim_time.replace(star.build_time_dimension(staged), days=stale_days),
        lambda: dim_cities.replace(
            checkpoint(star.build_city_dimension(cities, names.read()))
        ),
        lambda: publish_staging_view(warehouse),
    )
    yield RefreshResult(
        stale_days,
        star.Models(history.rows(), dim_cities.rows(), dim_time.rows(), fact.rows()),
    )
    _write_fingerprints(
        warehouse, _SourceFingerprints(file_hashes, id_hashes, city_list_hash)
    )


def _id_fingerprints(names: DataFrame, listed: DataFrame) -> Fingerprints:
    """Return a fingerprint per day of the ids and duplicate counts that its city names have in the city list."""
    return dict(
        names.join(listed, "city_name")
        .groupBy("call_date")
        .agg(_fingerprint(listed))
        .collect()
    )


def _fingerprint(distinct_rows: DataFrame) -> Column:
    return coalesce(bit_xor(xxhash64(*distinct_rows.columns)), lit(0))


def _changed_days(left: Fingerprints, right: Fingerprints) -> set[date | None]:
    return {day for day, _ in left.items() ^ right.items()}


def _read_fingerprints(warehouse: Warehouse) -> _SourceFingerprints:
    state = read_metadata(warehouse.spark, refresh_state_path(warehouse))

    def parse_fingerprints(key: str) -> Fingerprints:
        return {
            day and date.fromisoformat(day): value for day, value in state.get(key, [])
        }

    return _SourceFingerprints(
        parse_fingerprints("files"), parse_fingerprints("ids"), state.get("city_list")
    )


def _write_fingerprints(
    warehouse: Warehouse, fingerprints: _SourceFingerprints
) -> None:
    file_hashes = list(fingerprints.files.items())
    id_hashes = list(fingerprints.ids.items())
    write_metadata(
        warehouse.spark,
        refresh_state_path(warehouse),
        files=file_hashes,
        ids=id_hashes,
        city_list=fingerprints.city_list,
    )
