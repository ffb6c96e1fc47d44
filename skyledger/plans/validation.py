"""Warehouse health checks: catalog objects exist, the data is fresh, and the report returns rows."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import utc_now
from skyledger.models.staging import call_time
from skyledger.models.star import MARTS
from skyledger.monitoring.coverage import with_freshness
from skyledger.reports.last_day import report_from_marts
from skyledger.session import run_concurrently, create_small_dataframe
from skyledger.warehouse.catalog import LAYERS, Warehouse
from skyledger.warehouse.marts import STAGING_VIEW
from skyledger.warehouse.raw import RAW_WEATHER

log = logging.getLogger(__name__)

HEALTHY_OUTCOMES = ("present", "fresh", "rows")

# Each model's expected layer, followed by the fallback for warehouses that keep all models in one namespace.
_MODEL_LAYERS = {
    STAGING_VIEW: ("staging", "analytics"),
    **{mart: ("analytics", "staging") for mart in MARTS},
}


class _CheckResult(NamedTuple):
    outcome: str
    amount: int | None = None


def validate(warehouse: Warehouse, as_of: datetime | None = None) -> DataFrame:
    """Return one row per check with its ``outcome``. A check that raises is ``failed`` and does not stop the others.

    ``amount`` is the age in microseconds for ``freshness``, and the row count for ``report``. Nothing in
    the warehouse is created or modified.
    """
    as_of = as_of or utc_now()
    catalog = warehouse.spark.catalog
    checks: dict[str, Callable[[], _CheckResult]] = {
        **{
            layer: partial(
                _check_exists, catalog.databaseExists, warehouse.namespace(layer)
            )
            for layer in LAYERS
        },
        RAW_WEATHER.name: partial(
            _check_exists,
            catalog.tableExists,
            warehouse.qualified("raw", RAW_WEATHER.name),
        ),
        **{
            model: partial(_check_exists, partial(_find_model, warehouse), model)
            for model in _MODEL_LAYERS
        },
        "freshness": partial(_check_freshness, warehouse, as_of),
        "report": partial(_check_report, warehouse, as_of),
    }
    results = run_concurrently(
        warehouse.spark,
        *[partial(_try_check, name, check) for name, check in checks.items()],
    )
    rows = [(name, *result) for name, result in zip(checks, results, strict=True)]
    return create_small_dataframe(
        warehouse.spark, rows, "check_name string, outcome string, amount bigint"
    )


def _try_check(name: str, check: Callable[[], _CheckResult]) -> _CheckResult:
    try:
        return check()
    except Exception as error:
        log.warning("The %s check failed: %s", name, error)
        return _CheckResult("failed")


def _check_exists(look_up: Callable[[str], object], name: str) -> _CheckResult:
    return _CheckResult("present" if look_up(name) else "missing")


def _find_model(warehouse: Warehouse, model: str) -> str | None:
    table_names = [warehouse.qualified(layer, model) for layer in _MODEL_LAYERS[model]]
    return next(filter(warehouse.spark.catalog.tableExists, table_names), None)


def _check_freshness(warehouse: Warehouse, as_of: datetime) -> _CheckResult:
    raw = warehouse.read("raw", RAW_WEATHER.name)
    # The latest call is in the latest non-empty day partition, so earlier partitions need not be scanned.
    table = warehouse.table(RAW_WEATHER)
    partitions = (
        table.read_days([day]) for day in sorted(table.days() - {None}, reverse=True)
    )
    latest_partition = next((df for df in partitions if not df.isEmpty()), raw)
    latest_call = latest_partition.agg(F.max(call_time()).alias("last_call"))
    return _CheckResult(
        *with_freshness(latest_call, as_of).select("status", "age_micros").first()
    )


def _check_report(warehouse: Warehouse, as_of: datetime) -> _CheckResult:
    table_names = [_find_model(warehouse, mart) for mart in MARTS]
    if None in table_names:
        return _CheckResult("failed")
    row_count = report_from_marts(
        *map(warehouse.spark.table, table_names), as_of
    ).count()
    return _CheckResult("rows" if row_count else "no_rows", row_count)
