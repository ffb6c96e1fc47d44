"""The hourly ELT job: load landed responses, build the star schema and run data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.files import sole_writer
from skyledger.functions.times import utc_now
from skyledger.ingest.landed import ingest_responses
from skyledger.models.star import MARTS, Models
from skyledger.quality.suite import Verdict, check_and_record
from skyledger.session import checkpoint, run_concurrently
from skyledger.sources.city_csv import read_city_list
from skyledger.sources.tables import read_landed
from skyledger.warehouse.catalog import Warehouse
from skyledger.warehouse.marts import (
    CITY_LIST,
    STAGED_READINGS,
    publish_models,
    publish_staging_view,
    restage,
    lock_marts,
)
from skyledger.warehouse.raw import bootstrap
from skyledger.warehouse.refresh import refreshed_marts
from skyledger.warehouse.releases import publish_if_checks_pass, quarantine_invalid_rows
from skyledger.warehouse.strict import typed_build


def current_run_no() -> int:
    """Return a run number derived from the current UTC time, such as 20240312000500."""
    return int(f"{utc_now():%Y%m%d%H%M%S}")


def run_hourly_job(
    warehouse: Warehouse,
    landing: str,
    city_csv: str,
    run_no: int | None = None,
    changed_days_only: bool = False,
    strict: bool = False,
) -> bool:
    """Load the responses under ``landing`` and the city list, rebuild the models, and run the quality checks.

    Returns whether all checks passed; their results and the verdict are stored under ``run_no``. A failed check
    does not block publishing. The job is idempotent: rerunning the same input leaves the raw table and marts unchanged.

    ``changed_days_only`` produces the same marts and check results incrementally, parsing and rebuilding only the
    changed days. With ``strict``, a malformed number in the parsed data fails the job before any mart is modified.
    """
    spark = warehouse.spark
    run_no = current_run_no() if run_no is None else run_no
    with sole_writer(spark, warehouse.path(STAGED_READINGS)):
        bootstrap(warehouse)
        run_concurrently(
            spark,
            lambda: ingest_responses(warehouse, read_landed(spark, landing)),
            lambda: _replace_city_list(warehouse, city_csv),
        )
        return rebuild_and_check(warehouse, run_no, changed_days_only, strict).passed


def rebuild_and_check(
    warehouse: Warehouse,
    run_no: int,
    changed_days_only: bool = False,
    strict: bool = False,
) -> Verdict:
    """Run the hourly job's rebuild and quality check steps on the stored history and city list."""
    with lock_marts(warehouse), typed_build(warehouse, run_no, strict):
        if changed_days_only:
            with refreshed_marts(warehouse, strict) as refresh:
                return check_and_record(warehouse, refresh.models, run_no)
        staged = restage(warehouse, strict=strict).rows()
        publish_models(warehouse, staged)
        models = Models(staged, *[warehouse.read("analytics", mart) for mart in MARTS])
        return check_and_record(warehouse, models, run_no)


def run_gated_rebuild(
    warehouse: Warehouse,
    screened: bool = False,
    run_no: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the marts from the stored raw table and city list, and publish them only if all checks pass.

    With ``screened``, rows that would fail a check are quarantined first instead of blocking the release. With
    ``strict``, a malformed number fails the job.
    """
    run_no = current_run_no() if run_no is None else run_no
    with sole_writer(warehouse.spark, warehouse.path(STAGED_READINGS)), typed_build(
        warehouse, run_no, strict
    ):
        bootstrap(warehouse)
        staged, cities = (
            restage(warehouse, strict=strict).rows(),
            warehouse.table(CITY_LIST).read(),
        )
        if screened:
            staged, cities = quarantine_invalid_rows(warehouse, staged, cities, run_no)
        publish_staging_view(warehouse)
        return publish_if_checks_pass(warehouse, staged, cities, run_no)


def _replace_city_list(warehouse: Warehouse, city_csv: str) -> None:
    """Overwrite the city list. The CSV is read in full first, so a malformed or emptied file fails before the write."""
    cities = checkpoint(read_city_list(warehouse.spark, city_csv))
    city_table = warehouse.table(CITY_LIST)
    if cities.isEmpty() and not city_table.read().isEmpty():
        raise ValueError(f"{city_csv} lists no city; the stored list stays as it is.")
    city_table.replace(cities)
