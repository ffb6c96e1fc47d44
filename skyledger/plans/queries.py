"""Run warehouse-wide jobs on the input tables, each in a new warehouse in the cluster's shared scratch folder."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from skyledger.ingest.landed import ingest_responses
from skyledger.plans.hourly import rebuild_and_check, run_hourly_job
from skyledger.plans.validation import validate
from skyledger.session import run_concurrently, scratch_folder, create_small_dataframe
from skyledger.sources.city_csv import write_city_list
from skyledger.sources.tables import (
    SNAPSHOT_TIME,
    Inputs,
    read_for_parsing,
    read_table,
    table_path,
)
from skyledger.warehouse.catalog import Warehouse
from skyledger.warehouse.marts import CITY_LIST, FACT_WEATHER, publish_models
from skyledger.warehouse.raw import (
    bootstrap,
    import_history,
    raw_history,
    create_scratch_warehouse,
)
from skyledger.warehouse.strict import FAILED_BUILDS, quarantine_malformed

_STRICT_RUN_SCHEMA = "run_no int, raw_rows bigint, bad_rows bigint, status string, failed_checks int, fact_rows bigint"


def hourly_elt_run(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run the hourly job on the landed responses, on top of the history, and return the rebuilt fact table."""
    city_csv = scratch_folder(spark)
    warehouse, _ = run_concurrently(
        spark,
        lambda: create_scratch_warehouse(read_table(spark, inputs, "raw_weather")),
        lambda: write_city_list(read_table(spark, inputs, "cities"), city_csv),
    )
    run_hourly_job(warehouse, table_path(inputs, "api_responses"), city_csv)
    return warehouse.table(FACT_WEATHER).rows()


def validate_warehouse(
    spark: SparkSession,
    inputs: Inputs,
    as_of: datetime = SNAPSHOT_TIME + timedelta(hours=2),
) -> DataFrame:
    """Validate a new warehouse while it is ``empty``, and again once it is ``built`` from the history."""
    warehouse = Warehouse.scratch(spark)
    bootstrap(warehouse)
    empty_phase_results = validate(warehouse, as_of).selectExpr("'empty' AS phase", "*")
    run_concurrently(
        spark,
        lambda: import_history(warehouse, read_table(spark, inputs, "raw_weather")),
        lambda: warehouse.table(CITY_LIST).replace(read_table(spark, inputs, "cities")),
    )
    publish_models(warehouse)
    return empty_phase_results.union(
        validate(warehouse, as_of).selectExpr("'built'", "*")
    )


def strict_build_recovery(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run strict builds before and after quarantining malformed rows: on the history, then with the responses added.

    Returns each run's counts of raw rows, malformed raw rows, failed checks and published fact rows.
    """
    warehouse = create_scratch_warehouse(read_table(spark, inputs, "raw_weather"))
    warehouse.table(CITY_LIST).replace(read_table(spark, inputs, "cities"))
    runs = [_run_strict_build(warehouse, 1)]
    quarantine_malformed(warehouse)
    runs.append(_run_strict_build(warehouse, 2))
    ingest_responses(warehouse, read_for_parsing(spark, inputs, "api_responses"))
    runs.append(_run_strict_build(warehouse, 3))
    quarantine_malformed(warehouse)
    runs.append(_run_strict_build(warehouse, 4))
    return create_small_dataframe(spark, runs, _STRICT_RUN_SCHEMA)


def _run_strict_build(warehouse: Warehouse, run_no: int) -> tuple:
    try:
        outcome = (
            0,
            "built",
            rebuild_and_check(warehouse, run_no, strict=True).failed_checks,
        )
    except SparkRuntimeException:
        failure = (
            warehouse.table(FAILED_BUILDS).read().filter(f"run_no = {run_no}").first()
        )
        if failure is None:
            raise
        outcome = failure.bad_rows, "failed", None
    fact_count = (
        warehouse.table(FACT_WEATHER).read().count()
        if warehouse.holds(FACT_WEATHER)
        else None
    )
    return run_no, raw_history(warehouse).read().count(), *outcome, fact_count
