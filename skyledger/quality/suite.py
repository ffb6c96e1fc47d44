"""The data quality suite for the four models, with detailed failure reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit

from skyledger.functions.times import full_text
from skyledger.models.staging import call_time
from skyledger.models.star import Models
from skyledger.operators.grouping import find_duplicate_keys
from skyledger.quality.checks import (
    Check,
    NotNull,
    Relationship,
    Unique,
    explode_null_columns,
    required_columns,
    run_checks,
)
from skyledger.session import run_concurrently, create_small_dataframe
from skyledger.warehouse.catalog import TableSpec, Warehouse
from skyledger.warehouse.raw import NATURAL_KEY

log = logging.getLogger(__name__)

CHECKED_MEASURES = ("temperature", "humidity")
STAGING_REQUIRED = ("id", "city_name", "api_call_timestamp", *CHECKED_MEASURES)

MODEL_CHECKS: tuple[Check, ...] = (
    Unique("stg_weather", "id"),
    *[NotNull("stg_weather", column) for column in STAGING_REQUIRED],
    Unique("dim_cities", "city_id"),
    NotNull("dim_cities", "city_id"),
    NotNull("dim_cities", "city_name"),
    Unique("dim_time", "time_id"),
    NotNull("dim_time", "time_id"),
    Unique("fact_weather", "weather_id"),
    *[
        NotNull("fact_weather", column)
        for column in ("weather_id", "city_id", "time_id", *CHECKED_MEASURES)
    ],
    Relationship("fact_weather", "city_id", "dim_cities", "city_id"),
    Relationship("fact_weather", "time_id", "dim_time", "time_id"),
)

CHECK_RESULTS = TableSpec(
    "analytics",
    "check_results",
    "model string, column_name string, check_name string, failures bigint, passed boolean",
    version="run_no",
)
CHECK_VERDICTS = TableSpec(
    "analytics",
    "check_verdicts",
    "failed_checks bigint, passed boolean",
    version="run_no",
)

# SQL expression used to look up a failing row in each model. The only dim_time row that can fail has no identifier.
_ROW_ID_EXPRESSIONS = {
    "stg_weather": "id",
    "dim_cities": "city_name",
    "dim_time": "NULL",
    "fact_weather": "weather_id",
}


class Verdict(NamedTuple):
    """Per-check results and the number of failed checks."""

    results: DataFrame
    failed_checks: int

    @property
    def passed(self) -> bool:
        return self.failed_checks == 0


def check_models(models: Models, checks: Sequence[Check] = MODEL_CHECKS) -> Verdict:
    """Run the checks and log the overall result. The suite fails if any check fails."""
    results = run_checks(models._asdict(), checks).collect()
    failed_checks = sorted(
        f"{row.check_name} on {row.model}.{row.column_name}"
        for row in results
        if not row.passed
    )
    if failed_checks:
        log.warning(
            "%d of %d checks failed: %s",
            len(failed_checks),
            len(results),
            ", ".join(failed_checks),
        )
    else:
        log.info("All %d checks passed", len(results))
    return Verdict(
        create_small_dataframe(
            models.stg_weather.sparkSession, results, CHECK_RESULTS.schema
        ),
        len(failed_checks),
    )


def check_and_record(warehouse: Warehouse, models: Models, run_no: int) -> Verdict:
    """Run the checks and write the per-check and overall results, versioned by ``run_no``."""
    verdict = check_models(models)
    summary_df = create_small_dataframe(
        warehouse.spark,
        [(verdict.failed_checks, verdict.passed)],
        CHECK_VERDICTS.schema,
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(CHECK_RESULTS).replace(verdict.results, version=run_no),
        lambda: warehouse.table(CHECK_VERDICTS).replace(summary_df, version=run_no),
    )
    return verdict


def null_failures(models: Models) -> DataFrame:
    """Return one row per null value in a required column, with ``row_ref`` identifying the source row."""
    failure_dfs = [
        getattr(models, model).select(
            lit(model).alias("model"),
            explode_null_columns(columns),
            expr(f"string({_ROW_ID_EXPRESSIONS[model]})").alias("row_ref"),
        )
        for model, columns in required_columns(MODEL_CHECKS).items()
    ]
    return reduce(DataFrame.unionByName, failure_dfs)


def repeated_keys(models: Models) -> DataFrame:
    """Return each duplicated value of a model's unique key or the readings' natural key, with its occurrence count."""

    def list_duplicates(
        model: str, key_name: str, key_columns: Sequence[str], key_value: Column
    ) -> DataFrame:
        return find_duplicate_keys(getattr(models, model), key_columns).select(
            lit(model).alias("model"),
            lit(key_name).alias("column_name"),
            key_value.alias("key_value"),
            "occurrences",
        )

    failure_dfs = [
        list_duplicates(
            check.model, check.column, [check.column], col(check.column).cast("string")
        )
        for check in MODEL_CHECKS
        if isinstance(check, Unique)
    ]
    natural_key_value = concat_ws("|", "city_name", full_text(call_time()))
    return reduce(
        DataFrame.unionByName,
        failure_dfs,
        list_duplicates("stg_weather", "natural_key", NATURAL_KEY, natural_key_value),
    )


def orphaned_facts(models: Models) -> DataFrame:
    """Return one row per fact row and foreign key that has no match in the referenced dimension."""
    failure_dfs = [
        check.failures(models._asdict()).selectExpr(
            f"'{check.column}' AS column_name",
            "weather_id",
            f"string({check.column}) AS missing_value",
        )
        for check in MODEL_CHECKS
        if isinstance(check, Relationship)
    ]
    return reduce(DataFrame.unionByName, failure_dfs)
