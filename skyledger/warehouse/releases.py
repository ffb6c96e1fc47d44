"""Write-audit-publish: readers keep the last valid marts when a rebuild fails its checks.

Each run writes its marts to its own partition of three candidate tables. Readers use views that select the
latest run listed in ``releases``, so appending one row there publishes all three marts atomically.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from skyledger import schemas
from skyledger.cities.sites import with_city_validation
from skyledger.models import star
from skyledger.quality.suite import STAGING_REQUIRED, check_and_record
from skyledger.session import run_concurrently, create_small_dataframe, materialize
from skyledger.warehouse.catalog import TableSpec, Warehouse
from skyledger.warehouse.marts import FACT_WEATHER, MART_SPECS

RELEASES = TableSpec("analytics", "releases", "run_no bigint")
CANDIDATES = {
    spec.name: replace(
        spec, layer="staging", name=f"{spec.name}_candidates", version="run_no"
    )
    for spec in MART_SPECS
}
SCREENED_READINGS = TableSpec(
    "staging",
    "screened_readings",
    "id bigint, city_name string, api_call_timestamp timestamp_ntz, temperature double, humidity int, problem string",
    version="run_no",
)
SCREENED_CITIES = TableSpec(
    "staging", "screened_cities", f"{schemas.CITIES}, problem string", version="run_no"
)

_OUTCOME_SCHEMA = """run_no bigint, mart string, candidate_rows bigint, failed_checks int, published boolean,
              visible_rows bigint"""


def quarantine_invalid_rows(
    warehouse: Warehouse, staged: DataFrame, cities: DataFrame, run_no: int
) -> tuple[DataFrame, DataFrame]:
    """Return the valid staging and city rows, and quarantine the rest with their failure reason."""
    first_null = coalesce(
        *[when(col(name).isNull(), f"null_{name}") for name in STAGING_REQUIRED]
    )

    def quarantine_and_filter(rows: DataFrame, quarantine_spec: TableSpec) -> DataFrame:
        warehouse.table(quarantine_spec).replace(
            rows.filter("problem IS NOT NULL"), version=run_no
        )
        return rows.filter("problem IS NULL").drop("problem")

    valid_readings, valid_cities = run_concurrently(
        warehouse.spark,
        lambda: quarantine_and_filter(
            staged.withColumn("problem", first_null), SCREENED_READINGS
        ),
        lambda: quarantine_and_filter(
            materialize(with_city_validation(cities)), SCREENED_CITIES
        ),
    )
    return valid_readings, valid_cities


def publish_release_views(warehouse: Warehouse) -> None:
    """Publish the marts as views of the latest release. They are empty until the first release."""
    latest_run_sql = f"SELECT max(run_no) FROM {warehouse.table(RELEASES).name}"
    for mart, spec in CANDIDATES.items():
        query = f"SELECT * EXCEPT (run_no) FROM {warehouse.table(spec).name} WHERE run_no = ({latest_run_sql})"
        warehouse.publish_view("analytics", mart, query)


def publish_if_checks_pass(
    warehouse: Warehouse, staged: DataFrame, cities: DataFrame, run_no: int
) -> DataFrame:
    """Build candidate marts and publish them if every quality check passes. ``staged`` is read multiple times.

    ``run_no`` must exceed that of every previous release. Returns each mart's candidate row count and the row
    count now visible to readers.
    """
    if warehouse.kind_of("analytics", FACT_WEATHER.name) == "table":
        raise ValueError(
            f"The marts in {warehouse.namespace('analytics')} are plain tables; choose another namespace."
        )
    spark = warehouse.spark
    releases = warehouse.table(RELEASES)
    if not releases.read().filter(col("run_no") >= run_no).isEmpty():
        raise ValueError(f"Run {run_no} is not newer than the current release.")
    publish_release_views(warehouse)

    def write_candidate(
        mart: str, rows: DataFrame, avoid_shuffle: bool = False
    ) -> DataFrame:
        table = warehouse.table(CANDIDATES[mart])
        table.replace(
            rows,
            version=run_no,
            gather=not avoid_shuffle or table.would_scatter(staged),
        )
        return table.read().filter(col("run_no") == run_no)

    candidates = run_concurrently(
        spark,
        partial(
            write_candidate, "dim_cities", star.build_city_dimension(cities, staged)
        ),
        partial(write_candidate, "dim_time", star.build_time_dimension(staged)),
        partial(
            write_candidate,
            "fact_weather",
            star.build_facts_with_timestamp(staged, cities),
            avoid_shuffle=True,
        ),
    )
    check_result, *candidate_counts = run_concurrently(
        spark,
        partial(check_and_record, warehouse, star.Models(staged, *candidates), run_no),
        *[rows.count for rows in candidates],
    )
    if check_result.passed:
        releases.append(create_small_dataframe(spark, [(run_no,)], RELEASES.schema))

    visible_counts = run_concurrently(
        spark, *[warehouse.read("analytics", mart).count for mart in star.MARTS]
    )
    outcomes = [
        (
            run_no,
            mart,
            candidate_count,
            check_result.failed_checks,
            check_result.passed,
            visible_count,
        )
        for mart, candidate_count, visible_count in zip(
            star.MARTS, candidate_counts, visible_counts, strict=True
        )
    ]
    return create_small_dataframe(spark, outcomes, _OUTCOME_SCHEMA)
