"""Publish the models: staging as a view, and the marts as tables that are fully rebuilt or incrementally merged.

A full rebuild is written as increment 0 and replaces all previous increments.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from skyledger import schemas
from skyledger.files import path_exists, read_metadata, sole_writer, write_metadata
from skyledger.functions.keys import fact_key
from skyledger.models import star
from skyledger.models.staging import (
    ENVELOPE_COLUMNS,
    FIELDS,
    call_time,
    build_staging,
    staging_view_sql,
)
from skyledger.session import checkpoint, run_concurrently
from skyledger.sources.tables import repartition_if_small
from skyledger.warehouse.catalog import (
    Day,
    Days,
    Table,
    TableSpec,
    Warehouse,
    distinct_dates,
)
from skyledger.warehouse.descriptions import DESCRIPTIONS, Description
from skyledger.warehouse.raw import raw_history

STAGING_VIEW = "stg_weather"

CITY_LIST = TableSpec(
    "staging", "cities", schemas.CITIES, description=DESCRIPTIONS["cities"]
)

DIM_CITIES = TableSpec(
    "analytics", "dim_cities", schemas.CITIES, description=DESCRIPTIONS["dim_cities"]
)

DIM_TIME = TableSpec(
    "analytics",
    "dim_time",
    """time_id string, timestamp timestamp_ntz, hour int, day int, month int, year int, day_of_week int,
       is_weekend boolean, month_name string, day_name string""",
    day=Day("call_date", "timestamp"),
    description=DESCRIPTIONS["dim_time"],
)

# The fact table's time key is a hash, so reports rely on date partition pruning to avoid a full scan.
FACT_WEATHER = TableSpec(
    "analytics",
    "fact_weather",
    """weather_id string, city_id bigint, time_id string, temperature double, feels_like double, humidity int,
       pressure int, wind_speed double, wind_direction string, precipitation double, cloud_cover int,
       uv_index int, visibility int, weather_description string, ingestion_timestamp timestamp_ntz""",
    version="increment_no",
    day=Day("call_date", "api_call_timestamp"),
    description=DESCRIPTIONS["fact_weather"],
)

MART_SPECS = (DIM_CITIES, DIM_TIME, FACT_WEATHER)

REBUILD_INCREMENT_NO = 0

# Parsed history used to build and validate the marts. Every run overwrites the same table.
STAGED_READINGS = TableSpec(
    "staging",
    "staged_readings",
    """id bigint, city_name string, api_call_timestamp timestamp_ntz, ingestion_timestamp timestamp_ntz,
       temperature double, feels_like double, humidity int, pressure int, wind_speed double, wind_direction string,
       precipitation double, cloud_cover int, uv_index int, visibility int, weather_description string""",
    day=Day("call_date", "api_call_timestamp"),
)


def restage(
    warehouse: Warehouse, days: Days | None = None, strict: bool = False
) -> Table:
    """Parse the raw rows into ``STAGED_READINGS``, optionally only for the given dates.

    With ``strict``, any malformed number fails the job, even in a column that no mart uses.
    """
    history = raw_history(warehouse)
    staged_table = warehouse.table(STAGED_READINGS)
    raw_df = (
        history.read()
        if days is None
        else repartition_if_small(history.read_days(days))
    )
    # The raw files are already partitioned by the same date, so no rebalance is needed.
    staged_table.replace(
        build_staging(raw_df, FIELDS if strict else star.FACT_MEASURES, strict),
        days=days,
        gather=False,
    )
    return staged_table


def publish_staging_view(warehouse: Warehouse) -> None:
    """Publish staging as a view over the full history, so appended raw rows are visible immediately."""
    strict = read_metadata(warehouse.spark, _view_strictness_path(warehouse)).get(
        "strict", False
    )
    query = staging_view_sql(
        raw_history(warehouse, settle=False).relation_sql(), strict
    )
    view_comment, column_comments = DESCRIPTIONS[STAGING_VIEW]
    description = Description(
        view_comment,
        {name: column_comments[name] for name in (*ENVELOPE_COLUMNS, *FIELDS)},
    )
    warehouse.publish_view("staging", STAGING_VIEW, query, description)


def set_view_strictness(warehouse: Warehouse, strict: bool) -> None:
    """Set whether staging view queries fail on malformed numbers. Takes effect when the view is next published."""
    write_metadata(warehouse.spark, _view_strictness_path(warehouse), strict=strict)


def _view_strictness_path(warehouse: Warehouse) -> str:
    return f"{warehouse.folder('staging')}/{STAGING_VIEW}_typing.json"


def publish_models(warehouse: Warehouse, staged_df: DataFrame | None = None) -> None:
    """Publish the staging view and rebuild all three marts from the stored raw table and city list.

    Readers see the previous version of each mart until its replacement is computed. If the whole raw table is
    already staged, pass it as ``staged_df`` to avoid parsing it again.
    """
    readings_df = raw_history(warehouse).read() if staged_df is None else staged_df
    cities_df = warehouse.table(CITY_LIST).read()
    dim_cities, dim_time, fact_table = mart_tables(warehouse)
    _invalidate_refresh_state(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: fact_table.replace(
            build_rebuild_facts(readings_df, cities_df),
            gather=fact_table.would_scatter(readings_df),
        ),
        lambda: dim_time.replace(star.build_time_dimension(readings_df)),
        lambda: dim_cities.replace(
            checkpoint(star.build_city_dimension(cities_df, readings_df))
        ),
        lambda: publish_staging_view(warehouse),
    )


def build_rebuild_facts(readings_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Build facts from raw or staged rows, tagged with the full rebuild's increment number."""
    return star.build_facts_with_timestamp(readings_df, cities_df).withColumn(
        "increment_no", lit(REBUILD_INCREMENT_NO)
    )


def readings_missing_from_rebuild(
    warehouse: Warehouse, staged_df: DataFrame
) -> DataFrame:
    """Return staged rows with no matching fact in the last rebuild. Only the fact keys for their dates are read."""
    *_, fact_table = mart_tables(warehouse)
    if not fact_table.days(REBUILD_INCREMENT_NO):
        return staged_df
    rebuilt_df = fact_table.read_days(
        distinct_dates(staged_df, "api_call_timestamp")
    ).filter(col("increment_no") == REBUILD_INCREMENT_NO)
    join_condition = fact_key(col("id"), call_time()) == col("weather_id")
    return checkpoint(
        staged_df.join(rebuilt_df.select("weather_id"), join_condition, "left_anti")
    )


def merge_increment(
    warehouse: Warehouse, staged_df: DataFrame, cities_df: DataFrame, increment_no: int
) -> None:
    """Merge newly loaded staging rows, including late-arriving ones, into the marts. ``staged_df`` is read four times.

    The merge is idempotent: facts overwrite the increment's own partition, and only missing rows are appended
    to the dimensions. The only existing data read is the city dimension and the time dimension's partitions for
    the increment's dates.
    """
    dim_cities, dim_time, fact_table = mart_tables(warehouse)
    _invalidate_refresh_state(warehouse)

    def append_new_timestamps() -> None:
        existing_df = dim_time.read_days(
            distinct_dates(staged_df, "api_call_timestamp")
        ).selectExpr("timestamp", "true")
        timestamps_df = staged_df.selectExpr(
            "api_call_timestamp", "false AS known"
        ).union(existing_df)
        new_df = (
            timestamps_df.groupBy("api_call_timestamp")
            .agg(bool_or("known").alias("known"))
            .filter("NOT known")
        )
        dim_time.append(star.build_time_dimension(new_df))

    run_concurrently(
        warehouse.spark,
        lambda: fact_table.replace(
            star.build_facts_with_timestamp(staged_df, cities_df), version=increment_no
        ),
        append_new_timestamps,
        lambda: dim_cities.append(
            star.build_city_dimension(cities_df, staged_df).exceptAll(dim_cities.read())
        ),
    )


def published_models(warehouse: Warehouse) -> star.Models:
    """Read the four published models from the catalog, excluding partition columns."""
    marts = [
        warehouse.read(spec.layer, spec.name).select(spec.columns)
        for spec in MART_SPECS
    ]
    return star.Models(warehouse.read("staging", STAGING_VIEW), *marts)


def mart_tables(warehouse: Warehouse) -> list[Table]:
    """Return the writable tables for ``MART_SPECS``."""
    if warehouse.kind_of("analytics", FACT_WEATHER.name) == "view":
        raise ValueError(
            f"The marts in {warehouse.namespace('analytics')} are releases; choose another namespace."
        )
    return [warehouse.table(spec) for spec in MART_SPECS]


def lock_marts(warehouse: Warehouse) -> AbstractContextManager[None]:
    """Reject concurrent writers to this namespace's marts. A merge during a rebuild would write duplicate facts."""
    return sole_writer(warehouse.spark, warehouse.path(FACT_WEATHER))


def refresh_state_path(warehouse: Warehouse) -> str:
    """Return the path of the state file where a refresh records the inputs of each date partition."""
    return f"{warehouse.path(FACT_WEATHER)}_built_days.json"


def _invalidate_refresh_state(warehouse: Warehouse) -> None:
    """Clear the refresh state, which becomes stale after any other write to the marts."""
    if path_exists(warehouse.spark, refresh_state_path(warehouse)):
        write_metadata(warehouse.spark, refresh_state_path(warehouse))
