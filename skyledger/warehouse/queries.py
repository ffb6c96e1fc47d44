"""Warehouse jobs run on the input tables. Each creates a new warehouse in the cluster's shared scratch directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skyledger.ingest.batches import load_batches
from skyledger.models import star
from skyledger.models.staging import ingested_before, build_staging
from skyledger.session import run_concurrently, create_small_dataframe, materialize
from skyledger.sources.tables import Inputs, read_for_parsing, read_table
from skyledger.warehouse import layout, marts, releases
from skyledger.warehouse.archive import archive_history, tier_sizes
from skyledger.warehouse.catalog import Warehouse, is_in_dates
from skyledger.warehouse.compaction import compact_raw_table
from skyledger.warehouse.dictionary import publish_dictionary
from skyledger.warehouse.lineage import publish_lineage
from skyledger.warehouse.raw import (
    bootstrap,
    import_history,
    last_id,
    rows_by_source,
    create_scratch_warehouse,
)
from skyledger.warehouse.recovery import recover_readings
from skyledger.warehouse.refresh import refresh_marts


def warehouse_bootstrap(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Bootstrap a warehouse, import the history, bootstrap it again, and count the stored rows by source.

    Rows with a null source are imported without that column, so they get the table's default.
    """
    warehouse = Warehouse.scratch(spark)
    history = read_table(spark, inputs, "raw_weather")
    bootstrap(warehouse)
    import_history(warehouse, history.filter("source IS NOT NULL"))
    import_history(warehouse, history.filter("source IS NULL").drop("source"))
    return rows_by_source(bootstrap(warehouse).read())


def build_star_schema(
    spark: SparkSession,
    inputs: Inputs,
    first_build_at: datetime = datetime(2024, 3, 11),
    marts_namespace: str = "analytics",
) -> DataFrame:
    """Publish the models as of ``first_build_at``, load the later rows, and publish again.

    Returns each model's visible row count after each of the three stages.
    """
    warehouse = Warehouse.scratch(spark, marts_namespace)
    history = read_table(spark, inputs, "raw_weather")
    layers = {marts.STAGING_VIEW: "staging", **dict.fromkeys(star.MARTS, "analytics")}

    def count_visible_rows() -> list[int]:
        return run_concurrently(
            spark,
            *[warehouse.read(layer, model).count for model, layer in layers.items()],
        )

    run_concurrently(
        spark,
        lambda: import_history(
            warehouse, history.filter(ingested_before(first_build_at))
        ),
        lambda: warehouse.table(marts.CITY_LIST).replace(
            read_table(spark, inputs, "cities")
        ),
    )
    marts.publish_models(warehouse)
    first_build_counts = count_visible_rows()
    import_history(warehouse, history.filter(~ingested_before(first_build_at)))
    after_append_counts = count_visible_rows()
    marts.publish_models(warehouse)

    kinds = [warehouse.kind_of(layer, model) for model, layer in layers.items()]
    return create_small_dataframe(
        spark,
        list(
            zip(
                layers,
                kinds,
                first_build_counts,
                after_append_counts,
                count_visible_rows(),
                strict=True,
            )
        ),
        "model string, kind string, rows_first_build bigint, rows_after_append bigint, rows_after_rebuild bigint",
    )


def incremental_mart_merge(
    spark: SparkSession,
    inputs: Inputs,
    cuts: Sequence[datetime] = (
        datetime(2024, 3, 9),
        datetime(2024, 3, 10),
        datetime(2024, 3, 11),
    ),
) -> DataFrame:
    """Merge the history into the marts in increments split by ingestion time, repeating the last to simulate a retry.

    Returns the stored facts with the number of the increment that inserted them.
    """
    warehouse = Warehouse.scratch(spark)
    cities = read_table(spark, inputs, "cities")
    remaining = materialize(
        build_staging(
            read_for_parsing(spark, inputs, "raw_weather"), star.FACT_MEASURES
        )
    )
    for increment_no, in_increment in enumerate(
        [*map(ingested_before, cuts), lit(True)]
    ):
        increment = remaining.filter(in_increment)
        marts.merge_increment(warehouse, increment, cities, increment_no)
        remaining = remaining.filter(~in_increment)
    marts.merge_increment(warehouse, increment, cities, len(cuts))

    facts = warehouse.table(marts.FACT_WEATHER).read()
    return facts.select(
        "weather_id",
        "city_id",
        "time_id",
        "temperature",
        "humidity",
        facts.increment_no.cast("int"),
    )


def changed_days_refresh(
    spark: SparkSession,
    inputs: Inputs,
    first_build_at: datetime = datetime(2024, 3, 11),
) -> DataFrame:
    """Build the marts as of ``first_build_at``, load the later rows, and rebuild only the affected date partitions.

    Returns the time dimension and fact row counts per call date, and whether the refresh ``rebuilt`` that date.
    """
    history = read_table(spark, inputs, "raw_weather")
    warehouse = create_scratch_warehouse(
        history.filter(ingested_before(first_build_at))
    )
    warehouse.table(marts.CITY_LIST).replace(read_table(spark, inputs, "cities"))
    refresh_marts(warehouse)
    import_history(warehouse, history.filter(~ingested_before(first_build_at)))
    is_rebuilt = is_in_dates("call_date", refresh_marts(warehouse).days).alias(
        "rebuilt"
    )

    time_rows = (
        warehouse.table(marts.DIM_TIME)
        .read()
        .selectExpr("call_date", "1 AS instants", "0 AS facts")
    )
    mart_rows = time_rows.union(
        warehouse.table(marts.FACT_WEATHER).read().selectExpr("call_date", "0", "1")
    )
    return mart_rows.groupBy("call_date", is_rebuilt).agg(
        *[F.sum(name).alias(name) for name in ("instants", "facts")]
    )


def gated_mart_publish(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Try to publish the marts twice, from validated rows and then from all rows, and report what readers see."""
    warehouse = Warehouse.scratch(spark)
    cities = read_table(spark, inputs, "cities")
    staged = materialize(
        build_staging(
            read_for_parsing(spark, inputs, "raw_weather"), star.FACT_MEASURES
        )
    )
    validated_result = releases.publish_if_checks_pass(
        warehouse,
        *releases.quarantine_invalid_rows(warehouse, staged, cities, run_no=1),
        run_no=1,
    )
    unfiltered_result = releases.publish_if_checks_pass(
        warehouse, staged, cities, run_no=2
    )
    return validated_result.unionByName(unfiltered_result).withColumn(
        "run_no", col("run_no").cast("int")
    )


def raw_dedup_compaction(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Import and compact the history, and return the deduplicated rows with their copy counts, without payloads."""
    return compact_raw_table(
        create_scratch_warehouse(read_table(spark, inputs, "raw_weather"))
    ).drop("api_response")


def city_time_range_read(
    spark: SparkSession,
    inputs: Inputs,
    city_name: str = "Port Quelvarra",
    start: datetime = datetime(2024, 3, 4, 6),
    end: datetime = datetime(2024, 3, 8, 18),
) -> DataFrame:
    """Cluster the history by ingestion date and city, and read one city's rows in an ingestion time range."""
    warehouse = Warehouse.scratch(spark)
    layout.write_clustered_by_city(warehouse, read_table(spark, inputs, "raw_weather"))
    return layout.read_city_range(warehouse, city_name, start, end)


def data_dictionary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish the models, and document each model and source column: type, description, origin, checks and nulls."""
    return publish_dictionary(_build_warehouse(spark, inputs))


def warehouse_lineage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish the models, and list each model and source with its kind and its upstream and downstream lineage."""
    return publish_lineage(_build_warehouse(spark, inputs))


def recover_dropped_readings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish the models, recover dropped readings from their payloads where possible, and return each outcome."""
    return recover_readings(_build_warehouse(spark, inputs))


def raw_history_archive(
    spark: SparkSession,
    inputs: Inputs,
    first_cut_off: datetime = datetime(2024, 3, 4),
    second_cut_off: datetime = datetime(2024, 3, 5),
    location: str | None = None,
) -> DataFrame:
    """Archive old rows, load the queued documents, and archive twice more to simulate a retry. Returns tier sizes."""
    warehouse = create_scratch_warehouse(read_table(spark, inputs, "raw_weather"))
    last_id_before = last_id(warehouse)
    archive_history(warehouse, first_cut_off, location)
    load_batches(warehouse, read_for_parsing(spark, inputs, "load_documents"))
    archive_history(warehouse, second_cut_off)
    archive_history(warehouse, second_cut_off)
    return tier_sizes(warehouse, last_id_before)


def _build_warehouse(spark: SparkSession, inputs: Inputs) -> Warehouse:
    warehouse = create_scratch_warehouse(read_table(spark, inputs, "raw_weather"))
    warehouse.table(marts.CITY_LIST).replace(read_table(spark, inputs, "cities"))
    marts.publish_models(warehouse)
    return warehouse
