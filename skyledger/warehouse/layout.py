"""A copy of the raw history clustered for queries by city and ingestion time range."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger import schemas
from skyledger.functions.times import timestamp_literal
from skyledger.warehouse.catalog import Day, TableSpec, Warehouse

RAW_BY_CITY = TableSpec(
    "raw",
    "raw_by_city",
    schemas.RAW_WEATHER,
    day=Day("ingestion_date", "ingestion_timestamp"),
    sort_by=("city_name", "ingestion_timestamp"),
)


def write_clustered_by_city(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Write all raw rows partitioned by ingestion date, in files that cover disjoint ranges of city and time.

    The id is the last range partitioning key, so a skewed city or a heavily duplicated reading spans multiple files.
    """
    clustered_df = raw_df.repartitionByRange(
        col("ingestion_timestamp").cast("date"), *RAW_BY_CITY.sort_by, "id"
    )
    warehouse.table(RAW_BY_CITY).replace(clustered_df, gather=False)


def read_city_range(
    warehouse: Warehouse, city_name: str, start: datetime, end: datetime
) -> DataFrame:
    """Return a city's rows ingested between ``start`` (inclusive) and ``end`` (exclusive).

    The date filter prunes partitions, and Parquet statistics skip other cities' row groups and pages.
    """
    ingestion_ts = col("ingestion_timestamp")
    start_ts = timestamp_literal(start)
    end_ts = timestamp_literal(end)
    return (
        warehouse.table(RAW_BY_CITY)
        .read()
        .filter(
            col("ingestion_date").between(start_ts.cast("date"), end_ts.cast("date"))
        )
        .filter(
            (col("city_name") == city_name)
            & (ingestion_ts >= start_ts)
            & (ingestion_ts < end_ts)
        )
        .select(RAW_BY_CITY.columns)
    )
