"""Builders for small input tables of synthetic test data."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.schemas import INPUT_TABLES
from skyledger.session import create_small_dataframe
from skyledger.sources.tables import table_path

START_TIME = datetime(2024, 3, 1)


def time_at(**offset: float) -> datetime:
    """Return ``START_TIME`` plus the given offset."""
    return START_TIME + timedelta(**offset)


def reading(
    raw_id: int, city: str | None, called_at: datetime | None, **current: object
) -> tuple:
    """Build a raw row with the given current conditions, using the call time as its ingestion time."""
    return (
        raw_id,
        city,
        json.dumps({"current": current}),
        called_at,
        called_at,
        "primary_api",
    )


def make_raw_df(spark: SparkSession, payloads: Sequence[str | None]) -> DataFrame:
    """Build a raw weather DataFrame from the payloads, using each payload's index as its row id."""
    rows = [
        (index, "Ash", payload, START_TIME, START_TIME, None)
        for index, payload in enumerate(payloads)
    ]
    return table(spark, "raw_weather", rows)


def response(
    seq: int,
    city: str,
    called_at: datetime,
    body: str | None = "{}",
    status: int | None = 200,
    error: str | None = None,
) -> tuple:
    """Build a landed API response row."""
    return seq, city, called_at, status, body, error


def document(
    seq: int, batch_id: int, city: object, called_at: datetime | str, **current: object
) -> tuple:
    """Build a document row for the load queue."""
    timestamp = called_at if isinstance(called_at, str) else called_at.isoformat()
    metadata = {
        "city_name": city,
        "api_call_timestamp": timestamp,
        "ingestion_timestamp": timestamp,
    }
    return seq, batch_id, json.dumps({"current": current, "_metadata": metadata})


def city_row(
    city_id: int | None, name: str | None, latitude: float = 0.0, longitude: float = 0.0
) -> tuple:
    """Build a row of the city list."""
    return city_id, name, "Norland", latitude, longitude


def table(spark: SparkSession, table_name: str, rows: Sequence[Sequence]) -> DataFrame:
    """Build a DataFrame from the rows, using the named input table's schema."""
    return create_small_dataframe(spark, rows, INPUT_TABLES[table_name])


def write_rows(path: str | Path, table_name: str, rows: Sequence[Sequence]) -> None:
    """Write rows of an input table as one Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table_name]))
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_snapshot(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all input tables. Any table missing from ``tables`` is written empty."""
    for table_name in INPUT_TABLES:
        write_rows(
            table_path(str(output_dir), table_name),
            table_name,
            tables.get(table_name, []),
        )
    return str(output_dir)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
