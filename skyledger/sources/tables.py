"""Readers for the Parquet input tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.schemas import INPUT_TABLES
from skyledger.session import apply_runtime_settings

# Input locations: a snapshot directory with one ``<name>.parquet`` per table, or a mapping of table name to path.
Inputs = str | Mapping[str, str]

# Default as-of time for queries.
SNAPSHOT_TIME = datetime(2024, 3, 12)


class MissingInput(LookupError):
    """Raised when no path was provided for a table that a query requires."""


def table_path(inputs: Inputs, table_name: str) -> str:
    """Return the file or directory path of an input table."""
    if not isinstance(inputs, Mapping):
        return f"{inputs}/{table_name}.parquet"
    if table_name not in inputs:
        raise MissingInput(f"No path was given for the table {table_name}.")
    return inputs[table_name]


def read_table(spark: SparkSession, inputs: Inputs, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, dropping any undeclared partition columns."""
    reader = apply_runtime_settings(spark).read
    schema = StructType.fromDDL(INPUT_TABLES[table_name])
    # API responses land in nested day/hour directories.
    df = reader.schema(schema).parquet(
        table_path(inputs, table_name),
        recursiveFileLookup=table_name == "api_responses",
    )
    return df.select(schema.names)


def read_for_parsing(spark: SparkSession, inputs: Inputs, table_name: str) -> DataFrame:
    """Read an input table, repartitioning it if needed to parallelize JSON parsing."""
    return repartition_if_small(read_table(spark, inputs, table_name))


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """Read all API responses under the landing directory, ready for parsing."""
    return read_for_parsing(spark, {"api_responses": landing}, "api_responses")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` by its first column if its file splits would occupy at most half of the cores.

    JSON compresses so well that a single split can take seconds to parse. Large tables are never shuffled here.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() * 2 > parallelism
        else df.repartition(parallelism, df.columns[0])
    )
