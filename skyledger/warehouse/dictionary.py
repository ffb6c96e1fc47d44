"""Data dictionary with each published column's description, lineage, data quality checks and null count."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.models.staging import FIELDS, PAYLOAD_COLUMN
from skyledger.quality.suite import MODEL_CHECKS
from skyledger.session import create_small_dataframe
from skyledger.warehouse.catalog import TableSpec, Warehouse
from skyledger.warehouse.descriptions import DESCRIPTIONS
from skyledger.warehouse.marts import CITY_LIST, published_models
from skyledger.warehouse.raw import RAW_WEATHER, raw_history

_METADATA_SCHEMA = """model string, column_name string, position int, data_type string, description string,
               derived_from string, checks string"""
DATA_DICTIONARY = TableSpec(
    "analytics",
    "data_dictionary",
    f"{_METADATA_SCHEMA}, model_rows bigint, null_rows bigint",
)


def derived_from(model: str, column: str) -> str | None:
    """Return the upstream columns or payload field a model's column is derived from, or None for source tables."""
    if model in (RAW_WEATHER.name, CITY_LIST.name):
        return None
    call_time_col = "stg_weather.api_call_timestamp"
    if model == "stg_weather":
        return (
            f"raw_weather.{PAYLOAD_COLUMN}:{FIELDS[column].path}"
            if column in FIELDS
            else f"raw_weather.{column}"
        )
    if model == "dim_cities" or column == "city_id":
        return f"cities.{column}"
    if model == "dim_time" or column == "time_id":
        return call_time_col
    return (
        f"stg_weather.id, {call_time_col}"
        if column == "weather_id"
        else f"stg_weather.{column}"
    )


def describe_models(spark: SparkSession, models: Mapping[str, DataFrame]) -> DataFrame:
    """Build the data dictionary with one row per model and column, scanning each model once."""
    metadata_rows, count_dfs = [], []
    for model, df in models.items():
        for position, (name, data_type) in enumerate(df.dtypes, 1):
            checks = sorted(
                check.name
                for check in MODEL_CHECKS
                if (check.model, check.column) == (model, name)
            )
            column_docs = (
                DESCRIPTIONS[model].columns.get(name),
                derived_from(model, name),
                ", ".join(checks) or None,
            )
            metadata_rows.append((model, name, position, data_type, *column_docs))
        non_null_counts_df = df.selectExpr(
            "count(*) AS model_rows",
            *[f"count(`{name}`) AS `{name}`" for name in df.columns],
        )
        count_dfs.append(
            non_null_counts_df.unpivot(
                "model_rows", None, "column_name", "filled"
            ).withColumn("model", lit(model))
        )
    return (
        create_small_dataframe(spark, metadata_rows, _METADATA_SCHEMA)
        .join(reduce(DataFrame.unionByName, count_dfs), ["model", "column_name"])
        .withColumn("null_rows", col("model_rows") - col("filled"))
        .select(DATA_DICTIONARY.columns)
    )


def publish_dictionary(warehouse: Warehouse) -> DataFrame:
    """Rebuild and return the data dictionary table for the raw history, the city list and the models."""
    table = warehouse.table(DATA_DICTIONARY)
    sources = {
        RAW_WEATHER.name: raw_history(warehouse, settle=False)
        .read()
        .select(RAW_WEATHER.columns),
        CITY_LIST.name: warehouse.table(CITY_LIST).read(),
    }
    table.replace(
        describe_models(
            warehouse.spark, sources | published_models(warehouse)._asdict()
        )
    )
    return table.read()
