"""Queries that run source jobs on the input tables, writing to the cluster's shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import run_concurrently, scratch_folder
from skyledger.sources.city_csv import load_city_editions, write_editions
from skyledger.sources.tables import Inputs, read_table
from skyledger.warehouse.catalog import Warehouse
from skyledger.warehouse.marts import CITY_LIST


def seed_csv_load(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Seed a warehouse with the current city list, load the CSV editions, and return the resulting list."""
    warehouse = Warehouse.scratch(spark)
    editions_path = scratch_folder(spark)
    run_concurrently(
        spark,
        lambda: warehouse.table(CITY_LIST).replace(read_table(spark, inputs, "cities")),
        lambda: write_editions(
            read_table(spark, inputs, "city_csv_lines"), editions_path
        ),
    )
    load_city_editions(warehouse, editions_path)
    return warehouse.table(CITY_LIST).read()
