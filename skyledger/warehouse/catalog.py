"""A warehouse of Parquet tables stored under one directory and registered in the Spark catalog.

Plain Parquet has no transactions, so each table must have one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_xor,
    col,
    count,
    expr,
    regexp_extract,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from skyledger.files import make_folder, path_exists, write_metadata
from skyledger.session import (
    scratch_folder,
    create_small_dataframe,
    apply_runtime_settings,
)
from skyledger.warehouse.descriptions import Description

LAYERS = ("raw", "staging", "analytics")

# Date partition values. None is the partition for rows with a null timestamp.
Days = Collection[date | None]

# A file with this many readings is a few megabytes in size.
MIN_ROWS_PER_FILE = 50_000

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Readers ignore files whose name starts with an underscore.
_STALE_MARKER = "_outdated"


class Day(NamedTuple):
    """A date partition column ``name`` derived from the timestamp column ``of``."""

    name: str
    of: str

    def value(self) -> Column:
        """Return the partition date, capped at 9999-12-31 as timestamps derived from a call that day can exceed it."""
        day = col(self.of).cast("date")
        max_date = expr(f"DATE '{date.max}'")
        return when(day > max_date, max_date).otherwise(day)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and physical layout.

    ``version`` names an integer partition column whose partitions can be overwritten individually. ``location`` is
    set for tables stored outside the warehouse directory.
    """

    layer: str
    name: str
    schema: str
    version: str | None = None
    day: Day | None = None
    sort_by: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    description: Description = Description("", {})
    location: str | None = None

    @cached_property
    def column_types(self) -> dict[str, str]:
        return {
            column.name: column.dataType.simpleString()
            for column in StructType.fromDDL(self.schema)
        }

    @property
    def columns(self) -> list[str]:
        return list(self.column_types)

    @property
    def partition_types(self) -> dict[str, str]:
        return ({self.version: "bigint"} if self.version else {}) | (
            {self.day.name: "date"} if self.day else {}
        )


@dataclass(frozen=True)
class Table:
    """A warehouse table. Use ``Warehouse.table`` to get an instance."""

    spark: SparkSession
    spec: TableSpec
    name: str
    location: str

    def read(self) -> DataFrame:
        """Return all rows, including partition columns."""
        return self.spark.table(self.name)

    def rows(self) -> DataFrame:
        """Return all rows, excluding partition columns."""
        return self.read().select(self.spec.columns)

    def read_days(self, days: Days) -> DataFrame:
        """Return the rows for the given dates, pruning all other partitions."""
        return self.read().filter(is_in_dates(self.spec.day.name, days))

    def days(self, version: int | None = None) -> set[date | None]:
        """Return the partition dates registered in the catalog, optionally for a single version."""
        return set(map(_parse_partition_date, self._partitions(version)))

    def file_fingerprints(self) -> dict[date | None, int]:
        """Return a hash per date partition that changes on every write. Files are listed but not read."""
        files_df = self.spark.read.format("binaryFile").load(
            self.location, recursiveFileLookup=True
        )
        day, file_name = (
            regexp_extract("path", r"=([^/]+)/([^/]+)$", group) for group in (1, 2)
        )
        return dict(
            files_df.groupBy(day.try_cast("date"))
            .agg(bit_xor(xxhash64(file_name)))
            .collect()
        )

    def would_scatter(self, source_df: DataFrame) -> bool:
        """Return whether writing ``source_df`` without rebalancing by date would produce many small files.

        The input should be read directly from files. The check scans one column and may avoid shuffling the rest.
        """
        if self.spec.day is None:
            return False
        file_key = xxhash64(spark_partition_id(), self.spec.day.value()).alias("file")
        row_count, file_count = (
            source_df.select(file_key)
            .agg(count("*"), approx_count_distinct("file"))
            .first()
        )
        return row_count < file_count * MIN_ROWS_PER_FILE

    def append(self, rows: DataFrame, gather: bool = True) -> None:
        """Append ``rows``. Missing columns get their default values; explicit nulls are preserved.

        With ``gather`` enabled, rows are shuffled by date to reduce the number of files per partition.
        """
        self._insert("INTO", self._arranged(rows, gather), fixed={})

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        days: Days | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the whole table, one version, or the given dates. See ``append`` for ``gather``.

        A date-partitioned table retains its existing rows until all new rows are written, and is unchanged if the
        job fails. Dynamic partition overwrite only replaces partitions that receive rows, so a marker file is
        written to each existing target partition to identify the stale ones that still need to be cleared.
        """
        static_values = (
            {} if version is None else {self.spec.version: str(int(version))}
        )
        existing_partitions = self._partitions(version) if self.spec.day else []
        marker_paths = {
            part: f"{self.location}/{part}/{_STALE_MARKER}"
            for part in existing_partitions
            if days is None or _parse_partition_date(part) in days
        }
        for marker_path in marker_paths.values():
            write_metadata(self.spark, marker_path)
        self._insert("OVERWRITE", self._arranged(rows, gather), static_values)
        for partition, marker_path in marker_paths.items():
            if path_exists(self.spark, marker_path):
                self._empty(partition)

    def register(self) -> None:
        """Register the table in the catalog, recovering any data that an earlier session wrote to its location."""
        spec = self.spec
        location_existed = path_exists(self.spark, self.location)
        make_folder(self.spark, self.location)
        column_defs = [
            f"`{name}` {data_type}"
            + (f" DEFAULT {spec.defaults[name]}" if name in spec.defaults else "")
            + _comment_clause(spec.description.columns.get(name))
            for name, data_type in (spec.column_types | spec.partition_types).items()
        ]
        partition_clause = (
            f"PARTITIONED BY ({', '.join(spec.partition_types)})"
            if spec.partition_types
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(column_defs)}) USING parquet"
            f" OPTIONS (partitionOverwriteMode '{'dynamic' if spec.day else 'static'}')"
            f" {partition_clause}{_comment_clause(spec.description.text)} LOCATION {_quote_literal(self.location)}"
        )
        if location_existed and partition_clause:
            self.spark.catalog.recoverPartitions(self.name)

    def _partitions(self, version: int | None) -> list[str]:
        """List partitions as relative paths like ``call_date=2024-03-01``, optionally for a single version."""
        partition_clause = (
            ""
            if version is None
            else f"PARTITION ({self.spec.version} = {int(version)})"
        )
        return [
            partition
            for (partition,) in self.spark.sql(
                f"SHOW PARTITIONS {self.name} {partition_clause}"
            ).collect()
        ]

    def _empty(self, partition: str) -> None:
        pairs = [part.split("=") for part in partition.split("/")]
        static_values = {
            name: "NULL" if value == _NULL_PARTITION else _quote_literal(value)
            for name, value in pairs
        }
        self._insert(
            "OVERWRITE",
            create_small_dataframe(self.spark, [], self.spec.schema),
            static_values,
        )
        partition_spec = ", ".join(
            f"{name} = {value}" for name, value in static_values.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({partition_spec})"
        )

    def _arranged(self, rows: DataFrame, gather: bool) -> DataFrame:
        """Add the date partition column and sort the rows for writing. Rebalancing splits skewed dates."""
        day = self.spec.day
        if day is None:
            return rows
        dated_df = rows.withColumn(day.name, day.value())
        sort_cols = [
            *[name for name in self.spec.partition_types if name in dated_df.columns],
            *self.spec.sort_by,
        ]
        return (
            dated_df.hint("rebalance", day.name) if gather else dated_df
        ).sortWithinPartitions(*sort_cols)

    def _insert(self, mode: str, rows: DataFrame, fixed: Mapping[str, str]) -> None:
        """Insert the table's columns from ``rows``. ``fixed`` maps leading partition columns to static SQL values."""
        partition_exprs = [
            f"{name} = {fixed[name]}" if name in fixed else name
            for name in self.spec.partition_types
        ]
        partition_clause = f"PARTITION ({', '.join(partition_exprs)})" if fixed else ""
        input_cols = set(rows.columns) - set(fixed)
        column_list = ", ".join(
            f"`{name}`"
            for name in [*self.spec.columns, *self.spec.partition_types]
            if name in input_cols
        )
        statement = f"INSERT {mode} {self.name} {partition_clause} ({column_list}) SELECT {column_list} FROM {{rows}}"
        rows.sparkSession.sql(statement, rows=rows)
        # Streaming micro-batches use a cloned session, whose writes are not visible to this one without a refresh.
        self.spark.catalog.refreshTable(self.name)


@dataclass(frozen=True)
class Warehouse:
    """The namespaces ``raw``, ``staging`` and ``analytics``, stored under ``location``.

    ``prefix`` is prepended to the namespace names so that several warehouses can share a catalog.
    ``marts_namespace`` overrides the namespace name of the analytics layer.
    """

    spark: SparkSession
    location: str
    prefix: str = ""
    marts_namespace: str = "analytics"

    @classmethod
    def scratch(
        cls, spark: SparkSession, marts_namespace: str = "analytics"
    ) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        warehouse = cls(
            apply_runtime_settings(spark),
            scratch_folder(spark),
            f"scratch_{uuid.uuid4().hex[:12]}_",
            marts_namespace,
        )
        warehouse.create_namespaces()
        return warehouse

    def namespace(self, layer: str) -> str:
        """Return the catalog namespace for a layer."""
        return self.prefix + self._name_of(layer)

    def qualified(self, layer: str, name: str) -> str:
        """Return the qualified name of a table or view."""
        return f"{self.namespace(layer)}.{name}"

    def folder(self, layer: str) -> str:
        """Return the directory containing a layer's tables."""
        return f"{self.location}/{self._name_of(layer)}"

    def path(self, spec: TableSpec) -> str:
        """Return a table's data directory."""
        return spec.location or f"{self.folder(spec.layer)}/{spec.name}"

    def holds(self, spec: TableSpec) -> bool:
        """Return whether a table exists in storage, regardless of which session created it."""
        return path_exists(self.spark, self.path(spec))

    def create_namespaces(self) -> None:
        """Create each layer's namespace if it does not exist."""
        for layer in LAYERS:
            location = _quote_literal(self.folder(layer))
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.namespace(layer)} LOCATION {location}"
            )

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, creating it if it does not exist."""
        table = Table(
            self.spark, spec, self.qualified(spec.layer, spec.name), self.path(spec)
        )
        if not self.spark.catalog.tableExists(table.name):
            table.register()
        return table

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a published table or view from the catalog."""
        return self.spark.table(self.qualified(layer, name))

    def kind_of(self, layer: str, name: str) -> Literal["table", "view"] | None:
        """Return the type of a catalog object, or None if it does not exist."""
        catalog = self.spark.catalog
        qualified_name = self.qualified(layer, name)
        if not catalog.tableExists(qualified_name):
            return None
        return (
            "view" if catalog.getTable(qualified_name).tableType == "VIEW" else "table"
        )

    def publish_view(
        self, layer: str, name: str, query: str, description: Description | None = None
    ) -> None:
        """Create or replace a catalog view. If given, ``description`` must list all the query's columns in order."""
        comments = ""
        if description:
            columns = ", ".join(
                f"`{column}`{_comment_clause(text)}"
                for column, text in description.columns.items()
            )
            comments = f"({columns}){_comment_clause(description.text)}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} {comments} AS {query}"
        )

    def _name_of(self, layer: str) -> str:
        return self.marts_namespace if layer == "analytics" else layer


def distinct_dates(rows: DataFrame, timestamp_col: str) -> set[date | None]:
    """Collect the distinct dates of a timestamp column. Result size is bounded by the date range, not the row count."""
    return {
        row[0]
        for row in rows.select(col(timestamp_col).cast("date")).distinct().collect()
    }


def is_in_dates(date_col: str, days: Days) -> Column:
    """Return a predicate that tests whether ``date_col`` is in ``days``. It never evaluates to null."""
    date_literals = [f"DATE '{day}'" for day in days if day is not None]
    in_clause = (
        f"{date_col} IN ({', '.join(date_literals)})" if date_literals else "false"
    )
    return expr(
        f"{date_col} IS NULL OR {in_clause}"
        if None in days
        else f"{date_col} IS NOT NULL AND {in_clause}"
    )


def _parse_partition_date(partition: str) -> date | None:
    value = partition.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def _comment_clause(text: str | None) -> str:
    return f" COMMENT {_quote_literal(text)}" if text else ""


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
