"""Helpers for comparing Spark results with DuckDB or plain Python rows, ignoring row order."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from skyledger.schemas import INPUT_TABLES
from skyledger.sources.tables import table_path
from tests.rows import session_settings

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(table_path(data_dir, name))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples."""
    return list(
        zip(*[column.to_pylist() for column in df.toArrow().columns], strict=True)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without truncating scan filters."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        with redirect_stdout(io.StringIO()) as output:
            df.explain()
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node: JavaObject) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match as multisets. Doubles use a tolerance because summation order can vary."""
    actual, expected = (
        sorted(
            map(tuple, collect_rows(rows) if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, open_columns: Sequence[str] = ()
) -> None:
    """Assert that ``df``, excluding ``open_columns``, matches the DuckDB query's column names, types and rows."""
    df = df.drop(*open_columns)
    result = connect_duckdb(data_dir).sql(sql)
    types = [
        _SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in result.types
    ]
    assert df.dtypes == list(
        zip(result.columns, types, strict=True)
    ), f"{df.dtypes} != {result.columns} {types}"
    assert_same_rows(df, result.fetchall())


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]
