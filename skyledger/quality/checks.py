"""Declarative data quality checks on named tables. Each check can return its failures and passes if it has none."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from skyledger.operators.grouping import find_duplicate_keys
from skyledger.operators.joins import salted_join
from skyledger.session import create_small_dataframe

Tables = Mapping[str, DataFrame]
# Maps (model, column) to an expression for the number of times the current value occurs in that column.
Occurrences = Callable[[str, str], Column]


@dataclass(frozen=True)
class NotNull:
    """Reports one failure per row where the column is null."""

    name: ClassVar[str] = "not_null"
    model: str
    column: str

    def failures(self, tables: Tables) -> DataFrame:
        return tables[self.model].filter(col(self.column).isNull())

    def failures_of(self, value: Column, occurrences: Occurrences) -> Column:
        return when(value.isNull(), occurrences(self.model, self.column))


@dataclass(frozen=True)
class Unique:
    """Reports one failure per duplicated non-null value."""

    name: ClassVar[str] = "unique"
    model: str
    column: str

    def failures(self, tables: Tables) -> DataFrame:
        return find_duplicate_keys(tables[self.model], [self.column])

    def failures_of(self, value: Column, occurrences: Occurrences) -> Column:
        return when(value.isNotNull() & (occurrences(self.model, self.column) > 1), 1)


@dataclass(frozen=True)
class Relationship:
    """Reports one failure per row whose non-null foreign key is missing from the parent column."""

    name: ClassVar[str] = "relationships"
    model: str
    column: str
    parent: str
    parent_column: str

    def failures(self, tables: Tables) -> DataFrame:
        parent_keys_df = (
            tables[self.parent]
            .select(col(self.parent_column).alias(self.column))
            .distinct()
        )
        child_df = tables[self.model].filter(col(self.column).isNotNull())
        return salted_join(child_df, parent_keys_df, [self.column], "left_anti")

    def failures_of(self, value: Column, occurrences: Occurrences) -> Column:
        is_orphaned = value.isNotNull() & (
            occurrences(self.parent, self.parent_column) == 0
        )
        return when(is_orphaned, occurrences(self.model, self.column))


Check = NotNull | Unique | Relationship


def required_columns(checks: Sequence[Check]) -> dict[str, list[str]]:
    """Return the columns that have a not-null check, grouped by model."""
    columns_by_model: dict[str, list[str]] = {}
    for check in checks:
        if isinstance(check, NotNull):
            columns_by_model.setdefault(check.model, []).append(check.column)
    return columns_by_model


def explode_null_columns(columns: Sequence[str]) -> Column:
    """Explode the names of a row's null columns into ``column_name``, so one scan checks all of ``columns``."""
    name_arrays_sql = ", ".join(
        f"IF(`{name}` IS NULL, array('{name}'), array())" for name in columns
    )
    any_null_sql = " OR ".join(f"`{name}` IS NULL" for name in columns)
    return explode(expr(f"IF({any_null_sql}, concat({name_arrays_sql}), NULL)")).alias(
        "column_name"
    )


def run_checks(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``model``, ``column_name``, ``check_name``, ``failures`` and ``passed``.

    Each key is shuffled once, together with the foreign keys that reference it, to evaluate all checks on those
    columns. The remaining not-null checks take one scan per model.
    """
    checks_by_key = defaultdict(list)
    checks_by_model = defaultdict(list)
    key_by_column = {
        (check.model, check.column): _grouping_key(check)
        for check in checks
        if not isinstance(check, NotNull)
    }
    for check in checks:
        key = (
            key_by_column.get((check.model, check.column))
            if isinstance(check, NotNull)
            else _grouping_key(check)
        )
        (checks_by_key[key] if key else checks_by_model[check.model]).append(check)

    result_dfs = [
        _count_key_failures(tables, key, group) for key, group in checks_by_key.items()
    ]
    for model, group in checks_by_model.items():
        result_dfs.append(
            _sum_failures(
                tables[model],
                {check: col(check.column).isNull().cast("int") for check in group},
            )
        )
    spark = next(iter(tables.values())).sparkSession
    empty_df = create_small_dataframe(
        spark,
        [],
        "model string, column_name string, check_name string, failures bigint",
    )
    return reduce(DataFrame.union, result_dfs or [empty_df]).withColumn(
        "passed", col("failures") == 0
    )


def _grouping_key(check: Unique | Relationship) -> tuple[str, str]:
    return (
        (check.parent, check.parent_column)
        if isinstance(check, Relationship)
        else (check.model, check.column)
    )


def _count_key_failures(
    tables: Tables, key: tuple[str, str], checks: Sequence[Check]
) -> DataFrame:
    """Count failures for the checks that share a key, using per-column value counts."""
    columns = list(
        dict.fromkeys([key, *[(check.model, check.column) for check in checks]])
    )
    value_dfs = [
        tables[model].select(col(column).alias("value"), lit(index).alias("origin"))
        for index, (model, column) in enumerate(columns)
    ]
    count_aggs = [
        count_if(col("origin") == index).alias(f"in_{index}")
        for index in range(len(columns))
    ]
    value_counts_df = (
        reduce(DataFrame.union, value_dfs).groupBy("value").agg(*count_aggs)
    )

    def get_occurrences(model: str, column: str) -> Column:
        return col(f"in_{columns.index((model, column))}")

    return _sum_failures(
        value_counts_df,
        {check: check.failures_of(col("value"), get_occurrences) for check in checks},
    )


def _sum_failures(df: DataFrame, failure_exprs: Mapping[Check, Column]) -> DataFrame:
    """Sum each check's failure expression over ``df``. Return one row per check, even if ``df`` is empty."""
    result_structs = [
        struct(
            lit(check.model).alias("model"),
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            coalesce(F.sum(failure_expr), lit(0)).alias("failures"),
        )
        for check, failure_expr in failure_exprs.items()
    ]
    return df.agg(array(*result_structs).alias("results")).select(inline("results"))
