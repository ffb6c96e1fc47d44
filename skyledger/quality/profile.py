"""Profiling of numeric columns to detect missing and out-of-range values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

from skyledger.operators.grouping import histogram_statistics
from skyledger.session import checkpoint, create_small_dataframe


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null, non-null and exact distinct counts, min, max, mean and standard deviation.

    The result has one row per column, even if ``df`` is empty. All statistics come from a histogram built in one pass.
    """
    unpivoted_df = df.select(*[col(name).cast("double") for name in columns]).unpivot(
        [], None, "column_name", "value"
    )
    histogram_df = checkpoint(
        unpivoted_df.groupBy("column_name", "value").agg(count("*").alias("weight"))
    )
    null_counts_df = histogram_df.filter("value IS NULL")
    stats_df = histogram_statistics(
        histogram_df.filter("value IS NOT NULL"), "column_name"
    )
    return (
        create_small_dataframe(
            df.sparkSession, [(name,) for name in columns], "column_name string"
        )
        # Both DataFrames are safe to broadcast: they have at most one row per profiled column.
        .join(broadcast(null_counts_df), "column_name", "left")
        .join(broadcast(stats_df), "column_name", "left")
        .selectExpr(
            "column_name",
            "coalesce(weight, 0) AS null_rows",
            "coalesce(count, 0) AS filled_rows",
            "coalesce(`distinct`, 0) AS distinct_values",
            *[f"{stat} AS {stat}_value" for stat in ("min", "max", "mean", "stddev")],
        )
    )
