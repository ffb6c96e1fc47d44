"""Exact quantiles from a histogram, for groups of any size.

Spark's ``median`` and ``percentile`` hold every distinct value of a group in one task's memory. Here
``with_ranks`` ranks the values in parallel, and the other functions select by rank as ordinary aggregates::

    with_ranks(histogram, keys, "value", "weight").groupBy(*keys).agg(median("value"))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from skyledger.operators.ordered import RunningAggregate, with_running_aggregates
from skyledger.session import checkpoint

LAST_RANK = "_last_rank"
GROUP_SIZE = "_group_size"


def with_ranks(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add each row's highest rank in its group and the group's size.

    ``weight_col`` holds the frequency of ``value_col``. Rows may share a value; null values must have weight 0.
    """
    aggregates = {
        LAST_RANK: RunningAggregate("sum", weight_col),
        GROUP_SIZE: RunningAggregate("sum", weight_col, "whole"),
    }
    return with_running_aggregates(checkpoint(histogram), keys, [value_col], aggregates)


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate function: return the group's ``rank``-th smallest value (1-based)."""
    return F.min(when(col(LAST_RANK) >= rank, col(value_col)))


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate function: return the smallest value with at least ``percent`` percent of the group at or below it."""
    return value_at_rank(value_col, expr(f"({GROUP_SIZE} * {percent} + 99) div 100"))


def median(value_col: str) -> Column:
    """Aggregate function: return the middle value, or the mean of the two middle values."""
    return (
        percentile(value_col, 50)
        + value_at_rank(value_col, expr(f"{GROUP_SIZE} div 2 + 1"))
    ) / 2
