"""Partial temperature aggregates that can be merged across names, IDs, hours or micro-batches."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

# Column name -> (aggregate expression over readings, function that merges partial results).
_TOTALS = {
    "readings": ("count(*)", "sum"),
    "temp_count": ("count(temperature)", "sum"),
    "temp_sum": ("sum(temperature)", "sum"),
    "min_temp": ("min(temperature)", "min"),
    "max_temp": ("max(temperature)", "max"),
}
TOTAL_COLUMNS = tuple(_TOTALS)


def temperature_aggregates() -> list[Column]:
    """Return expressions that compute the partial aggregates from readings."""
    return [F.expr(f"{agg_sql} AS {name}") for name, (agg_sql, _) in _TOTALS.items()]


def merge_totals(over: WindowSpec | None = None) -> list[Column]:
    """Return expressions that merge partial aggregates within a group or over the given window."""
    merge_exprs = {
        name: F.expr(f"{merge_func}({name})")
        for name, (_, merge_func) in _TOTALS.items()
    }
    return [
        (expr.over(over) if over else expr).alias(name)
        for name, expr in merge_exprs.items()
    ]


def mean_temperature() -> Column:
    """Compute ``avg_temp`` from the partial aggregates, or null if there are no temperatures."""
    return try_divide("temp_sum", "temp_count").alias("avg_temp")
