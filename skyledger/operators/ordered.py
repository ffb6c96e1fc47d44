"""Running aggregates over ordered groups of any size.

A window function sorts each group in a single task, which fails when one city holds a third of all rows. This
module range-partitions the rows by (keys, order) into chunks of similar size, so a large group spans many chunks.
Windows run within each chunk, and one partial aggregate row per group and chunk propagates results across chunks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
)

from skyledger.session import checkpoint, estimate_task_count

CHUNK = "_chunk"

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_COMBINERS = {"sum": lambda a, b: coalesce(a + b, a, b), "min": least, "max": greatest}


class RunningAggregate(NamedTuple):
    """An aggregate of ``column`` over a window frame: up to the current row, from it onward, or the whole group."""

    function: Literal["sum", "min", "max"]
    column: str
    span: Literal["up_to", "from", "whole"] = "up_to"


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its row count."""

    rows: DataFrame
    size: int


def merge_partial_aggregates(function: str, left: Column, right: Column) -> Column:
    """Merge two partial results of ``function``. Null represents a partial result with no input values."""
    return _COMBINERS[function](left, right)


def with_chunk_id(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count: int | None = None
) -> DataFrame:
    """Add ``CHUNK``, a number that rises along (keys, order) and is shared by about one partition of rows.

    Spark samples ``rows`` to place the cuts, so pass rows that come from a shuffle or a checkpoint rather
    than straight from a costly parse. Without a ``count`` of chunks, it merges them by their compressed size.
    """
    partitioned_df = (
        rows.repartitionByRange(count, *keys, *order)
        if count
        else rows.repartitionByRange(*keys, *order)
    )
    return partitioned_df.withColumn(CHUNK, spark_partition_id())


def one_task_per_chunk(chunked_df: DataFrame, count: int) -> DataFrame:
    """Give each chunk its own partition for windowing. Hash partitioning would put several chunks in one task."""
    return chunked_df.repartitionById(count, CHUNK)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add the named running aggregates. Each includes the current row, and null keys form a group.

    ``rows`` is read three times, so pass a checkpointed DataFrame.
    """
    num_chunks = estimate_task_count(rows.sparkSession, rows.count())
    # Checkpoint so that both consumers below see the same chunk boundaries.
    chunked_df = checkpoint(with_chunk_id(rows, keys, order, num_chunks))
    window_exprs = {
        name: _aggregate_within_chunk(spec, keys, order)
        for name, spec in aggregates.items()
    }
    within_chunk_df = one_task_per_chunk(chunked_df, num_chunks).withColumns(
        window_exprs
    )
    cross_chunk_df = _aggregate_other_chunks(chunked_df, keys, aggregates)

    def merge_results(name: str, spec: RunningAggregate) -> Column:
        local = col(f"inside.{name}")
        cross_chunk = col(f"outside.{name}")
        return (
            coalesce(cross_chunk, local)
            if spec.span == "whole"
            else merge_partial_aggregates(spec.function, local, cross_chunk)
        )

    join_conditions = [
        col(f"inside.{key}").eqNullSafe(col(f"outside.{key}")) for key in [CHUNK, *keys]
    ]
    # Only a chunk's first and last groups can span other chunks, so at most two rows per partition are broadcast.
    return (
        within_chunk_df.alias("inside")
        .join(broadcast(cross_chunk_df.alias("outside")), join_conditions, "left")
        .select(
            *[f"inside.{name}" for name in rows.columns],
            *[
                merge_results(name, spec).alias(name)
                for name, spec in aggregates.items()
            ],
        )
    )


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str, after: int = 0
) -> NumberedRows:
    """Assign consecutive row numbers starting at ``after + 1``, sorted by ``order``, which must have no ties.

    The rows are checkpointed, so the numbers are stable across reads.
    """
    # The generated ids are consecutive within a chunk, so one offset per chunk closes the gaps between chunks.
    sorted_df = with_chunk_id(rows, [], order).sortWithinPartitions(*order)
    chunked_df = checkpoint(sorted_df.withColumn(name, monotonically_increasing_id()))
    offsets, row_count = [], 0
    for chunk_id, first_id, chunk_size in sorted(
        chunked_df.groupBy(CHUNK).agg(F.min(name), F.count("*")).collect()
    ):
        offsets += [0] * (chunk_id - len(offsets)) + [after + row_count + 1 - first_id]
        row_count += chunk_size
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets or [0])})[{CHUNK}]"
    )
    return NumberedRows(
        chunked_df.withColumn(name, col(name) + expr(offset_sql)).drop(CHUNK), row_count
    )


def _aggregate_within_chunk(
    spec: RunningAggregate, keys: Sequence[str], order: Sequence[str]
) -> Column:
    window = Window.partitionBy(CHUNK, *keys)
    if spec.span != "whole":
        # Spark recomputes an unbounded following frame for every row; reversing the sort order avoids that.
        direction = asc if spec.span == "up_to" else desc
        window = window.orderBy(*map(direction, order)).rowsBetween(
            Window.unboundedPreceding, 0
        )
    return _AGGREGATES[spec.function](spec.column).over(window)


def _aggregate_other_chunks(
    chunked_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For each chunk of a multi-chunk group, compute the other chunks' contribution to each aggregate."""
    group_window = Window.partitionBy(*keys)
    frames = {
        "up_to": group_window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1),
        "from": group_window.orderBy(desc(CHUNK)).rowsBetween(
            Window.unboundedPreceding, -1
        ),
        "whole": group_window,
    }
    partials_df = chunked_df.groupBy(CHUNK, *keys).agg(
        *[
            _AGGREGATES[spec.function](spec.column).alias(name)
            for name, spec in aggregates.items()
        ]
    )
    window_exprs = {
        name: _AGGREGATES[spec.function](name).over(frames[spec.span])
        for name, spec in aggregates.items()
    }
    return partials_df.withColumns(
        {**window_exprs, "_parts": F.count("*").over(group_window)}
    ).filter("_parts > 1")
