"""Find maximal runs of consecutive rows (gaps and islands) in groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, max_by, struct, when

from skyledger.operators.ordered import CHUNK, with_chunk_id, one_task_per_chunk
from skyledger.session import checkpoint, estimate_task_count

_CHUNK_BOUNDARY = -1


def find_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    continues: Callable[[Column, Column], Column],
    keep: Column,
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Return one row per run that satisfies the ``keep`` predicate.

    Each group is sorted by ``order``, which must have no ties. A row extends the previous row's run if
    ``continues(previous, row)`` is true; both arguments are structs of all non-key columns. The result, which
    ``keep`` is evaluated on, has the keys, the structs ``first``, ``last`` and ``following`` (the row after
    the run, or null), ``length``, and the maximum of every column in ``peaks`` under its original name.

    Runs are detected per chunk. Only those at a chunk boundary, at most two per chunk, are shuffled together by
    group and merged. The input is checkpointed and counted so that the chunk count, not chunk size, grows with it.
    """
    row_struct = struct(
        *order, *[name for name in rows.columns if name not in (*keys, *order)]
    )
    window = Window.partitionBy(CHUNK, *keys).orderBy("first")
    continues_previous = continues(lag("last").over(window), col("first"))
    next_row = lead("first").over(window)

    def merge_segments(
        segments: DataFrame, is_continuation: Column, following: Column
    ) -> DataFrame:
        return (
            segments.withColumns(
                {
                    "_starts": when(is_continuation, 0).otherwise(1),
                    "following": following,
                }
            )
            .withColumn(
                "_run",
                F.sum("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
            )
            .groupBy(CHUNK, *keys, "_run")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                max_by("following", "last").alias("following"),
                F.sum("length").alias("length"),
                *[F.max(name).alias(name) for name in peaks],
            )
        )

    checkpointed = checkpoint(rows)
    num_chunks = estimate_task_count(rows.sparkSession, checkpointed.count())
    single_row_segments = one_task_per_chunk(
        with_chunk_id(checkpointed, keys, order, num_chunks), num_chunks
    ).select(
        CHUNK,
        *keys,
        *peaks,
        row_struct.alias("first"),
        row_struct.alias("last"),
        lit(1).alias("length"),
    )
    at_boundary = (col("_run") == 1) | col("following").isNull()
    chunk_runs = (
        merge_segments(single_row_segments, continues_previous, next_row)
        .filter(at_boundary | keep)
        .withColumn(CHUNK, when(at_boundary, _CHUNK_BOUNDARY).otherwise(col(CHUNK)))
    )
    previous_ends_chunk = lag("following").over(window).isNull()
    merged_runs = merge_segments(
        chunk_runs,
        previous_ends_chunk & continues_previous,
        coalesce("following", next_row),
    )
    return merged_runs.filter(keep).drop(CHUNK, "_run")
