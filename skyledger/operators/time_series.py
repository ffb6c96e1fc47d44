"""Trailing windows and as-of lookups that scale linearly with row count, regardless of series density."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    when,
)

from skyledger.functions.times import MICROSECOND, interval_literal, time_bucket_index
from skyledger.operators.ordered import (
    RunningAggregate,
    merge_partial_aggregates,
    with_running_aggregates,
)
from skyledger.session import checkpoint


def trailing_statistics(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    duration: timedelta,
) -> DataFrame:
    """Compute statistics over the inclusive window ``[t - duration, t]`` for each key and distinct timestamp ``t``.

    The statistics are ``rows``, and the ``count``, ``sum``, ``min`` and ``max`` of the non-null values.

    Time is bucketed into blocks of length ``duration``. A window ending at a given offset covers its own block
    up to that offset plus the previous block from that offset on. Each timestamp is therefore emitted twice, in its
    own block and at the same offset in the next, and a forward and a backward running aggregate are merged.
    """
    merge_functions = {
        "rows": "sum",
        "count": "sum",
        "sum": "sum",
        "min": "min",
        "max": "max",
    }
    block_micros = duration // MICROSECOND
    per_timestamp = df.groupBy(*keys, time_col).agg(
        count("*").alias("rows"),
        count(value_col).alias("count"),
        F.sum(value_col).alias("sum"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
    )
    block_entries = (
        checkpoint(per_timestamp)
        .withColumn("_micros", time_bucket_index(col(time_col), MICROSECOND))
        .selectExpr(
            "*",
            f"pmod(_micros, {block_micros}) AS _offset",
            "explode(array(false, true)) AS _carried",
        )
        .selectExpr(
            *keys,
            time_col,
            f"_micros - _offset + IF(_carried, {block_micros}, 0) AS _block",
            "_offset",
            "_carried",
            *[
                f"IF(_carried, NULL, `{name}`) AS own_{name}"
                for name in merge_functions
            ],
            *[
                f"IF(_carried, `{name}`, NULL) AS carried_{name}"
                for name in merge_functions
            ],
        )
    )
    aggregates = {}
    for name, function in merge_functions.items():
        aggregates[f"head_{name}"] = RunningAggregate(function, f"own_{name}", "up_to")
        aggregates[f"tail_{name}"] = RunningAggregate(
            function, f"carried_{name}", "from"
        )
    statistics = [
        merge_partial_aggregates(
            function, col(f"head_{name}"), col(f"tail_{name}")
        ).alias(name)
        for name, function in merge_functions.items()
    ]
    aggregated = with_running_aggregates(
        block_entries, [*keys, "_block"], ["_offset", "_carried"], aggregates
    )
    return aggregated.filter("NOT _carried").select(*keys, time_col, *statistics)


def with_nearest_earlier(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    lag: timedelta,
    tolerance: timedelta,
) -> DataFrame:
    """Add ``match``: the row with the same key whose timestamp is nearest to this row's timestamp minus ``lag``.

    ``match`` is a struct of all non-key columns, or null if no row is within ``tolerance``. Ties are broken by
    the earlier timestamp, then by the lower ``id_col``, which must be a unique integer.

    Each row appears twice in one timeline: as a candidate at its own timestamp and as a probe at its target timestamp.
    Each probe then only has to compare the last candidate before it with the first one after it.
    """
    other_cols = [name for name in df.columns if name not in (*keys, time_col, id_col)]
    is_probe = col("_seeks")

    def build_candidate(tie_break: Column) -> Column:
        return when(
            ~is_probe,
            struct(time_col, tie_break.alias("_tie_break"), id_col, *other_cols),
        )

    timeline = (
        checkpoint(df)
        .withColumn("_seeks", explode(lit([False, True])))
        .withColumns(
            {
                "_at": when(is_probe, col(time_col) - interval_literal(lag)).otherwise(
                    col(time_col)
                ),
                "_lowest_id_last": build_candidate(bitwise_not(id_col)),
                "_lowest_id_first": build_candidate(col(id_col)),
            }
        )
    )
    aggregates = {
        "_before": RunningAggregate("max", "_lowest_id_last"),
        "_after": RunningAggregate("min", "_lowest_id_first", "from"),
    }
    probes = with_running_aggregates(
        timeline, keys, ["_at", "_seeks", id_col], aggregates
    ).filter(is_probe)

    gap_before = col("_at") - col("_before")[time_col]
    gap_after = col("_after")[time_col] - col("_at")
    min_gap = least(gap_before, gap_after, interval_literal(tolerance))
    match = when(gap_before == min_gap, col("_before")).when(
        gap_after == min_gap, col("_after")
    )
    return probes.select(*df.columns, match.dropFields("_tie_break").alias("match"))
