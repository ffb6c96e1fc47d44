"""Alternatives to window functions that partially aggregate large groups before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_agg, ceil, col, count, struct, when, xxhash64

from skyledger.operators.joins import SAMPLED_SHARE
from skyledger.session import rows_per_task, estimate_task_count


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted by ``order``. Each task shuffles only its own first row per key."""
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    first_rows_df = df.groupBy(*keys).agg(
        F.min(struct(*order, *other_cols)).alias("_first")
    )
    return first_rows_df.select(*keys, "_first.*").select(*df.columns)


def find_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``occurrences``, ignoring keys that contain a null.

    Most keys are distinct, so task memory grows with the number of input rows and partitions are sized by row
    count. Only hot keys large enough to fill a task are aggregated before the shuffle. ``df`` is read up to
    three times.
    """

    def count_duplicates(subset_df: DataFrame) -> DataFrame:
        return (
            subset_df.groupBy(*columns)
            .agg(count("*").alias("occurrences"))
            .filter("occurrences > 1")
        )

    spark = df.sparkSession
    key_hash = xxhash64(*columns)
    non_null_df = df.select(*columns).filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns)
    )
    row_count, hot_keys = _estimate_size_and_hot_keys(non_null_df, key_hash)
    unskewed_df = (
        non_null_df.filter(~key_hash.isin(hot_keys)) if hot_keys else non_null_df
    )
    duplicates_df = count_duplicates(
        unskewed_df.repartition(estimate_task_count(spark, row_count), *columns)
    )
    return (
        duplicates_df.union(
            count_duplicates(non_null_df.filter(key_hash.isin(hot_keys)))
        )
        if hot_keys
        else duplicates_df
    )


def join_aggregates(
    df: DataFrame, aggregates_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to its aggregates, which have one row per key, using null-safe equality.

    A plain join would reuse the aggregate's partitioning, which prevents Spark from splitting skewed partitions.
    The null-safe condition forces a new shuffle on both sides, so Spark can use the runtime statistics to either
    broadcast the aggregates or split large groups across tasks.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        aggregates_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add the named group aggregates to each row. Null keys form a group. ``df`` is read twice."""
    return join_aggregates(
        df,
        df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggregates.items()]),
        keys,
    )


def histogram_statistics(histogram_df: DataFrame, key: str) -> DataFrame:
    """Compute ``count``, ``distinct``, ``min``, ``max``, ``mean`` and population ``stddev`` of the values per key.

    ``histogram_df`` has one row per key and non-null ``value``, with its frequency as ``weight``. The standard
    deviation uses a second pass, because a sum of squares suffers catastrophic cancellation far from zero.
    """
    with_mean_df = with_group_aggregates(
        histogram_df, [key], mean=F.expr("sum(value * weight) / sum(weight)")
    )
    return with_mean_df.groupBy(key).agg(
        F.sum("weight").alias("count"),
        count("*").alias("distinct"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.min("mean").alias("mean"),
        F.expr("sqrt(sum(weight * pow(value - mean, 2)) / sum(weight))").alias(
            "stddev"
        ),
    )


def _estimate_size_and_hot_keys(
    df: DataFrame, key_hash: Column
) -> tuple[int, list[int]]:
    """Estimate the row count and find the hot keys. Each fills a task, so the task count bounds their number.

    Both come from a sample. They affect only partitioning, never the result.
    """
    sample_df = df.sample(SAMPLED_SHARE, seed=1)
    key_counts_df = sample_df.groupBy(key_hash.alias("key")).agg(
        ceil(count("*") / SAMPLED_SHARE).alias("size")
    )
    hot_key = when(col("size") > rows_per_task(df.sparkSession), col("key"))
    row_count, hot_keys = key_counts_df.agg(F.sum("size"), array_agg(hot_key)).first()
    return row_count or 0, hot_keys
