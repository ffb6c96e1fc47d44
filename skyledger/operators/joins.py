"""Joins between a large, possibly skewed DataFrame and a table with few rows per key.

Spark's skew join optimization relies on compressed sizes, which underweight duplicate rows, and above 2,000
partitions it detects no skew unless the session was started with a special setting. These joins use row counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from skyledger.session import shuffle_partitions

# Spark's 10 MB broadcast threshold would shuffle every reading to join a few hundred thousand cities. It cannot be
# raised safely, because it is based on file size and JSON decompresses to ten times that.
MAX_BROADCAST_SETTING = "spark.skyledger.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 128 * 2**20

# Fraction of rows sampled to detect hot keys. This affects only partitioning, never the result.
SAMPLED_SHARE = 0.01
# Up to this many rows, joining in a single task is faster than detecting hot keys.
MAX_ROWS_UNSALTED = 250_000

# Salt buckets are hashed to tasks, and several small buckets balance better than one large one.
_SALTS_PER_TASK = 4

# Per-row overhead in a broadcast hash table, excluding string data.
_BYTES_PER_ROW = 48
_BYTES_PER_FIELD = 8


def broadcast_or_salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    table_rows: int | None = None,
) -> DataFrame:
    """Broadcast ``table`` if its measured size is within the limit; otherwise fall back to ``salted_join``.

    ``table`` must have a flat schema. It is read twice, unless it has no string columns and ``table_rows`` is given.
    """
    max_bytes = int(
        table.sparkSession.conf.get(
            MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    if _estimate_size_bytes(table, table_rows) <= max_bytes:
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how, keys_from)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting each hot key in proportion to its row count.

    The key's rows in ``table`` are replicated for each salt. The join keys of ``rows`` are sampled up front; if
    that is expensive, pass a DataFrame with a similar key distribution as ``keys_from``.
    """
    tasks_per_key = _salt_count_per_key(rows if keys_from is None else keys_from, keys)
    if tasks_per_key is None:
        return rows.join(table, list(keys), how)
    # A retried task must send each row to the same partition, so the salt cannot be random or depend on row order.
    # Hash the first non-key column to spread distinct rows, and the source partition id to spread duplicates.
    non_key_cols = [name for name in rows.columns if name not in keys]
    num_salts = tasks_per_key * _SALTS_PER_TASK
    salted_df = rows.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *non_key_cols[:1]), num_salts)
    )
    replicated_df = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _estimate_size_bytes(table: DataFrame, row_count: int | None) -> int:
    string_sizes = [
        coalesce(octet_length(name), lit(0))
        for name, data_type in table.dtypes
        if data_type == "string"
    ]
    fixed_bytes = _BYTES_PER_ROW + _BYTES_PER_FIELD * len(table.columns)
    if row_count is not None and not string_sizes:
        return row_count * fixed_bytes
    return table.agg(F.sum(sum(string_sizes, lit(fixed_bytes)))).first()[0] or 0


def _salt_count_per_key(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of tasks needed for each row's key, or None if no key needs more than one.

    A hot key exceeds one partition's share of the rows, so the driver collects fewer keys than there are partitions.
    """
    key_hash = xxhash64(*keys)
    sample_df = rows.select(key_hash.alias("key")).sample(SAMPLED_SHARE, seed=1)
    sample_size = sample_df.count()
    if sample_size <= MAX_ROWS_UNSALTED * SAMPLED_SHARE:
        return None
    required_tasks = ceil(
        col("count") * shuffle_partitions(rows.sparkSession) / sample_size
    )
    hot_keys_df = (
        sample_df.groupBy("key")
        .count()
        .select("key", required_tasks.alias("tasks"))
        .filter("tasks > 1")
    )
    cases = [
        when(key_hash.isin(hashes), tasks)
        for tasks, hashes in hot_keys_df.groupBy("tasks")
        .agg(array_agg("key"))
        .collect()
    ]
    return coalesce(*cases, lit(1)) if cases else None
