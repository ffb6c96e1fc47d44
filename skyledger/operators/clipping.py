"""Sigma clipping: iteratively remove outliers from each group until convergence."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    pandas_udf,
    sort_array,
    struct,
)

from skyledger.operators.grouping import histogram_statistics
from skyledger.session import materialize

# A histogram of this many values takes 1.6 MB.
MAX_VALUES_PER_ROW = 100_000

_RESULT_SCHEMA = "total bigint, kept bigint, passes int, mean double, stddev double, min double, max double"


def clip_outliers(
    df: DataFrame,
    key: str,
    value_col: str,
    num_stddevs: float,
    margin: float,
    max_values_per_row: int = MAX_VALUES_PER_ROW,
) -> DataFrame:
    """Per key, drop values further from the mean than ``num_stddevs`` standard deviations plus ``margin``.

    Repeats until a pass drops nothing, with no iteration limit. The result has the ``total`` and ``kept`` value
    counts, the number of ``passes`` that dropped values, and the ``mean``, ``stddev``, ``min`` and ``max`` of the
    remaining values. Keys and values must be non-null.

    Groups are first aggregated into histograms. Those with at most ``max_values_per_row`` bins are clipped to
    convergence within a single task; larger ones are clipped together, with one Spark job per pass.
    """
    histogram_df = materialize(
        df.groupBy(key, col(value_col).alias("value")).agg(count("*").alias("weight"))
    )
    large_keys_df = materialize(
        histogram_df.groupBy(key)
        .count()
        .where(col("count") > max_values_per_row)
        .select(key)
    )
    if large_keys_df.isEmpty():
        return _clip_in_tasks(histogram_df, key, num_stddevs, margin)
    small_df = histogram_df.join(large_keys_df, key, "left_anti")
    large_df = histogram_df.join(large_keys_df, key, "left_semi")
    return _clip_in_tasks(small_df, key, num_stddevs, margin).unionByName(
        _clip_in_jobs(large_df, key, num_stddevs, margin)
    )


def _clip_in_tasks(
    histogram_df: DataFrame, key: str, num_stddevs: float, margin: float
) -> DataFrame:
    def clip_group(values: np.ndarray, weights: np.ndarray) -> tuple:
        total, passes = weights.sum(), 0
        while True:
            mean = np.average(values, weights=weights)
            stddev = np.sqrt(np.average((values - mean) ** 2, weights=weights))
            outliers = np.abs(values - mean) > num_stddevs * stddev + margin
            if not outliers.any():
                return (
                    total,
                    weights.sum(),
                    passes,
                    mean,
                    stddev,
                    values.min(),
                    values.max(),
                )
            values = values[~outliers]
            weights = weights[~outliers]
            passes = passes + 1

    @pandas_udf(_RESULT_SCHEMA)
    def clip_batch(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(clip_group, values, weights))

    bins_df = histogram_df.groupBy(key).agg(
        sort_array(collect_list(struct("value", "weight"))).alias("bins")
    )
    return bins_df.select(
        key, clip_batch("bins.value", "bins.weight").alias("result")
    ).select(key, "result.*")


def _clip_in_jobs(
    histogram_df: DataFrame, key: str, num_stddevs: float, margin: float
) -> DataFrame:
    def is_outlier(column: str):
        return F.abs(col(column) - col("mean")) > num_stddevs * col("stddev") + margin

    totals_df = histogram_df.groupBy(key).agg(F.sum("weight").alias("total"))
    has_outliers = is_outlier("min") | is_outlier("max")
    converged_dfs = []
    while not histogram_df.isEmpty():
        stats_df = materialize(
            histogram_statistics(histogram_df, key).withColumnRenamed("count", "kept")
        )
        converged_dfs.append(
            stats_df.where(~has_outliers).withColumn("passes", lit(len(converged_dfs)))
        )
        unconverged_df = histogram_df.join(stats_df.where(has_outliers), key)
        histogram_df = materialize(
            unconverged_df.where(~is_outlier("value")).select(key, "value", "weight")
        )
    return (
        reduce(DataFrame.unionByName, converged_dfs)
        .drop("distinct")
        .join(totals_df, key)
    )
