"""Sampling of labelled training data and classifier training on an executor."""

from __future__ import annotations

import io
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from skyledger.llm.tasks import sanitize_text
from skyledger.session import pickle_module_by_value

pickle_module_by_value(__name__)


class LabelledSample(NamedTuple):
    """Untruncated texts and a boolean mask marking those labelled 1."""

    texts: pa.Array
    positive: np.ndarray


def held_out(id_col: str = "doc_id", num_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null ID are never held out."""
    return coalesce(crc32(col(id_col).cast("string")) % num_folds == 0, lit(False))


def training_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    rows_per_class: int = 3_000,
    bytes_per_class: int = 6 * 2**20,
) -> DataFrame:
    """Sample up to ``rows_per_class`` documents and ``bytes_per_class`` of text per class, excluding the holdout set.

    Documents are selected untruncated, ordered by a hash of their ID, so the sample does not depend on partitioning.
    Labels other than 0 or 1, including nulls, are ignored; conflicting labels resolve to 1; and texts are
    deduplicated within each class. Returns ``positive``, ``text`` and ``turn`` (the ID hash).
    """
    labelled_ids = (
        labels.filter(col(label_col).isin(0, 1) & ~held_out())
        .groupBy("doc_id")
        .agg((F.max(label_col) == 1).alias("positive"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("turn", xxhash64("doc_id"))
    )
    negatives, positives = (
        labelled_ids.filter(col("positive") == is_positive)
        .orderBy("turn")
        .limit(rows_per_class)
        for is_positive in (False, True)
    )
    sampled_ids = broadcast(negatives.union(positives))
    texts = (
        docs.select("doc_id", sanitize_text("text").alias("text"))
        .join(sampled_ids, "doc_id")
        .groupBy("positive", "text")
        .agg(F.min("turn").alias("turn"))
        .filter(octet_length("text") <= bytes_per_class)
    )
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("positive").orderBy("turn", "text")
    )
    return (
        texts.withColumn("bytes", cumulative_bytes)
        .filter(col("bytes") <= bytes_per_class)
        .drop("bytes")
    )


def fit_on_executor(
    examples: DataFrame, train_fn: Callable[[LabelledSample], Sequence[np.ndarray]]
) -> Sequence[np.ndarray]:
    """Run ``train_fn`` on a ``training_sample``, which may be empty, and return the fitted parameters.

    Training needs many times the memory of its input. Running it in a task makes it retryable, and only the
    parameters are collected to the driver.
    """

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("turn", "ascending"), ("text", "ascending")])
        buffer = io.BytesIO()
        np.savez(
            buffer,
            *train_fn(
                LabelledSample(
                    table["text"].combine_chunks(),
                    table["positive"].to_numpy().astype(bool),
                )
            ),
        )
        pa.default_memory_pool().release_unused()
        return pa.table({"parameters": [buffer.getvalue()]})

    model_rows = examples.groupBy().applyInArrow(fit, "parameters binary").collect()
    if not model_rows:
        return train_fn(LabelledSample(pa.array([], pa.string()), np.zeros(0, bool)))
    return list(np.load(io.BytesIO(model_rows[0].parameters)).values())
