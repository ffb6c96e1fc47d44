"""Sequence packing for training data. Documents that fit in one sequence are never split."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_agg,
    array_sort,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from skyledger.llm.bin_packing import best_fit_decreasing, improve_by_exchanges
from skyledger.llm.tasks import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    sanitize_text,
    concat_ranges,
    slice_text_batches,
)
from skyledger.llm.tokens import broadcast_encoder
from skyledger.session import pickle_module_by_value, materialize

pickle_module_by_value(__name__)

# Each pool wastes about half a sequence, which at this size is a few parts per 100,000.
POOL_PIECES = 30_000


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into chunks of ``capacity`` tokens (the last may be shorter).

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian 32-bit integers). Null or empty text yields only ``end_id``. Rows are not deduplicated.
    """
    get_encoder = broadcast_encoder(tokenizer_file, end_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            token_ids, offsets = get_encoder()(batch["text"])
            chunk_counts = -(-np.diff(offsets) // capacity)
            doc_indices = lengths_to_parent_indices(chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            chunk_offsets = np.append(
                offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids": to_binary_array(
                        token_ids.astype("<i4", copy=False), chunk_offsets
                    ),
                }
            )

    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(chunks: DataFrame, capacity: int, pool_pieces: int = POOL_PIECES) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, replacing any existing columns of those names.

    Each ``length`` must be between 1 and ``capacity``. Rows are hashed evenly into pools of about ``pool_pieces``,
    regardless of ID or source, and each pool is bin-packed independently. Only lengths are shuffled to the pools.
    """
    rows = chunks.drop("sequence_id", "offset")
    rows = materialize(
        rows.select(
            monotonically_increasing_id().alias("number"), struct("*").alias("row")
        )
    )
    pool_id = pmod(xxhash64("number"), lit(math.ceil(rows.count() / pool_pieces) or 1))

    def pack_pool(items: pa.Table) -> pa.Table:
        items = items.sort_by([("length", "ascending"), ("number", "ascending")])
        lengths = items["length"].to_pylist()
        if None in lengths or not 1 <= lengths[0] <= lengths[-1] <= capacity:
            raise ValueError(f"Every length must be from 1 to {capacity}.")
        bins = improve_by_exchanges(best_fit_decreasing(lengths, capacity), capacity)
        packed_lengths = np.concatenate(bins)
        items_per_bin = np.array([len(bin_items) for bin_items in bins])
        global_offsets = lengths_to_offsets(packed_lengths)[:-1]
        length_order = np.argsort(packed_lengths, kind="stable")
        return pa.table(
            {
                "number": items["number"],
                "sequence_id": (items["pool"][0].as_py() << 32)
                + lengths_to_parent_indices(items_per_bin)[length_order],
                "offset": (
                    global_offsets
                    - np.repeat(
                        global_offsets[lengths_to_offsets(items_per_bin)[:-1]],
                        items_per_bin,
                    )
                )[length_order],
            }
        )

    pools = rows.select(pool_id.alias("pool"), "number", "row.length").groupBy("pool")
    assignments = pools.applyInArrow(
        pack_pool, "number bigint, sequence_id bigint, offset bigint"
    )
    return rows.join(assignments, "number").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and the ``offsets`` where attention must reset."""
    return packed_chunks.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        array_sort(array_agg("offset")).alias("offsets"),
    )
