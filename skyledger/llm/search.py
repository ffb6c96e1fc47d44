"""Exact top-k inner product search with block-max pruning (Mallia, Suel and Tonellotto, SIGIR 2024).

Each vector component is treated as a term weight. The index sorts rows by ID and splits them into small blocks,
storing each block's rows (the forward index) and the maximum and minimum weight of every term. These give an upper
bound on the block's score for a query. A query visits blocks in descending order of bound and stops when the bounds
fall below its k-th score. Similarity between neighbouring rows affects pruning efficiency, but not the result.

Each task searches one segment of blocks for one batch of queries, so neither side is broadcast or loaded in full.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from skyledger.llm.tasks import lengths_to_parent_indices, concat_ranges, run_starts
from skyledger.operators.ordered import number_rows
from skyledger.session import pickle_module_by_value, materialize

pickle_module_by_value(__name__)

_BLOCKS_SCHEMA = "segment bigint, vec_ids array<bigint>, highs array<bigint>, lows array<bigint>, forward array<bigint>"
_HITS_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"


class BlockIndex(NamedTuple):
    """Block-max index: a DataFrame with one row per block, and the segment count."""

    blocks: DataFrame
    segments: int


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``terms``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Rows are dropped if the ID, vector or any component is null, a component is not finite, or the vector's norm is
    large enough that a score could overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.filter(
        col("vec_id").isNotNull() & (squared_norm < 2.0**62)
    )
    return valid_embeddings.select(
        col("vec_id").cast("bigint"),
        transform(scaled, lambda x: floor(x)).alias("terms"),
    )


def build_index(
    vectors: DataFrame, block_rows: int = 32, segment_rows: int = 8_192
) -> BlockIndex:
    """Build a block-max index from rows of ``vec_id`` and ``terms``. Shorter vectors are zero-padded."""
    rows, num_segments = _assign_partitions(vectors, "segment", segment_rows)

    def build_blocks(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("position")
        split_points = range(block_rows, len(segment), block_rows)
        blocks = np.split(_to_dense_matrix(segment["terms"]), split_points)
        columns = {
            "vec_ids": np.split(segment["vec_id"].to_numpy(), split_points),
            "highs": [block.max(axis=0) for block in blocks],
            "lows": [block.min(axis=0) for block in blocks],
            "forward": [block.ravel() for block in blocks],
        }
        return pa.table({"segment": segment["segment"][: len(blocks)], **columns})

    return BlockIndex(
        materialize(rows.groupBy("segment").applyInArrow(build_blocks, _BLOCKS_SCHEMA)),
        num_segments,
    )


def top_k(
    index: BlockIndex, queries: DataFrame, k: int, batch_rows: int = 1_024
) -> DataFrame:
    """Return the top ``k`` hits for each row of ``queries`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Indexed rows with the query's own ID are excluded, and ties are broken by the smaller ID. Duplicate queries each
    get their own results, and duplicate indexed rows can occupy multiple ranks.
    """
    rows, num_batches = _assign_partitions(queries, "batch", batch_rows)
    query_groups = rows.withColumn("segment", _explode_range(index.segments)).groupBy(
        "segment", "batch"
    )
    block_groups = index.blocks.withColumn(
        "batch", _explode_range(num_batches)
    ).groupBy("segment", "batch")
    hits = block_groups.cogroup(query_groups).applyInArrow(
        lambda segment, batch: search_segment(segment, batch, k)[0], _HITS_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def search_segment(blocks: pa.Table, queries: pa.Table, k: int) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` hits in ``blocks``, and the number of query-block pairs scored.

    Queries advance in lockstep, doubling the blocks visited each round, so a block is scored for many queries at once.
    """
    query_weights = _to_dense_matrix(queries["terms"])
    max_weights = _to_dense_matrix(blocks["highs"])
    min_weights = _to_dense_matrix(blocks["lows"])
    num_dims = min(query_weights.shape[1], max_weights.shape[1])
    # float64 multiplication is fast, and exact as long as no sum can reach 2^53.
    max_abs_score = (
        num_dims
        * int(np.abs(query_weights).max(initial=0))
        * int(np.abs([max_weights, min_weights]).max(initial=0))
    )
    dtype = np.float64 if max_abs_score < 2**53 else object
    query_weights = query_weights[:, :num_dims].astype(dtype)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = blocks["vec_ids"].to_numpy()
    forward_index = [
        weights.reshape(len(ids), max_weights.shape[1])[:, :num_dims].T.astype(dtype)
        for ids, weights in zip(vec_ids, blocks["forward"].to_numpy(), strict=True)
    ]

    upper_bounds = query_weights.clip(min=0) @ max_weights[:, :num_dims].T.astype(
        dtype
    ) + query_weights.clip(max=0) @ min_weights[:, :num_dims].T.astype(dtype)
    block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
    top_hits = np.zeros((3, 0), np.int64)
    kth_scores = np.full(len(query_weights), -np.inf).astype(dtype)
    num_scored = 0
    for start in 2 ** np.arange(len(blocks).bit_length()) - 1:
        round_blocks = block_order[:, start : 2 * start + 1]
        should_score = np.zeros(upper_bounds.shape, bool)
        np.put_along_axis(
            should_score,
            round_blocks,
            np.take_along_axis(upper_bounds, round_blocks, axis=1)
            >= kth_scores[:, None],
            axis=1,
        )
        if not should_score.any():
            break
        candidates = [top_hits]
        for block_idx in np.flatnonzero(should_score.any(axis=0)):
            active_queries = np.flatnonzero(should_score[:, block_idx])
            scores = query_weights[active_queries] @ forward_index[block_idx]
            rows, columns = np.nonzero(
                (scores >= kth_scores[active_queries, None])
                & (query_ids[active_queries, None] != vec_ids[block_idx])
            )
            candidates.append(
                [
                    active_queries[rows],
                    vec_ids[block_idx][columns],
                    scores[rows, columns].astype(np.int64),
                ]
            )
        top_hits, ranks = _rank_hits(np.hstack(candidates))
        kth_scores[top_hits[0, ranks == k]] = top_hits[2, ranks == k]
        top_hits = top_hits[:, ranks <= k]
        num_scored = num_scored + int(should_score.sum())

    query_idx, vec_id, score = top_hits
    hits = {
        "query": queries["position"].take(query_idx),
        "query_id": query_ids[query_idx],
        "vec_id": vec_id,
        "score": score,
    }
    return pa.table(hits), num_scored


def _rank_hits(hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort hits and rank them within each query. The rows of ``hits`` are query index, vector ID and score."""
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    return hits, concat_ranges(1, np.diff(run_starts(hits[0]), append=hits.shape[1]))


def _to_dense_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=0)), np.int64)
    matrix[lengths_to_parent_indices(lengths), concat_ranges(0, lengths)] = (
        lists.flatten().to_numpy()
    )
    return matrix


def _assign_partitions(
    vectors: DataFrame, partition_col: str, partition_size: int
) -> tuple[DataFrame, int]:
    """Add each row's ``position`` in ID order and its partition number; also return the partition count."""
    rows = vectors.select("vec_id", "terms", xxhash64("terms").alias("tie"))
    rows, row_count = number_rows(rows, ["vec_id", "tie"], "position", after=-1)
    return rows.selectExpr(
        "vec_id",
        "terms",
        "position",
        f"position div {partition_size} AS {partition_col}",
    ), math.ceil(row_count / partition_size)


def _explode_range(count: int) -> Column:
    return explode(F.slice(sequence(lit(0).cast("bigint"), lit(count)), 1, count))
