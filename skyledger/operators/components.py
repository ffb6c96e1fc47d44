"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from skyledger.session import pickle_module_by_value, materialize

pickle_module_by_value(__name__)

# Number of Arrow batches a task holds in memory at once; half a million edges at the default batch size.
_BATCHES_IN_MEMORY = 50


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with a representative node as its ``component``.

    Nodes may be scalars or flat structs. Nodes that have only self-loops are excluded.

    Each iteration ranks the nodes by a newly seeded hash and contracts every node into the lowest-ranked node
    reachable through the edges of a single task. This covers at least its neighbours, which removes a constant
    fraction of the nodes regardless of topology, so even a long chain takes a logarithmic number of iterations.
    As the graph shrinks, each task sees more of it, which avoids a long tail of small iterations.
    """
    mapping_dfs = []
    edges_df = materialize(_normalize_edges(edges_df))
    while not edges_df.isEmpty():
        mapping_df = materialize(
            _assign_local_components(edges_df, seed=len(mapping_dfs))
        )
        mapping_dfs.append(mapping_df)
        for side in ("a", "b"):
            edges_df = (
                edges_df.join(mapping_df.toDF(side, "_merged"), side)
                .withColumn(side, col("_merged"))
                .drop("_merged")
            )
        edges_df = materialize(_normalize_edges(edges_df))

    labels_df = mapping_dfs.pop() if mapping_dfs else edges_df.toDF("node", "component")
    for mapping_df in reversed(mapping_dfs):
        labels_df = mapping_df.join(
            labels_df.toDF("component", "_final"), "component", "left"
        ).select("node", coalesce("_final", "component").alias("component"))
    return labels_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _assign_local_components(edges_df: DataFrame, seed: int) -> DataFrame:
    node_type = edges_df.schema["a"].dataType.simpleString()
    ranked_df = edges_df.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    candidates_df = ranked_df.mapInArrow(
        _label_partition_components,
        f"node {node_type}, rank bigint, component {node_type}",
    )
    return candidates_df.groupBy("node").agg(
        F.min(struct("rank", "component"))["component"].alias("component")
    )


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each node in a partition with the lowest-ranked node reachable through the edges held in memory."""
    for batch_group in itertools.batched(batches, _BATCHES_IN_MEMORY):
        edges = pa.Table.from_batches(batch_group)
        sides = [
            edges.select([f"rank_{side}", side]).rename_columns(["rank", "node"])
            for side in ("a", "b")
        ]
        endpoints = pa.concat_tables(sides).combine_chunks()

        # Assign node ids in rank order, breaking ties on the node's own fields.
        ranks, *fields = (
            column.combine_chunks() for column in endpoints.flatten().columns
        )
        codes = np.column_stack(
            [ranks, *[field.dictionary_encode("encode").indices for field in fields]]
        )
        _, first_indices, node_ids = np.unique(
            codes, axis=0, return_index=True, return_inverse=True
        )

        nodes = endpoints.take(first_indices)
        roots = nodes.take(
            min_connected_nodes(*node_ids.reshape(2, -1), count=len(nodes))
        )
        yield from pa.table(
            {"node": nodes["node"], "rank": roots["rank"], "component": roots["node"]}
        ).to_batches()


def min_connected_nodes(src: np.ndarray, dst: np.ndarray, count: int) -> np.ndarray:
    """Return, for each node id below ``count``, the smallest id connected to it by the edges ``src``-``dst``."""
    parent = np.arange(count)
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent
