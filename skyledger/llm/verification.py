"""Verify near-duplicate candidates by exact Jaccard similarity of their shingle sets, in tiles of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest, least, lit, when

from skyledger.llm.crowds import split_candidate_group
from skyledger.llm.tasks import lengths_to_parent_indices, run_starts
from skyledger.operators.components import min_connected_nodes
from skyledger.operators.joins import broadcast_or_salted_join
from skyledger.session import pickle_module_by_value, materialize

pickle_module_by_value(__name__)

# Target shingle count for each side of a tile. Small sets count as _MIN_SET_SIZE, which bounds the sets per tile.
TILE_SHINGLES = 2**18
_MIN_SET_SIZE = 256
_SHINGLES_PER_BATCH = 4096
# If one side of a grid has at most this many tiles, its cost is linear in the number of sets.
_MAX_SHORT_SIDE = 4


def verify_candidate_pairs(
    members: DataFrame,
    neighbours: DataFrame,
    percent: int,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return verified edges ``a``-``b`` that connect every candidate pair with at least ``percent`` Jaccard similarity.

    ``members`` has ``node``, ``anchor``, ``n_shingles`` and ``shingles``. Each member is first compared only with its
    anchor. Matching members are already connected and skip pairwise comparison, so a large group of near-duplicates
    takes linear time. The rest are compared with their whole group, and neighbouring groups with each other. If both
    sides of a comparison are large, its sets are first regrouped by their rarest shingles, which loses no matches.
    """
    anchor_edges, comparisons = _verify_against_anchors(
        members, neighbours, percent, tile_shingles
    )
    grids = _plan_tile_grids(comparisons, tile_shingles)
    is_oversized = least("rows", "columns") > _MAX_SHORT_SIDE
    edges = anchor_edges.union(
        _links_in_tiles(comparisons, grids.filter(~is_oversized), percent)
    )
    if grids.filter(is_oversized).isEmpty():
        return edges

    nodes_to_regroup = (
        broadcast_or_salted_join(
            comparisons.select("host", "node"), grids.filter(is_oversized), ["host"]
        )
        .select("node")
        .distinct()
    )
    members_to_regroup = members.drop("anchor").join(
        materialize(nodes_to_regroup), "node", "left_semi"
    )
    subgroups = split_candidate_group(members_to_regroup, percent)
    anchor_edges, comparisons = _verify_against_anchors(
        materialize(members_to_regroup.join(subgroups.members, "node")),
        subgroups.neighbours,
        percent,
        tile_shingles,
    )
    return edges.union(anchor_edges).union(
        _links_in_tiles(
            comparisons, _plan_tile_grids(comparisons, tile_shingles), percent
        )
    )


def _verify_against_anchors(
    members: DataFrame, neighbours: DataFrame, percent: int, tile_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the verified anchor-member edges and the remaining comparisons.

    Comparisons are keyed by ``host``. ``visits`` is true for the probe side and false for the build side.
    """

    def to_comparison_side(key_column: str, df: DataFrame, is_probe: bool) -> DataFrame:
        return df.select(
            "node",
            col(key_column).alias("host"),
            "n_shingles",
            "shingles",
            lit(is_probe).alias("visits"),
        )

    non_anchors = members.filter("node <> anchor")
    anchor_comparisons = to_comparison_side("node", members, is_probe=False).union(
        to_comparison_side("anchor", non_anchors, is_probe=True)
    )
    anchor_edges = materialize(
        _links_in_tiles(
            anchor_comparisons,
            _plan_tile_grids(anchor_comparisons, tile_shingles),
            percent,
        )
    )
    unmatched = non_anchors.join(
        anchor_edges.selectExpr("b AS node"), "node", "left_anti"
    )
    neighbour_members = broadcast_or_salted_join(
        members,
        materialize(neighbours.withColumnRenamed("guest", "anchor")),
        ["anchor"],
    )
    probe_side = to_comparison_side("anchor", unmatched, is_probe=True).union(
        to_comparison_side("host", neighbour_members, is_probe=True)
    )
    return anchor_edges, to_comparison_side("anchor", members, is_probe=False).union(
        probe_side
    )


def _plan_tile_grids(meetings: DataFrame, tile_shingles: int) -> DataFrame:
    """Count the tile ``rows`` (build side) and ``columns`` (probe side) for each ``host`` that has both sides."""
    is_probe = col("visits")
    set_size = greatest("n_shingles", lit(_MIN_SET_SIZE))
    grids = meetings.groupBy("host").agg(
        ceil(F.sum(when(~is_probe, set_size)) / tile_shingles).alias("rows"),
        ceil(F.sum(when(is_probe, set_size)) / tile_shingles).alias("columns"),
    )
    return materialize(grids.dropna())


def _links_in_tiles(meetings: DataFrame, grids: DataFrame, percent: int) -> DataFrame:
    """Compare the probe and build sides of each ``host`` in ``grids``. Each tile emits at most one edge per set."""
    tiled = (
        broadcast_or_salted_join(meetings, grids, ["host"])
        .withColumn("own", expr("pmod(xxhash64(node), if(visits, columns, rows))"))
        .withColumn(
            "other", expr("explode(sequence(0, if(visits, rows, columns) - 1))")
        )
        .selectExpr(
            "host",
            "if(visits, array(other, own), array(own, other)) AS tile",
            "visits",
            "node",
            "shingles",
        )
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        sides = tile.filter(pc.invert(tile["visits"])), tile.filter(tile["visits"])
        # Sets are never split across tiles, so a grid with a few large sets can have empty rows and columns.
        if not all(map(len, sides)):
            return pa.table({"a": tile["node"][:0], "b": tile["node"][:0]})
        intersection_sizes, size_sums = _pairwise_overlaps(
            *(side["shingles"] for side in sides)
        )
        rows, columns = np.nonzero(
            100 * intersection_sizes >= percent * (size_sums - intersection_sizes)
        )
        nodes = np.concatenate([side["node"].to_numpy() for side in sides])
        roots = nodes[
            min_connected_nodes(rows, len(intersection_sizes) + columns, len(nodes))
        ]
        return pa.table({"a": roots[roots != nodes], "b": nodes[roots != nodes]})

    return tiled.groupBy("host", "tile").applyInArrow(
        find_tile_edges, "a bigint, b bigint"
    )


def _pairwise_overlaps(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection size and the sum of the set sizes for every pair of left and right sets."""
    postings = _Postings(left), _Postings(right)
    common_shingles = np.intersect1d(
        *(side.shingles[run_starts(side.shingles)] for side in postings),
        assume_unique=True,
    )
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_shingles), _SHINGLES_PER_BATCH):
        left_matrix, right_matrix = (
            side.incidence(common_shingles[start : start + _SHINGLES_PER_BATCH])
            for side in postings
        )
        intersection_sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return intersection_sizes, postings[0].sizes[:, None] + postings[1].sizes


class _Postings:
    """An inverted index: the shingles of several sets in ascending order, each with the index of its set."""

    def __init__(self, sets: pa.ChunkedArray):
        shingle_arrays = [np.frombuffer(value, np.uint64) for value in sets.to_pylist()]
        self.sizes = np.array([len(values) for values in shingle_arrays])
        all_shingles = np.concatenate(shingle_arrays)
        order = np.argsort(all_shingles, kind="stable")
        self.shingles, self._owners = (
            all_shingles[order],
            lengths_to_parent_indices(self.sizes)[order],
        )

    def incidence(self, query_shingles: np.ndarray) -> np.ndarray:
        """Return the set-by-shingle incidence matrix for ``query_shingles``, which must be in ascending order."""
        span = slice(
            self.shingles.searchsorted(query_shingles[0]),
            self.shingles.searchsorted(query_shingles[-1], "right"),
        )
        columns = query_shingles.searchsorted(self.shingles[span])
        is_match = query_shingles[columns] == self.shingles[span]
        matrix = np.zeros((len(self.sizes), len(query_shingles)), np.float32)
        matrix[self._owners[span][is_match], columns[is_match]] = 1
        return matrix
