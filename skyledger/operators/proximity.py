"""Spatial proximity operators that avoid enumerating all point pairs in dense areas.

Points are bucketed into a 3D grid. Cells are small enough that all points in a cell are within the radius of
each other, and each point is compared with the bounding boxes of a fixed number of neighbouring cells.
Individual points are compared only where the boundary of a point's search radius intersects a bounding box.

``points`` always has a unique ``id``, and ``latitude`` and ``longitude`` in degrees.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    sequence,
    struct,
    when,
)

from skyledger.functions.geo import to_cartesian, chord_km
from skyledger.operators.components import connected_components
from skyledger.operators.grouping import join_aggregates
from skyledger.operators.joins import broadcast_or_salted_join
from skyledger.session import pickle_module_by_value, shuffle_partitions, materialize

pickle_module_by_value(__name__)

# Target number of values per task; determines how many time steps of a cell's neighbourhood are batched together.
VALUES_PER_TASK = 250_000
# Dense cells are split across tasks in slices of roughly this many points.
POINTS_PER_SLICE = 1_024

_AXES = ("x", "y", "z")
# Slightly less than 1 / sqrt(3), so that a cell's diagonal is shorter than the radius.
_CELL_SIZE_FACTOR = 0.577
# A cell padded by the radius on both sides overlaps at most two coarse cells per axis.
_COARSE_CELL_SIZE_FACTOR = 3


def cluster_by_distance(
    points: DataFrame, keys: Sequence[str], radius_km: float
) -> DataFrame:
    """Cluster points that are transitively connected by distances of at most ``radius_km``.

    Returns the keys, ``id`` and a ``cluster`` label. Points with different keys are never connected, and ``id``
    need only be unique per key.
    """
    radius = chord_km(radius_km)
    grid_points = materialize(
        _split_dense_cells(_assign_grid_cells(points, keys, radius), keys)
    )
    candidates = _join_nearby_cells(
        grid_points.drop("slice"),
        _summarize_cells(grid_points, [*keys, "slice"]),
        keys,
        radius,
    )
    # Repartition explicitly: Spark sizes partitions by bytes, which ignores the cost of the distance comparisons.
    candidates = candidates.filter("cell < other_cell").repartition(
        shuffle_partitions(points.sparkSession), "slice"
    )
    other_points = grid_points.selectExpr(
        "slice AS member_slice", *[f"{axis} AS other_{axis}" for axis in _AXES]
    )
    # One pair within the radius is enough to connect two cells, and a semi join stops at the first match.
    join_condition = (col("slice") == col("member_slice")) & _is_within_radius(
        radius, "{0} - other_{0}"
    )
    edges = candidates.join(other_points, join_condition, "left_semi").selectExpr(
        "cell AS a", "other_cell AS b"
    )
    components = connected_components(edges).toDF("cell", "component")
    return grid_points.join(components, "cell", "left").select(
        *keys, "id", coalesce("component", "cell").alias("cluster")
    )


def neighbour_medians(
    points: DataFrame, series: DataFrame, radius_km: float
) -> DataFrame:
    """Add the count (``neighbours``) and ``median`` of neighbouring values at the same step to each ``series`` row.

    ``series`` has a finite ``value`` per point ``id`` and integer ``step``, and is read once. Each value is replicated
    once to every slice of every nearby cell, where the medians are computed, so point pairs are never shuffled.
    """
    radius = chord_km(radius_km)
    grid_points = materialize(_assign_grid_cells(points, [], radius))
    cell_pairs = (
        _join_nearby_cells(grid_points, _summarize_cells(grid_points, []), [], radius)
        .select("cell", "other_cell", "points")
        .distinct()
    )
    cell_window = Window.partitionBy("cell")
    cell_point_count = when(col("cell") == col("other_cell"), col("points"))
    routes = cell_pairs.select(
        col("other_cell").cast("string").alias("origin"),
        col("cell").cast("string").alias("destination"),
        ceil(F.max(cell_point_count).over(cell_window) / POINTS_PER_SLICE).alias(
            "slices"
        ),
        ceil(VALUES_PER_TASK / F.sum("points").over(cell_window)).alias("steps"),
    )
    grid_series = series.join(
        grid_points.selectExpr("id", *_AXES, "string(cell) AS origin"), "id"
    )
    replicated = broadcast_or_salted_join(
        grid_series, materialize(routes), ["origin"]
    ).selectExpr("*", "explode(sequence(0, slices - 1)) AS slice")
    tiles = replicated.selectExpr(
        "struct(destination, slice, floor(step / steps) AS period) AS tile",
        "origin = destination AND pmod(xxhash64(id), slices) = slice AS is_own",
        *_AXES,
        "id",
        "step",
        "value",
    )
    grouped_tiles = tiles.repartition(
        shuffle_partitions(points.sparkSession), "tile"
    ).groupBy("tile")
    output_schema = (
        "id bigint, step bigint, value double, neighbours bigint, median double"
    )
    return grouped_tiles.applyInArrow(
        lambda tile: _compute_tile_medians(tile, radius), output_schema
    )


def _compute_tile_medians(tile: pa.Table, radius: float) -> pa.Table:
    """Compute neighbour counts and medians for a tile's ``is_own`` rows, ranking each distinct neighbour set once."""
    _, first_rows, point_indices = np.unique(
        tile["id"].to_numpy(), return_index=True, return_inverse=True
    )
    _, step_indices = np.unique(tile["step"].to_numpy(), return_inverse=True)
    positions = np.column_stack([tile[axis].to_numpy()[first_rows] for axis in _AXES])
    is_own = tile["is_own"].to_numpy()
    values = tile["value"].to_numpy()
    sort_order = np.lexsort((values, step_indices))

    owned_points, owned_indices = np.unique(point_indices[is_own], return_inverse=True)
    median_stats = np.zeros((len(owned_points), 4, step_indices.max() + 1))
    index_by_neighbourhood = {}
    for index, point in enumerate(owned_points):
        in_radius = ((positions - positions[point]) ** 2).sum(axis=1) <= radius * radius
        cached_index = index_by_neighbourhood.setdefault(
            np.packbits(in_radius).tobytes(), index
        )
        if cached_index == index:
            rows = sort_order[in_radius[point_indices[sort_order]]]
            counts = np.bincount(step_indices[rows], minlength=median_stats.shape[2])
            low_offsets = np.cumsum(counts) - counts + counts // 2 - 1
            median_stats[index] = [
                counts,
                *values[rows.take(low_offsets + np.arange(3)[:, None], mode="clip")],
            ]
        median_stats[index] = median_stats[cached_index]

    # The three central values are enough to compute the median excluding the point's own value.
    counts, low, middle, high = median_stats[owned_indices, :, step_indices[is_own]].T
    lower = np.where(low < values[is_own], low, middle)
    upper = np.where(middle < values[is_own], middle, high)
    medians = pa.array(
        np.where(counts % 2 == 0, lower, (lower + upper) / 2), mask=counts == 1
    )
    owned_rows = tile.select(["id", "step", "value"]).filter(is_own)
    return owned_rows.append_column(
        "neighbours", pa.array(counts.astype(np.int64) - 1)
    ).append_column("median", medians)


def _split_dense_cells(grid_points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``slice``, which subdivides dense cells on a finer grid. Points lie on a surface, hence the square root."""
    grid_points = materialize(grid_points)
    num_splits_sql = f"(ceil(sqrt(points / {POINTS_PER_SLICE})) - 1)"
    slice_coords = [
        f"ifnull(round({num_splits_sql} * try_divide({a} - low_{a}, high_{a} - low_{a})), 0D)"
        for a in _AXES
    ]
    cells = (
        _summarize_cells(grid_points, keys)
        .drop(*keys)
        .withColumnRenamed("other_cell", "cell")
    )
    return join_aggregates(grid_points, cells, ["cell"]).selectExpr(
        *grid_points.columns, f"struct(cell, {', '.join(slice_coords)}) AS slice"
    )


def _assign_grid_cells(
    points: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    cell_size = radius * _CELL_SIZE_FACTOR
    cell = struct(*keys, *[floor(col(axis) / cell_size).alias(axis) for axis in _AXES])
    cartesian_points = points.withColumns(
        to_cartesian(col("latitude"), col("longitude"))
    )
    return cartesian_points.select(*keys, "id", *_AXES, cell.alias("cell"))


def _summarize_cells(grid_points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the point count and bounding box of each non-empty cell, aliased as ``other_cell``."""
    return grid_points.groupBy(*keys, col("cell").alias("other_cell")).agg(
        count("*").alias("points"),
        *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
    )


def _join_nearby_cells(
    grid_points: DataFrame, cells: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """Join each point to every cell whose bounding box is within ``radius``, using an equi-join on a coarser grid."""
    coarse_cell_size = radius * _COARSE_CELL_SIZE_FACTOR
    coarse_keys = {
        f"district_{axis}": floor(col(axis) / coarse_cell_size) for axis in _AXES
    }
    for axis, coarse_key in zip(_AXES, coarse_keys, strict=True):
        first = (col(f"low_{axis}") - radius) / coarse_cell_size
        last = (col(f"high_{axis}") + radius) / coarse_cell_size
        cells = cells.withColumn(
            coarse_key, explode(sequence(floor(first), floor(last)))
        )
    bbox_in_radius = _is_within_radius(
        radius, "greatest(low_{0} - {0}, {0} - high_{0}, 0D)"
    )
    return (
        grid_points.withColumns(coarse_keys)
        .join(cells, [*keys, *coarse_keys])
        .filter(bbox_in_radius)
    )


def _is_within_radius(radius: float, offset: str) -> Column:
    """Check that a vector's length is at most ``radius``; ``offset`` is SQL for its component along axis ``{0}``."""
    return (
        expr(" + ".join(f"pow({offset.format(axis)}, 2)" for axis in _AXES))
        <= radius * radius
    )
