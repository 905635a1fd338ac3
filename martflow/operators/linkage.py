"""Single-linkage spatial clustering: find nodes that are transitively connected within a distance threshold.

Enumerating all nearby pairs is quadratic in dense areas, and unnecessary since only connectivity matters. Instead,
space is divided into grid cells small enough that any two points in a cell are within the threshold, and two cells are
linked if any pair of points across them is. Their bounding boxes are usually enough to decide this. Otherwise, sparse
boxes are compared point by point, and dense ones are subdivided until the pair is resolved.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.sphere import AXES, chord_length
from martflow.functions.vectors import squared_norm
from martflow.operators.aggregation import union_by_name
from martflow.operators.components import link_members
from martflow.operators.joins import salted_join
from martflow.scratch import settle, materialize_with_metric

# Two boxes are compared point by point if that takes no more comparisons than this.
MAX_COMPARISONS = 4096
# The neighbour search groups cells into blocks of this many cells per axis.
CELLS_PER_BLOCK = 16
# Each split divides a box into this many parts per axis. At the maximum depth, box size reaches coordinate precision.
SPLIT_FACTOR = 4
MAX_SPLIT_DEPTH = 18

_EDGE_COLUMNS = ["a", "b"]
_PAIR_COLUMNS = ["one", "other"]
_BLOCK_COLUMNS = [f"block_{axis}" for axis in AXES]


def build_proximity_edges(
    points: DataFrame, radius_m: float, max_comparisons: int = MAX_COMPARISONS
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as linking all same-``kind`` points within ``radius_m``.

    ``points`` has the columns ``node``, ``kind``, ``x``, ``y`` and ``z``.
    """
    max_chord = chord_length(radius_m)
    box_size = max_chord / math.sqrt(3)
    block_size = box_size * CELLS_PER_BLOCK
    points = settle(_drop_isolated_points(points, max_chord, block_size).distinct())
    box_points = _assign_boxes(points, box_size)
    edge_dfs = [link_members(box_points, ["kind", "box"], "node")]
    pairs = _find_neighbouring_cells(
        _compute_box_bounds(box_points), max_chord, block_size
    )

    for depth in range(MAX_SPLIT_DEPTH + 1):
        classified = _classify_box_pairs(
            pairs, max_chord, max_comparisons, is_last=depth == MAX_SPLIT_DEPTH
        )
        pairs, num_to_split = materialize_with_metric(
            classified, F.count_if(F.col("next_step") == "split")
        )
        edges = (
            _filter_by_step(pairs, "link")
            .select(*_EDGE_COLUMNS)
            .union(_compare(_filter_by_step(pairs, "compare"), box_points, max_chord))
        )
        if not num_to_split:
            return union_by_name([*edge_dfs, edges])
        edge_dfs.append(settle(edges.distinct()))
        box_size /= SPLIT_FACTOR
        box_points = _assign_boxes(points, box_size)
        pairs = _split_box_pairs(
            _filter_by_step(pairs, "split").join(
                edge_dfs[-1], _EDGE_COLUMNS, "left_anti"
            ),
            box_points,
        )


def _drop_isolated_points(
    points: DataFrame, max_chord: float, block_size: float
) -> DataFrame:
    """Keep points whose block is within ``max_chord`` of another node of the same kind.

    Most points are isolated and produce no edges. This prefilter needs only a hash and an id per point.
    """

    def hash_block(indices: Iterable[Column | str]) -> Column:
        return F.xxhash64("kind", *indices).alias("block")

    shared_blocks = (
        _explode_to_blocks(
            points,
            [(F.col(axis) - max_chord, F.col(axis) + max_chord) for axis in AXES],
            block_size,
        )
        .groupBy(hash_block(_BLOCK_COLUMNS))
        .agg((F.min("node") != F.max("node")).alias("is_shared"))
        .filter("is_shared")
    )
    points_with_block = points.select(
        "*", hash_block(F.floor(F.col(axis) / block_size) for axis in AXES)
    )
    return salted_join(
        points_with_block, shared_blocks, ["block"], spread_by=["node"]
    ).select(points.columns)


def _explode_to_blocks(
    df: DataFrame, ranges: Iterable[tuple[Column, Column]], block_size: float
) -> DataFrame:
    """Replicate each row for every block that overlaps its ranges along the three axes."""
    for name, (start, end) in zip(_BLOCK_COLUMNS, ranges):
        df = df.withColumn(
            name,
            F.explode(
                F.sequence(F.floor(start / block_size), F.floor(end / block_size))
            ),
        )
    return df


def _assign_boxes(points: DataFrame, box_size: float) -> DataFrame:
    return points.withColumn(
        "box", F.struct(*(F.floor(F.col(axis) / box_size).alias(axis) for axis in AXES))
    )


def _compute_box_bounds(box_points: DataFrame) -> DataFrame:
    """Return a ``bounds`` struct per kind and box, with its point count, minimum node and bounding box corners."""

    def compute_corner(agg_func: Callable[[str], Column]) -> Column:
        return F.struct(*(agg_func(axis).alias(axis) for axis in AXES))

    summary = box_points.groupBy("kind", "box").agg(
        F.count(F.lit(1)).alias("points"),
        F.min("node").alias("node"),
        compute_corner(F.min).alias("low"),
        compute_corner(F.max).alias("high"),
    )
    return summary.select(
        "kind", F.struct("box", "points", "node", "low", "high").alias("bounds")
    )


def _find_neighbouring_cells(
    cells: DataFrame, max_chord: float, block_size: float
) -> DataFrame:
    """Return the cell pairs (``one``, ``other``) that could be within ``max_chord``.

    The number of cells per block is bounded, which limits join fan-out.
    """
    low, high = (
        [F.col(f"bounds.{corner}.{axis}") for axis in AXES]
        for corner in ("low", "high")
    )
    indexed_cells = cells.withColumns(
        {name: F.floor(start / block_size) for name, start in zip(_BLOCK_COLUMNS, low)}
    )
    # A neighbour is indexed by its low corner, which may be up to one cell width beyond its nearest point.
    ranges = [
        (start - max_chord - block_size / CELLS_PER_BLOCK, end + max_chord)
        for start, end in zip(low, high)
    ]
    probes = _explode_to_blocks(cells, ranges, block_size)
    return (
        probes.withColumnRenamed("bounds", "one")
        .join(
            indexed_cells.withColumnRenamed("bounds", "other"),
            [*_BLOCK_COLUMNS, "kind"],
        )
        .filter(F.col("one.node") < F.col("other.node"))
        .select(
            "kind",
            F.col("one.node").alias("a"),
            F.col("other.node").alias("b"),
            "one",
            "other",
        )
    )


def _classify_box_pairs(
    pairs: DataFrame, max_chord: float, max_comparisons: int, is_last: bool
) -> DataFrame:
    """Drop box pairs more than ``max_chord`` apart, and set ``next_step`` to link, compare or split for the rest."""

    def axis_distance(axis: str, start: str, end: str) -> Column:
        return F.greatest(
            F.col(f"one.{end}.{axis}") - F.col(f"other.{start}.{axis}"),
            F.col(f"other.{end}.{axis}") - F.col(f"one.{start}.{axis}"),
            F.lit(0.0),
        )

    min_squared_distance = squared_norm(
        axis_distance(axis, "high", "low") for axis in AXES
    )
    max_squared_distance = squared_norm(
        axis_distance(axis, "low", "high") for axis in AXES
    )
    num_comparisons = F.col("one.points").cast("double") * F.col("other.points")
    next_step = (
        F.when((max_squared_distance <= max_chord**2) | F.lit(is_last), "link")
        .when(num_comparisons <= max_comparisons, "compare")
        .otherwise("split")
    )
    return pairs.filter(min_squared_distance <= max_chord**2).select(
        "kind",
        *_EDGE_COLUMNS,
        F.col("one.box").alias("one"),
        F.col("other.box").alias("other"),
        next_step.alias("next_step"),
    )


def _filter_by_step(pairs: DataFrame, step: str) -> DataFrame:
    return pairs.filter(F.col("next_step") == step).drop("next_step")


def _compare(pairs: DataFrame, box_points: DataFrame, max_chord: float) -> DataFrame:
    """Return an edge for each box pair where a point in ``one`` is within ``max_chord`` of a point in ``other``.

    Each pair's points are collected into two arrays, whose sizes ``_classify_box_pairs`` has already checked.
    """
    pairs_by_box = pairs.withColumn("box", F.explode(F.array(*_PAIR_COLUMNS)))
    point_lists = (
        F.collect_list(F.when(F.col("box") == F.col(side), F.struct(*AXES))).alias(
            f"in_{side}"
        )
        for side in _PAIR_COLUMNS
    )

    def has_neighbour(point: Column) -> Column:
        return F.exists(
            "in_other",
            lambda other: squared_norm(point[axis] - other[axis] for axis in AXES)
            <= max_chord**2,
        )

    return (
        salted_join(box_points, pairs_by_box, ["kind", "box"], spread_by=["node"])
        .groupBy("kind", *_EDGE_COLUMNS, *_PAIR_COLUMNS)
        .agg(*point_lists)
        .filter(F.exists("in_one", has_neighbour))
        .select(*_EDGE_COLUMNS)
    )


def _split_box_pairs(pairs: DataFrame, child_box_points: DataFrame) -> DataFrame:
    """Replace each box pair with all pairs of their non-empty child boxes."""

    def get_parent_box(child: str) -> Column:
        # Use integer arithmetic, since the finest box indices are too large for a double to represent exactly.
        return F.struct(
            *(
                F.shiftright(
                    F.col(f"{child}.{axis}"), int(math.log2(SPLIT_FACTOR))
                ).alias(axis)
                for axis in AXES
            )
        )

    parent_boxes = pairs.select(
        "kind", F.explode(F.array(*_PAIR_COLUMNS)).alias("whole")
    ).distinct()
    points = salted_join(
        child_box_points.withColumn("whole", get_parent_box("box")),
        parent_boxes,
        ["kind", "whole"],
        ["node"],
    )
    child_bounds = settle(_compute_box_bounds(points))
    for side in _PAIR_COLUMNS:
        bounds_by_parent = child_bounds.select(
            "kind", get_parent_box("bounds.box").alias(side), "bounds"
        )
        pairs = (
            pairs.join(bounds_by_parent, ["kind", side])
            .drop(side)
            .withColumnRenamed("bounds", side)
        )
    return pairs
