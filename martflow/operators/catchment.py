"""Count the distinct nodes with a point within a radius of each centre, and find the distance to the nearest point.

In sparse regions, each point is joined directly to the few centres nearby. In dense regions that would be quadratic,
so points are joined to cubes of centres instead. A node within the radius of an entire cube is counted once for that
cube. Only points near the radius boundary, or that could be a centre's nearest neighbour, are passed to its subcubes.
Each cube is represented by the bounding box of its centres, which resolves many more points than its grid bounds would.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.sphere import AXES, arc_length, chord_length
from martflow.functions.vectors import squared_norm
from martflow.operators.aggregation import union_by_name
from martflow.operators.joins import salted_join
from martflow.operators.proximity import join_within_distance
from martflow.operators.sizing import spread_if_small
from martflow.scratch import settle, materialize_with_metric

# A cube with more centres than this is dense. It is split into SPLIT_FACTOR parts per axis, down to MIN_SIDE_M.
CROWD = 32
SPLIT_FACTOR = 4
MIN_SIDE_M = 1e-6

# A point's role in a cube: its node is already counted, it is the node's only candidate, or it is one of several.
_SPENT, _SOLE, _SHARED = range(3)


def compute_catchments(
    points: DataFrame,
    centres: DataFrame,
    radius_m: float,
    density_threshold: int = CROWD,
) -> DataFrame:
    """Return ``(x, y, z, nodes, nearest_m)`` for each distinct centre with at least one point within ``radius_m``.

    Both inputs must have ``x``, ``y`` and ``z`` columns, and ``points`` must also have a ``node`` column.
    """
    max_chord = chord_length(radius_m)
    points = points.withColumn("role", F.lit(_SHARED))
    centres = centres.select(F.struct(*AXES).alias("centre")).distinct()
    sparse, dense = _split_by_density(centres, max_chord, density_threshold)
    aggregates = _aggregate_pairs(
        join_within_distance(points, sparse.select("centre", "centre.*"), radius_m)
    )

    if dense is not None:
        midpoint = (
            ((F.col("cube.low")[axis] + F.col("cube.high")[axis]) / 2).alias(axis)
            for axis in AXES
        )
        cubes = dense.select("cube").distinct().select("cube", *midpoint)
        candidates = join_within_distance(
            points.distinct(), cubes, radius_m + max_chord
        ).select("cube", *points.columns)
        aggregates = (
            union_by_name(
                [
                    aggregates,
                    *_aggregate_dense_cubes(
                        candidates, dense, max_chord, density_threshold
                    ),
                ]
            )
            .groupBy("centre")
            .agg(
                F.sum("nodes").alias("nodes"),
                F.min("squared_chord").alias("squared_chord"),
            )
        )
    return aggregates.select(
        "centre.*", "nodes", arc_length(F.col("squared_chord")).alias("nearest_m")
    )


def _split_by_density(
    centres: DataFrame, side: float, density_threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the centres in sparse cubes, and those in dense cubes with a ``cube`` column (None if there are none)."""
    if side < MIN_SIDE_M:
        return centres, None
    indexed = centres.withColumn(
        "index", F.array(*(F.floor(F.col("centre")[axis] / side) for axis in AXES))
    )
    low, high = (
        F.struct(*(agg_fn(F.col("centre")[axis]).alias(axis) for axis in AXES))
        for agg_fn in (F.min, F.max)
    )
    bounding_box = F.when(
        F.count(F.lit(1)) > density_threshold,
        F.struct(low.alias("low"), high.alias("high")),
    )
    is_sparse = F.col("cube").isNull()
    dense_cubes, n_dense_cubes = materialize_with_metric(
        indexed.groupBy("index").agg(bounding_box.alias("cube")).filter(~is_sparse)
    )
    if not n_dense_cubes:
        return centres, None
    classified = settle(
        salted_join(
            indexed, dense_cubes, ["index"], spread_by=["centre"], how="left"
        ).drop("index")
    )
    return classified.filter(is_sparse).drop("cube"), classified.filter(~is_sparse)


def _aggregate_pairs(pairs: DataFrame) -> DataFrame:
    """Aggregate pairs by centre. ``_SOLE`` points need no distinct count, so their pairs are never shuffled."""
    role = F.col("role")
    n_nodes = F.count_if(role == _SOLE) + F.count_distinct(
        F.when(role == _SHARED, F.col("node"))
    )
    return pairs.groupBy("centre").agg(
        n_nodes.alias("nodes"), F.min("squared_chord").alias("squared_chord")
    )


def _compare(candidates: DataFrame, lone: DataFrame) -> DataFrame:
    """Join each cube's unresolved points to the centres in its sparse subcubes and add ``squared_chord``."""
    squared_chord = squared_norm(F.col(axis) - F.col("centre")[axis] for axis in AXES)
    return salted_join(candidates, lone, ["whole"], spread_by=["node"]).withColumn(
        "squared_chord", squared_chord
    )


def _aggregate_dense_cubes(
    candidates: DataFrame, dense: DataFrame, max_chord: float, density_threshold: int
) -> Iterator[DataFrame]:
    """Repeatedly subdivide dense cubes, yielding partial aggregates that together count each node once per centre."""
    side = max_chord
    while dense is not None:
        resolved_nodes, candidates = _split_candidates(candidates, max_chord)
        cube_counts = resolved_nodes.groupBy("cube").agg(
            F.count(F.lit(1)).alias("nodes")
        )
        yield salted_join(dense, cube_counts, ["cube"], spread_by=["centre"]).select(
            "centre", "nodes"
        )

        side /= SPLIT_FACTOR
        candidates = spread_if_small(candidates.withColumnRenamed("cube", "whole"))
        sparse, dense = _split_by_density(
            dense.select("centre", F.col("cube").alias("whole")),
            side,
            density_threshold,
        )
        yield _aggregate_pairs(
            _compare(candidates, sparse).filter(F.col("squared_chord") <= max_chord**2)
        )

        if dense is not None:
            subcubes = dense.select("whole", "cube").distinct()
            candidates = salted_join(
                candidates, subcubes, ["whole"], spread_by=["node"]
            ).drop("whole")


def _split_candidates(
    candidates: DataFrame, max_chord: float
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes newly counted for all centres of a cube, and the points still to be checked in its subcubes."""
    face_offsets = [
        (F.col("cube.low")[axis] - F.col(axis), F.col(axis) - F.col("cube.high")[axis])
        for axis in AXES
    ]
    # Widen the distance bounds slightly so that rounding errors cannot misclassify a point.
    lower_bound = (
        F.sqrt(
            squared_norm(F.greatest(*offsets, F.lit(0.0)) for offsets in face_offsets)
        )
        - MIN_SIDE_M
    )
    upper_bound = (
        F.sqrt(squared_norm(F.least(*offsets) for offsets in face_offsets)) + MIN_SIDE_M
    )

    candidates = settle(candidates.filter(lower_bound <= max_chord))
    role = (
        F.when(F.min(upper_bound) <= max_chord, _SPENT)
        .when(F.count(F.lit(1)) == 1, _SOLE)
        .otherwise(_SHARED)
    )
    roles = settle(
        candidates.filter(F.col("role") != _SPENT)
        .groupBy("cube", "node")
        .agg(role.alias("role"))
    )
    nearest_bounds = candidates.groupBy("cube").agg(
        F.min(upper_bound).alias("nearest_at_most")
    )

    classified = salted_join(
        candidates.drop("role"), nearest_bounds, ["cube"], spread_by=["node"]
    )
    classified = salted_join(
        classified, roles, ["cube", "node"], spread_by=AXES, how="left"
    ).fillna(_SPENT, "role")
    unresolved = classified.filter(
        (F.col("role") != _SPENT) | (lower_bound <= F.col("nearest_at_most"))
    )
    return roles.filter(F.col("role") == _SPENT), settle(
        unresolved.select(candidates.columns)
    )
