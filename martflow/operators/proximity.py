"""Distance-based spatial joins."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.sphere import AXES, EARTH_RADIUS_M, chord_length
from martflow.functions.vectors import squared_norm
from martflow.operators.joins import salted_join

# Minimum grid cell size, which ensures that every cell ID fits in 64 bits.
_MIN_CUBE_SIDE_M = 8.0


def join_within_distance(
    points: DataFrame, centres: DataFrame, radius_m: float
) -> DataFrame:
    """Join points to centres within a great-circle distance of ``radius_m`` metres, adding ``squared_chord``.

    Both inputs must have ``x``, ``y`` and ``z`` and share no other columns; the point's coordinates are kept. The join
    uses a 3D grid with cells twice as wide as the radius, so each centre only probes the eight cells around its nearest
    grid vertex. Dense cells are salted to reduce skew.
    """
    max_chord = chord_length(radius_m)
    cell_size = max(2 * max_chord, _MIN_CUBE_SIDE_M)
    cells_per_axis = math.ceil(2 * EARTH_RADIUS_M / cell_size) + 4

    def to_cell_id(indices: Iterable[Column | int]) -> Column | int:
        x_index, y_index, z_index = indices
        return (x_index * cells_per_axis + y_index) * cells_per_axis + z_index

    base_cell_id = to_cell_id(
        F.floor((F.col(axis) - max_chord) / cell_size) for axis in AXES
    )
    cell_offsets = [
        to_cell_id(offset) for offset in itertools.product((0, 1), repeat=3)
    ]
    centre_cells_df = (
        centres.withColumn("_cube", base_cell_id)
        .withColumn(
            "_cube",
            F.explode(F.array(*(F.col("_cube") + offset for offset in cell_offsets))),
        )
        .withColumnsRenamed({axis: f"_{axis}" for axis in AXES})
    )
    point_cells_df = points.withColumn(
        "_cube", to_cell_id(F.floor(F.col(axis) / cell_size) for axis in AXES)
    )
    return (
        salted_join(
            point_cells_df, centre_cells_df, ["_cube"], spread_by=points.columns
        )
        .withColumn(
            "squared_chord",
            squared_norm(F.col(axis) - F.col(f"_{axis}") for axis in AXES),
        )
        .filter(F.col("squared_chord") <= max_chord**2)
        .drop("_cube", *(f"_{axis}" for axis in AXES))
    )
