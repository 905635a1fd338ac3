"""Coordinate-based district assignment and duplicate detection for points of interest (POIs)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.sphere import to_cartesian, is_valid_position
from martflow.functions.text import is_present, name_key
from martflow.operators.components import connected_components
from martflow.operators.joins import salted_join
from martflow.operators.linkage import build_proximity_edges
from martflow.operators.outlines import join_containing_area
from martflow.operators.sizing import spread_if_small
from martflow.scratch import settle

DUPLICATE_RADIUS_M = 50.0
BOUNDARY_COLUMNS = ("district_id", "boundary_name")

_COORDINATE_COLUMNS = ["latitude", "longitude"]


def with_boundary(df: DataFrame, districts: DataFrame) -> DataFrame:
    """Add the ``district_id`` and ``boundary_name`` of the district whose polygon contains each row's coordinates.

    Both are null for invalid coordinates and points outside all polygons. If polygons overlap, the smallest id is used.
    """
    boundaries = districts.select("district_id", "name", "geometry").toDF(
        *BOUNDARY_COLUMNS, "geometry"
    )
    return join_containing_area(
        spread_if_small(df),
        boundaries,
        "geometry",
        BOUNDARY_COLUMNS,
        is_valid_position(*_COORDINATE_COLUMNS),
    )


def find_duplicate_clusters(
    pois: DataFrame, radius_m: float = DUPLICATE_RADIUS_M
) -> DataFrame:
    """Cluster duplicate POIs and return the ``cluster_id`` (smallest id) and ``cluster_size`` for each ``poi_id``.

    Two ids are duplicates if any of their versions have the same name and lie within ``radius_m``. Matching is
    transitive.
    """
    points = pois.filter(
        is_present("poi_name") & is_valid_position(*_COORDINATE_COLUMNS)
    ).select(
        F.col("poi_id").alias("node"),
        name_key("poi_name").alias("kind"),
        *to_cartesian(*_COORDINATE_COLUMNS),
    )
    components = settle(
        connected_components(build_proximity_edges(points, radius_m)).withColumnRenamed(
            "node", "poi_id"
        )
    )
    clusters = components.groupBy("component").agg(
        F.min("poi_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    members = salted_join(components, clusters, ["component"], spread_by=["poi_id"])
    return (
        pois.select("poi_id")
        .distinct()
        .join(members, "poi_id", "left")
        .select(
            "poi_id",
            F.coalesce("cluster_id", "poi_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )
