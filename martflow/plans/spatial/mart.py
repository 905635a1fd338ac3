"""Build the market mart with a spatial join instead of a join on district name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import name_key
from martflow.operators.aggregation import union_by_name, sum_across_frames
from martflow.operators.outlines import with_centres
from martflow.operators.sizing import spread_if_small
from martflow.plans.market.census import (
    CLASS_A,
    DISTRICT,
    GEOMETRY,
    PROVINCE,
    REGENCY,
    VILLAGE,
)
from martflow.plans.market.incremental import current_versions
from martflow.plans.market.outlets import retail_rows
from martflow.plans.spatial.pois import BOUNDARY_COLUMNS, with_boundary
from martflow.scratch import settle

_PLACE_NAME_COLUMNS = (PROVINCE, REGENCY, DISTRICT, VILLAGE)


def build_mart_by_boundary(
    census: DataFrame, pois: DataFrame, districts: DataFrame
) -> DataFrame:
    """Aggregate class-A residents and retail outlets per district boundary, avoiding name-matching errors.

    Villages are assigned by their centre and outlets by their coordinates, so spelling variants and name collisions
    have no effect. Villages imported twice are deduplicated, ignoring case and padding, and only the current version
    of each outlet is counted. Records outside every district or without coordinates are grouped into one row with a
    null id, so the mart reconciles with the census.
    """
    deduplicated = (
        census.drop("objectid")
        .withColumns({name: name_key(name) for name in _PLACE_NAME_COLUMNS})
        .distinct()
    )
    village_geometries = deduplicated.select(
        F.col(CLASS_A).alias("total_ses_a"), GEOMETRY
    )
    villages = with_centres(
        spread_if_small(village_geometries), GEOMETRY, keep_unreadable=True
    )
    outlets = retail_rows(current_versions(pois), "poi_name")
    points = settle(
        union_by_name(
            [
                villages,
                outlets.select("latitude", "longitude", F.lit(1).alias("total_poi")),
            ]
        )
    )
    assigned_points = with_boundary(points, districts).drop("latitude", "longitude")
    return sum_across_frames(
        [
            assigned_points,
            districts.select("district_id", "name").toDF(*BOUNDARY_COLUMNS),
        ],
        BOUNDARY_COLUMNS,
    )
