"""Spherical geometry for geographic coordinates.

Distance calculations use Earth-centred Cartesian coordinates in metres. Chord length increases monotonically with
great-circle distance, requires no per-pair trigonometry, and needs no special handling at the poles or antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.functions.names import column

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def is_valid_position(latitude: Column | str, longitude: Column | str) -> Column:
    """Check whether the coordinates are in range and not (0, 0), which feeds use as a sentinel for "unknown"."""
    latitude = column(latitude)
    longitude = column(longitude)
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def to_cartesian(latitude: Column | str, longitude: Column | str) -> list[Column]:
    """Convert latitude and longitude to Cartesian ``x``, ``y`` and ``z`` columns."""
    lat_rad = F.radians(column(latitude))
    lon_rad = F.radians(column(longitude))
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return [
        (component * EARTH_RADIUS_M).alias(axis)
        for axis, component in zip(AXES, unit_vector)
    ]


def chord_length(distance_m: float) -> float:
    """Convert a great-circle distance to a chord length, both in metres."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(distance_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def arc_length(squared_chord: Column) -> Column:
    """Convert a squared chord length to a great-circle distance in metres."""
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.least(F.sqrt(squared_chord) / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    )
