"""Geometry expressions for WKT polygons and multipolygons, treating degrees as planar coordinates.

A vertex is ``struct<x, y>`` (longitude, latitude), a ring is an array of vertices, a polygon is an array of rings (the
exterior ring, then its holes) and a shape is an array of polygons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.functions.names import column
from martflow.functions.numbers import DECIMAL_PATTERN


def _parenthesized_list_pattern(item: str) -> str:
    # The possessive quantifier prevents the regex engine from recursing once per vertex on large geometries.
    return rf"\(\s*+{item}(?:\s*+,\s*+{item})*+\s*+\)"


_POLYGON = _parenthesized_list_pattern(
    _parenthesized_list_pattern(rf"{DECIMAL_PATTERN}(?:\s++{DECIMAL_PATTERN}){{1,3}}+")
)
_KEYWORD = r"POLYGON\s*+(?:ZM|Z|M)?\s*+"
_WKT = rf"(?i)^\s*+(?:{_KEYWORD}{_POLYGON}|MULTI{_KEYWORD}{_parenthesized_list_pattern(_POLYGON)})\s*+\z"


def parse_shape(wkt: Column | str) -> Column:
    """Parse WKT into a shape, returning null for empty geometries, other geometry types and invalid WKT.

    Z and M coordinates are ignored.
    """
    wkt = column(wkt)
    polygons = F.split(wkt, r"\)\s*+\)\s*+,")
    return F.when(wkt.rlike(_WKT), F.transform(polygons, _parse_polygon))


def _parse_polygon(text: Column) -> Column:
    normalized = F.regexp_replace(text, r"\s{2,}+|[^\S ]", " ")
    rings = F.regexp_extract_all(normalized, F.lit(r"\( ?([^() ][^()]*+)"), 1)
    return F.transform(
        rings, lambda ring: F.transform(F.split(ring, ","), _parse_vertex)
    )


def _parse_vertex(text: Column) -> Column:
    xy_text = F.substring_index(F.ltrim(text), " ", 2)
    return F.struct(
        F.substring_index(xy_text, " ", 1).cast("double").alias("x"),
        F.substring_index(xy_text, " ", -1).cast("double").alias("y"),
    )


def is_well_formed(shape: Column) -> Column:
    """Check whether every ring is closed and has at least four vertices, all finite."""
    infinity = float("inf")

    def is_valid_ring(ring: Column) -> Column:
        all_finite = F.forall(
            ring, lambda vertex: F.abs(vertex["x"]) + F.abs(vertex["y"]) < infinity
        )
        return (
            (F.size(ring) >= 4)
            & (F.element_at(ring, 1) == F.element_at(ring, -1))
            & all_finite
        )

    return F.forall(shape, lambda polygon: F.forall(polygon, is_valid_ring))


def get_vertices(shape: Column | str) -> Column:
    """Flatten a shape into a single array of vertices."""
    return F.flatten(F.flatten(column(shape)))


def bounding_box(vertices: Column | str) -> list[Column]:
    """Return the bounding box of a vertex array as ``west``, ``east``, ``south`` and ``north`` columns."""
    xs = column(vertices)["x"]
    ys = column(vertices)["y"]
    return [
        F.array_min(xs).alias("west"),
        F.array_max(xs).alias("east"),
        F.array_min(ys).alias("south"),
        F.array_max(ys).alias("north"),
    ]


def get_edges(polygon: Column | str) -> Column:
    """Return the edges of all rings in a polygon as an array of ``struct<x1, y1, x2, y2>``."""

    def make_edge(start: Column, end: Column) -> Column:
        return F.struct(
            start["x"].alias("x1"),
            start["y"].alias("y1"),
            end["x"].alias("x2"),
            end["y"].alias("y2"),
        )

    def get_ring_edges(ring: Column) -> Column:
        return F.zip_with(
            F.slice(ring, 1, F.size(ring) - 1),
            F.slice(ring, 2, F.size(ring) - 1),
            make_edge,
        )

    return F.flatten(F.transform(column(polygon), get_ring_edges))


def contains_point(edges: Column | str, x: Column, y: Column) -> Column:
    """Check whether a point is inside a polygon using ray casting.

    The point is inside if an eastward ray crosses an odd number of edges, so points in holes are outside.
    """

    def intersects_ray(edge: Column) -> Column:
        spans_latitude = (edge["y1"] > y) != (edge["y2"] > y)
        fraction = F.try_divide(y - edge["y1"], edge["y2"] - edge["y1"])
        return spans_latitude & (x < edge["x1"] + fraction * (edge["x2"] - edge["x1"]))

    return F.size(F.filter(column(edges), intersects_ray)) % 2 == 1
