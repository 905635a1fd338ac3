import math
import random

import pytest
from pyspark.sql import functions as F

from martflow.operators.outlines import join_containing_area, with_centres
from tests.helpers import make_df, collect_sorted, square_ring

# Synthetic WKT values that are empty, malformed or not polygons.
INVALID_OUTLINES = [
    None,
    "",
    "POLYGON EMPTY",
    "MULTIPOLYGON EMPTY",
    "POINT (1 2)",
    "LINESTRING (0 0, 1 1, 2 0, 0 0)",
    "POLYGON ((0 0, 1 0, 1 1, 0 0)",
    "POLYGON ((0 0, 1 0, 1 x, 0 0))",
    "POLYGON ((0 0, 1 0, 1 1, 0 1))",
    "POLYGON ((0 0, 1 1, 0 0))",
    "POLYGON ((0 0, 1e999 0, 1 1, 0 0))",
    "MULTIPOLYGON ((0 0, 1 0, 1 1, 0 0))",
]


def test_with_centres_parses_wkt_variants_and_drops_invalid_outlines(spark):
    wkt_variants = [
        "POLYGON ((0 0, 4 0, 4 2, 0 0))",
        "polygon((0 0,4. 0,+4 .2e1,0 0))",
        " POLYGON\n( ( 0\t0 , 4  0,\r\n4 2, 0 0 ) ) ",
        "POLYGON Z ((0 0 9, 4 0 9, 4 2 9, 0 0 9))",
        "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((3 1, 4 1, 4 2, 3 1)))",
        "MULTIPOLYGON ( ( (0 0, 1 0, 1 1, 0 0) ) , ( (3 1, 4 1, 4 2, 3 1) ) )",
    ]
    outlines_df = make_df(
        spark, "id int, wkt string", *enumerate([*wkt_variants, *INVALID_OUTLINES])
    )
    assert collect_sorted(with_centres(outlines_df, "wkt")) == [
        (i, 1.0, 2.0) for i in range(len(wkt_variants))
    ]


def test_parses_all_vertices_of_large_polygon(spark):
    vertices = ", ".join(f"{i / 50_000} 0" for i in range(50_000))
    outline_df = make_df(spark, "wkt string", (f"POLYGON (({vertices}, 8 6, 0 0))",))
    assert collect_sorted(with_centres(outline_df, "wkt")) == [(3.0, 4.0)]


def match_points_to_outlines(spark, points, outlines):
    joined_rows = join_containing_area(
        make_df(spark, "longitude double, latitude double", *points),
        make_df(spark, "id int, wkt string", *outlines),
        "wkt",
        ["id"],
        F.lit(True),
    ).collect()
    assert sorted(row[:2] for row in joined_rows) == sorted(points)
    return {
        (row.longitude, row.latitude): row.id
        for row in joined_rows
        if row.id is not None
    }


def test_spatial_join_handles_holes_multipolygons_overlaps_and_extreme_sizes(spark):
    outlines = [
        (5, f"POLYGON ({square_ring(0, 0, 4)}, {square_ring(1, 1, 2)})"),
        (
            3,
            f"MULTIPOLYGON (({square_ring(3.5, 3.5, 1)}), ({square_ring(-170, -80, 0.0001)}))",
        ),
        (4, f"POLYGON ({square_ring(0, 0, 4)}, {square_ring(1, 1, 2)})"),
        (9, f"POLYGON ({square_ring(-1, -1e6, 2e6)})"),
        *((0, wkt) for wkt in INVALID_OUTLINES),
    ]
    expected = {(0.5, 0.5): 4, (2.0, 2.0): 9, (3.75, 3.75): 3, (0.5, 1.0): 4}
    expected |= {(-169.99995, -79.99995): 3, (180.0, 90.0): 9}
    assert (
        match_points_to_outlines(spark, [*expected, *expected, (-50.0, 0.0)], outlines)
        == expected
    )


def test_points_are_unmatched_without_valid_outlines(spark):
    assert match_points_to_outlines(spark, [(1.0, 1.0)], [(1, None)]) == {}


@pytest.mark.usefixtures("no_broadcast")
def test_spatial_join_matches_winding_number_for_concave_polygons(spark):
    rng = random.Random(6)
    rings = []
    for _ in range(12):
        x, y, size = rng.uniform(-2, 2), rng.uniform(-2, 2), rng.choice([0.1, 0.6, 2.0])
        polar_coords = [
            (i * math.tau / 24, size * rng.uniform(0.2, 1)) for i in range(24)
        ]
        ring = [
            (x + radius * math.cos(angle), y + radius * math.sin(angle))
            for angle, radius in polar_coords
        ]
        rings.append([*ring, ring[0]])
    points = [(rng.uniform(-3, 3), rng.uniform(-3, 3)) for _ in range(1500)]
    points += [
        (rings[0][0][0] + rng.gauss(0, 1e-3), rings[0][0][1] + rng.gauss(0, 1e-3))
        for _ in range(2500)
    ]

    def contains_point(ring, x, y):
        angles = [math.atan2(vertex_y - y, vertex_x - x) for vertex_x, vertex_y in ring]
        return (
            abs(
                sum(
                    math.remainder(current - previous, math.tau)
                    for previous, current in zip(angles, angles[1:])
                )
            )
            > 1
        )

    containing_ids = {
        point: [i for i, ring in enumerate(rings) if contains_point(ring, *point)]
        for point in points
    }
    outlines = [
        (i, f"POLYGON (({', '.join(f'{x} {y}' for x, y in ring)}))")
        for i, ring in enumerate(rings)
    ]
    assert match_points_to_outlines(spark, points, outlines) == {
        point: min(ids) for point, ids in containing_ids.items() if ids
    }
