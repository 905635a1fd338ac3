import itertools
import math
import random

import pytest

from martflow.functions.sphere import arc_length, to_cartesian
from martflow.operators import catchment
from martflow.operators.catchment import compute_catchments
from martflow.operators.coverage import greedy_cover
from martflow.operators.linkage import build_proximity_edges
from martflow.operators.proximity import join_within_distance
from tests.helpers import (
    DEGREES_PER_METRE,
    make_df,
    reference_connected_components,
    haversine_metres,
)

# The island of Java, the antimeridian and the North Pole.
EDGE_CASE_COORDINATES = [(-7.5, 110.0), (0.0, 180.0), (90.0, 0.0)]


def generate_nearby_points(rng, origin, radius_m, count):
    """Yield random coordinates within roughly ``radius_m`` metres of ``origin``, wrapping longitudes."""
    latitude, longitude = origin
    for _ in range(count):
        lat_offset, lon_offset = (
            rng.uniform(-radius_m, radius_m) * DEGREES_PER_METRE for _ in range(2)
        )
        if latitude == 90:
            yield 90 - abs(lat_offset), rng.uniform(-180, 180)
        else:
            yield latitude + lat_offset, math.remainder(longitude + lon_offset, 360)


def create_points_df(spark, columns, rows):
    df = make_df(spark, f"{columns}, latitude double, longitude double", *rows)
    return df.select(*df.columns[:-2], *to_cartesian("latitude", "longitude"))


def test_distance_join_matches_haversine_reference(spark):
    rng = random.Random(7)
    points, centres = (
        [
            coords
            for origin in EDGE_CASE_COORDINATES
            for coords in generate_nearby_points(rng, origin, 6000, n)
        ]
        for n in (150, 30)
    )
    pairs_df = join_within_distance(
        create_points_df(
            spark, "point int", [(i, *coords) for i, coords in enumerate(points)]
        ),
        create_points_df(
            spark, "centre int", [(i, *coords) for i, coords in enumerate(centres)]
        ),
        2000,
    )
    actual = pairs_df.select(
        "point", "centre", arc_length(pairs_df.squared_chord)
    ).collect()
    distances = {
        (p, c): haversine_metres(point, centre)
        for p, point in enumerate(points)
        for c, centre in enumerate(centres)
    }
    expected = {
        pair: distance for pair, distance in distances.items() if distance <= 2000
    }
    assert len(actual) == len(expected)
    assert {
        (point, centre): distance for point, centre, distance in actual
    } == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("crowd", [10_000, 4], ids=["pair by pair", "cube by cube"])
def test_catchments_match_brute_force(spark, crowd):
    rng = random.Random(14)

    def generate_mixed_density_points(count):
        return [
            coords
            for origin in EDGE_CASE_COORDINATES
            for radius_m in (5000, 900, 60)
            for coords in generate_nearby_points(rng, origin, radius_m, count)
        ]

    points = [
        (rng.randrange(500), *coords) for coords in generate_mixed_density_points(100)
    ]
    centres = [*enumerate(generate_mixed_density_points(40)), (-1, (40.0, 40.0))]
    expected = {}
    for centre_id, centre in centres:
        neighbours = [
            (distance, node)
            for node, *coords in points
            if (distance := haversine_metres(centre, coords)) <= 2000
        ]
        if neighbours:
            expected[centre_id] = (
                len({node for _, node in neighbours}),
                pytest.approx(min(neighbours)[0], abs=1e-6),
            )

    centres_df = create_points_df(
        spark, "number int", [(centre_id, *coords) for centre_id, coords in centres]
    )
    catchments_df = compute_catchments(
        create_points_df(spark, "node long", points * 2),
        centres_df.union(centres_df),
        2000,
        crowd,
    )
    rows = centres_df.join(catchments_df, ["x", "y", "z"]).collect()
    assert len(rows) == len(expected)
    assert {row.number: (row.nodes, row.nearest_m) for row in rows} == expected


def test_catchment_comparisons_grow_subquadratically_with_density(spark, monkeypatch):
    rng = random.Random(15)
    compared_dfs = []
    original_compare = catchment._compare
    monkeypatch.setattr(
        catchment,
        "_compare",
        lambda *args: compared_dfs.append(original_compare(*args)) or compared_dfs[-1],
    )
    for count in (1000, 2000):
        points_df = create_points_df(
            spark,
            "node long",
            [
                (i, *coords)
                for i, coords in enumerate(
                    generate_nearby_points(rng, (-7.5, 110.0), 2500, count)
                )
            ],
        )
        centres_df = create_points_df(
            spark,
            "number int",
            [
                (0, *coords)
                for coords in generate_nearby_points(rng, (-7.5, 110.0), 250, count)
            ],
        )
        compared_dfs.clear()
        compute_catchments(points_df, centres_df, 2000)
        assert 0 < sum(pairs_df.count() for pairs_df in compared_dfs) < 4 * count**1.5


def assert_links_match_all_pairs(spark, rows, **options):
    edges = build_proximity_edges(
        create_points_df(spark, "node long, kind string", rows), 50, **options
    ).collect()
    close_pairs = [
        (left[0], right[0])
        for left, right in itertools.combinations(rows, 2)
        if left[0] != right[0]
        and left[1] == right[1]
        and haversine_metres(left[2:], right[2:]) <= 50
    ]
    assert reference_connected_components(edges) == reference_connected_components(
        close_pairs
    )
    return len(edges), len(close_pairs)


@pytest.mark.parametrize("max_comparisons", [4096, 1], ids=["compared", "split"])
def test_proximity_edge_components_match_brute_force(spark, max_comparisons):
    rng = random.Random(8)
    cluster_centres = [
        coords
        for origin in EDGE_CASE_COORDINATES
        for coords in generate_nearby_points(rng, origin, 400, 70)
    ]
    positions = [
        (rng.choice("ab"), coords)
        for centre in cluster_centres
        for coords in generate_nearby_points(rng, centre, 9, rng.randint(1, 9))
    ]
    rows = [(rng.randrange(10_000), kind, *coords) for kind, coords in positions]
    assert_links_match_all_pairs(spark, rows, max_comparisons=max_comparisons)


def test_finds_isolated_pairs_across_block_boundaries(spark):
    rng = random.Random(13)
    rows = []
    for kind, centre in enumerate(
        coords
        for origin in EDGE_CASE_COORDINATES[:2]
        for coords in generate_nearby_points(rng, origin, 5000, 300)
    ):
        rows += [
            (2 * kind + i, str(kind), *coords)
            for i, coords in enumerate(generate_nearby_points(rng, centre, 45, 2))
        ]
    n_edges, _ = assert_links_match_all_pairs(spark, rows)
    assert 200 < n_edges < 500


def test_links_dense_clusters_without_emitting_all_pairs(spark):
    rng = random.Random(9)
    rows = []
    # Two diagonal lines per kind: their bounding boxes are close, but the gap is just under or over the distance threshold.
    for kind, gap in (("near", 49.9), ("far", 50.1)):
        for offset, _ in itertools.product((0, gap / math.sqrt(2)), range(400)):
            position = rng.uniform(0, 20)
            rows.append(
                (
                    len(rows),
                    kind,
                    (position + offset) * DEGREES_PER_METRE,
                    30 + (position - offset) * DEGREES_PER_METRE,
                )
            )
    n_edges, n_close_pairs = assert_links_match_all_pairs(spark, rows)
    assert n_edges < 2 * len(rows) < n_close_pairs / 50


def select_greedy_reference(sites, radius_m, max_sites):
    coords = {site: position for site, _, *position in sites}
    coverage = {
        site: {
            other
            for other in coords
            if haversine_metres(coords[site], coords[other]) <= radius_m
        }
        for site in coords
    }
    uncovered_weights, selected = {site: weight for site, weight, *_ in sites}, []
    while uncovered_weights and len(selected) < max_sites:
        gain, negated_site = max(
            (sum(uncovered_weights.get(other, 0) for other in coverage[site]), -site)
            for site in coverage
        )
        selected.append((-negated_site, gain))
        uncovered_weights = {
            other: weight
            for other, weight in uncovered_weights.items()
            if other not in coverage[-negated_site]
        }
    return selected


@pytest.mark.parametrize("shortlist, picks", [(512, 100), (12, 5), (1, 3)])
def test_greedy_cover_with_shortlist_matches_naive_greedy(spark, shortlist, picks):
    rng = random.Random(10)
    positions = [
        *generate_nearby_points(rng, (-7.5, 110.0), 9000, 250),
        *generate_nearby_points(rng, (0.0, 180.0), 100, 40),
    ]
    sites = [
        (site, rng.choice([1, 1, 5]), *coords)
        for site, coords in enumerate(positions + positions[:20])
    ]
    actual = greedy_cover(
        create_points_df(spark, "site long, weight long", sites), 3000, picks, shortlist
    )
    assert actual == select_greedy_reference(sites, 3000, picks)


def test_greedy_cover_tightens_upper_bounds_to_find_best_site(spark):
    just_outside_radius = [
        (1, 6, 0.0, 10.0),
        (2, 6, 0.0, 10.0 + 3001 * DEGREES_PER_METRE),
    ]
    sites = [*just_outside_radius, (3, 10, 5.0, 10.0)]
    assert greedy_cover(
        create_points_df(spark, "site long, weight long", sites), 3000, 1, shortlist=1
    ) == [(3, 10)]
