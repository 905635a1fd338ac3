import random
from datetime import datetime

import pytest

from martflow.plans.market.census import CLASS_A, GEOMETRY, POPULATION, VILLAGE
from martflow.plans.spatial import heat, mart, pois, villages
from tests.helpers import DEGREES_PER_METRE, collect_sorted, make_source_df, square_ring

SHOP = {"poi_name": "Toko", "tags": "Retail", "source": "web", "address": "Jl. Mawar 1"}


@pytest.fixture
def census(spark):
    """Return a factory that builds villages of 100 residents from (class A count, WKT) tuples, with IDs from 1."""

    def make_village(object_id, class_a, wkt):
        return {"objectid": object_id, POPULATION: 100, CLASS_A: class_a, GEOMETRY: wkt}

    return lambda *rows: make_source_df(
        spark,
        "demografi",
        *(make_village(n, *row) for n, row in enumerate(rows, start=1)),
    )


@pytest.fixture
def shops(spark):
    """Return a factory that builds outlets on the equator from (id, metres east of longitude 30, overrides) tuples."""

    def make_outlet(poi_id, metres_east, overrides=()):
        return {
            "poi_id": poi_id,
            "latitude": 0.0,
            "longitude": 30 + metres_east * DEGREES_PER_METRE,
            **SHOP,
            **dict(overrides),
        }

    return lambda *rows: make_source_df(
        spark, "data_services", *(make_outlet(*row) for row in rows)
    )


def make_equator_outline(metres_east):
    """Return the WKT of a small square polygon centred on the equator."""
    return f"POLYGON ({square_ring(30 + metres_east * DEGREES_PER_METRE - 0.001, -0.001, 0.002)})"


def test_zones_connect_only_affluent_villages_with_shared_vertices(census):
    zones_df = villages.affluent_zones(
        census(
            (10, "POLYGON ((0 0, 1 0, 1 1, 0 0))"),
            (20, "POLYGON ((1.0 1e0, 2 1, 2 2, 1 1))"),
            (30, "POLYGON ((-0.0 0, -1 0, -1 -1, 0 0))"),
            (9, "POLYGON ((2 2, 3 2, 3 3, 2 2))"),
            (40, "POLYGON ((3 3, 4 3, 4 4, 3 3))"),
            (50, "POLYGON EMPTY"),
        )
    )
    assert collect_sorted(zones_df) == [(1, 3, 300, 60), (5, 1, 100, 40)]


def test_catchment_counts_outlet_once_if_any_version_is_in_range(census, shops):
    outlets_df = shops(
        (1, 500),
        (1, 500),
        (1, 9000),
        (2, -1999),
        (3, 2001),
        (4, 10, {"tags": "Office"}),
    )
    catchments = collect_sorted(
        villages.retail_catchment(
            census(
                (5, make_equator_outline(0)),
                (None, make_equator_outline(50_000)),
                (7, None),
            ),
            outlets_df,
        )
    )
    assert catchments == [(1, 5, 2, pytest.approx(500, abs=0.01)), (2, None, 0, None)]


def test_site_selection_stops_at_full_coverage(census):
    villages_df = census(
        (5, make_equator_outline(0)),
        (1, make_equator_outline(2900)),
        (5, make_equator_outline(5800)),
        (4, make_equator_outline(8700)),
        (0, make_equator_outline(99_000)),
    )
    assert collect_sorted(villages.select_store_sites(villages_df)) == [
        (1, 2, 11, 11),
        (2, 3, 4, 15),
    ]


def test_duplicates_cluster_transitively_by_proximity_and_shared_id(shops):
    renamed = {"poi_name": "Kios"}
    missing_name = {"poi_name": "N/A"}
    invalid_location = {"longitude": 0.0}
    pois_df = shops(
        (1, 0),
        (2, 45, {"poi_name": " TOKO "}),
        (3, 90),
        (3, 5000, renamed),
        (4, 5040, renamed),
        (5, 141),
        (6, 0, missing_name),
        (7, 0, missing_name),
        (8, 0, invalid_location),
        (9, 0, invalid_location),
    )
    clusters = collect_sorted(pois.find_duplicate_clusters(pois_df))
    assert clusters == [(poi_id, 1, 4) for poi_id in range(1, 5)] + [
        (poi_id, poi_id, 1) for poi_id in range(5, 10)
    ]


def test_heat_grid_sums_popularity_over_3x3_neighbourhood(spark):
    def make_hit(place_id, popularity, degrees):
        attributes = {
            "total_popular_time": popularity,
            "searchString": "restoran Surabaya",
        }
        return {
            "place_id": place_id,
            "location_lat": degrees,
            "location_lng": degrees,
            **attributes,
        }

    hits = [
        make_hit(1, 1000, -0.005),
        make_hit(1, 2000, -0.005),
        make_hit(2, 4000, 0.005),
        make_hit(3, 8000, 0.025),
        make_hit(4, 9000, 0.0),
    ]
    grid_df = heat.heat_grid(make_source_df(spark, "favorite_place", *hits))
    assert collect_sorted(grid_df) == [
        (-1, -1, 1, 2000, 6000),
        (0, 0, 1, 4000, 6000),
        (2, 2, 1, 8000, 8000),
    ]


def test_mart_by_boundary_deduplicates_and_uses_latest_location(spark, census, shops):
    same_name_districts = (
        {"district_id": n, "name": "Gubeng", "geometry": make_equator_outline(n * 1000)}
        for n in (1, 2, 3)
    )
    mart_df = mart.build_mart_by_boundary(
        census(
            (10, make_equator_outline(1000)),
            (10, make_equator_outline(1000)),
            (3, make_equator_outline(70_000)),
        ),
        shops(
            (1, 1000),
            (1, 2000, {"updated_at": datetime(2024, 1, 1)}),
            (2, 0, {"latitude": None}),
        ),
        make_source_df(spark, "district", *same_name_districts),
    )
    assert collect_sorted(mart_df) == [
        (None, None, 3, 1),
        (1, "Gubeng", 10, 0),
        (2, "Gubeng", 0, 1),
        (3, "Gubeng", 0, 0),
    ]


def test_mart_by_boundary_totals_match_deduplicated_census(spark, shops):
    records = [
        ("MOJO", 10, make_equator_outline(1000)),
        ("Mojo ", 10, make_equator_outline(1000)),
        ("KALI", 4, None),
        ("SARI", 3, "POLYGON EMPTY"),
    ]
    rows = (
        dict(zip(["objectid", VILLAGE, CLASS_A, GEOMETRY], (n, *record)))
        for n, record in enumerate(records)
    )
    districts_df = make_source_df(
        spark,
        "district",
        {"district_id": 1, "name": "Gubeng", "geometry": make_equator_outline(1000)},
    )
    mart_df = mart.build_mart_by_boundary(
        make_source_df(spark, "demografi", *rows), shops(), districts_df
    )
    assert collect_sorted(mart_df) == [(None, None, 7, 0), (1, "Gubeng", 10, 0)]


def test_demand_is_allocated_by_inverse_square_distance(census, shops):
    newer_version = {"updated_at": datetime(2024, 1, 1)}
    outlets_df = shops(
        (1, 30),
        (1, 30),
        (2, -200),
        (3, -200),
        (4, 0),
        (4, 2001, newer_version),
        (5, 0, {"tags": "Office"}),
    )
    villages_df = census(
        (45, make_equator_outline(0)),
        (15, make_equator_outline(0)),
        (0, make_equator_outline(0)),
        (9, make_equator_outline(9000)),
    )
    expected = [
        (1, 2, pytest.approx(40)),
        (2, 2, pytest.approx(10)),
        (3, 2, pytest.approx(10)),
        (4, 0, 0),
    ]
    assert collect_sorted(villages.allocate_demand(villages_df, outlets_df)) == expected


def test_long_chain_of_adjacent_villages_forms_one_zone(census):
    positions = random.Random(1).sample(range(10_000), 10_000)
    villages_df = census(
        *(
            (10, f"POLYGON ({square_ring(position / 1000, 0, 0.001)})")
            for position in positions
        )
    )
    assert collect_sorted(villages.affluent_zones(villages_df)) == [
        (1, 10_000, 1_000_000, 100_000)
    ]


def test_long_chain_of_duplicate_pois_forms_one_cluster(shops):
    clusters_df = pois.find_duplicate_clusters(
        shops(*((poi_id, 40 * poi_id) for poi_id in range(10_000)))
    )
    assert collect_sorted(
        clusters_df.groupBy("cluster_id", "cluster_size").count()
    ) == [(0, 10_000, 10_000)]
