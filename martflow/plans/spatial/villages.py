"""Catchments, zones and store sites from village polygons. Villages without a parseable geometry are excluded."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.shapes import get_vertices
from martflow.functions.sphere import AXES, arc_length, to_cartesian, is_valid_position
from martflow.operators.aggregation import sum_across_frames
from martflow.operators.catchment import compute_catchments
from martflow.operators.components import connected_components, link_members
from martflow.operators.coverage import greedy_cover
from martflow.operators.inline import inline_table
from martflow.operators.joins import salted_join, materialize_totals
from martflow.operators.outlines import with_centres, parse_polygons
from martflow.operators.proximity import join_within_distance
from martflow.operators.sizing import spread_if_small
from martflow.plans.market.census import CLASS_A, GEOMETRY, POPULATION
from martflow.plans.market.incremental import current_versions
from martflow.plans.market.outlets import retail_rows
from martflow.scratch import settle

CATCHMENT_RADIUS_M = 2_000.0
STORE_COVERAGE_RADIUS_M = 3_000.0
# Village-to-outlet distances are clamped to this minimum, so closer outlets get no extra weight.
NEAR_DISTANCE_M = 100.0
# A village is affluent if at least one resident in this many is in class A.
AFFLUENT_SHARE_DENOMINATOR = 10


def _village_centres(census: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the given columns for each village, plus its centre as Cartesian ``x``, ``y`` and ``z``."""
    geometries = spread_if_small(census.select(*columns, GEOMETRY))
    return (
        with_centres(geometries, GEOMETRY)
        .select("*", *to_cartesian("latitude", "longitude"))
        .drop("latitude", "longitude")
    )


def retail_catchment(
    census: DataFrame, pois: DataFrame, radius_m: float = CATCHMENT_RADIUS_M
) -> DataFrame:
    """Count the distinct retail outlets within ``radius_m`` of each village centre, with the distance to the nearest."""
    villages = settle(
        _village_centres(census, "objectid", F.col(CLASS_A).alias("ses_a"))
    )
    outlets = (
        retail_rows(pois)
        .filter(is_valid_position("latitude", "longitude"))
        .select(F.col("poi_id").alias("node"), *to_cartesian("latitude", "longitude"))
    )
    catchments = compute_catchments(spread_if_small(outlets), villages, radius_m)
    return salted_join(
        villages, catchments, AXES, spread_by=["objectid"], how="left"
    ).select(
        "objectid", "ses_a", F.coalesce("nodes", F.lit(0)).alias("outlets"), "nearest_m"
    )


def allocate_demand(
    census: DataFrame, pois: DataFrame, radius_m: float = CATCHMENT_RADIUS_M
) -> DataFrame:
    """Return each current retail outlet's count of ``villages`` within ``radius_m`` and its ``expected_ses_a`` from them.

    Each village's class-A residents are allocated to all outlets in range using inverse-square distance weights.
    Villages with the same centre and outlets with the same coordinates are pre-aggregated. The village-outlet pairs
    are aggregated as they are generated, once per centre and once per location, and are never materialized or shuffled.
    """
    retail = retail_rows(current_versions(pois)).filter(
        is_valid_position("latitude", "longitude")
    )
    outlets = settle(retail.select("poi_id", *to_cartesian("latitude", "longitude")))
    outlet_counts = materialize_totals(
        outlets.groupBy(*AXES).agg(F.count(F.lit(1)).alias("outlets")), AXES, "outlets"
    )
    village_demand = _village_centres(
        census.filter(F.col(CLASS_A) > 0),
        F.col(CLASS_A).cast("double"),
        F.lit(1).alias("villages"),
    )
    centres = settle(sum_across_frames([village_demand], AXES)).withColumn(
        "centre", F.struct(*AXES)
    )

    outlet_locations = spread_if_small(outlet_counts.table)
    weight = F.pow(
        F.greatest(arc_length(F.col("squared_chord")), F.lit(NEAR_DISTANCE_M)), -2
    )
    pairs_by_centre = join_within_distance(outlet_locations, centres, radius_m).groupBy(
        "centre", CLASS_A, "villages"
    )
    demand_rates = pairs_by_centre.agg(
        (F.col(CLASS_A) / F.sum(weight * F.col("outlets"))).alias("per_pull")
    )
    allocated_demand = (
        join_within_distance(
            outlet_locations,
            settle(demand_rates.select("centre.*", "villages", "per_pull")),
            radius_m,
        )
        .groupBy(*AXES)
        .agg(
            F.sum("villages").alias("villages"),
            F.sum(weight * F.col("per_pull")).alias("expected_ses_a"),
        )
    )
    return (
        salted_join(
            outlets, allocated_demand, AXES, ["poi_id"], "left", outlet_counts.hot
        )
        .drop(*AXES)
        .fillna(0)
    )


def affluent_zones(census: DataFrame) -> DataFrame:
    """Group affluent villages that share a vertex into contiguous zones, identified by their smallest ``objectid``."""
    population = F.col(POPULATION)
    is_affluent = (population > 0) & (
        F.col(CLASS_A).cast("decimal(20,0)") * AFFLUENT_SHARE_DENOMINATOR >= population
    )
    geometries = spread_if_small(
        census.filter(is_affluent).select("objectid", POPULATION, CLASS_A, GEOMETRY)
    )
    villages = settle(
        parse_polygons(geometries, GEOMETRY).withColumn("shape", get_vertices("shape"))
    )

    adjacency_edges = link_members(
        villages.select("objectid", F.inline("shape")), ["x", "y"], "objectid"
    )
    zones = connected_components(adjacency_edges).withColumnRenamed("node", "objectid")
    return (
        villages.join(zones, "objectid", "left")
        .groupBy(F.coalesce("component", "objectid").alias("zone"))
        .agg(
            F.min("objectid").alias("zone_id"),
            F.count(F.lit(1)).alias("villages"),
            F.sum(POPULATION).alias("population"),
            F.sum(CLASS_A).alias("total_ses_a"),
        )
        .drop("zone")
    )


def select_store_sites(
    census: DataFrame, num_stores: int = 20, radius_m: float = STORE_COVERAGE_RADIUS_M
) -> DataFrame:
    """Greedily select ``num_stores`` villages as sites, each covering the most class-A residents not yet covered."""
    candidates = _village_centres(
        census.filter(F.col(CLASS_A) > 0),
        F.col("objectid").alias("site"),
        F.col(CLASS_A).alias("weight"),
    )
    selected_sites = greedy_cover(candidates, radius_m, num_stores)
    cumulative_coverage = accumulate(site.gain for site in selected_sites)
    rows = [
        (rank, *site, coverage)
        for rank, (site, coverage) in enumerate(
            zip(selected_sites, cumulative_coverage), start=1
        )
    ]
    return inline_table(
        census.sparkSession,
        rows,
        "pick int, objectid long, new_ses_a long, covered_ses_a long",
    )
