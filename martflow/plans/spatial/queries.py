"""Spatial reports over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.plans import MART_SCHEMA
from martflow.plans.spatial import heat, mart, pois, villages
from martflow.sources import ParquetFolder, Warehouse


def poi_district_by_boundary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each POI's stated district and the district that contains its coordinates."""
    source = ParquetFolder(spark, source_dir)
    pois_df = source.read("data_services").select(
        "poi_id", "latitude", "longitude", F.col("district").alias("stated_district")
    )
    return pois.with_boundary(pois_df, source.read("district"))


def market_datamart_by_boundary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and return the mart that assigns residents and outlets to districts by their coordinates."""
    source = ParquetFolder(spark, source_dir)
    mart_df = mart.build_mart_by_boundary(
        *map(source.read, ("demografi", "data_services", "district"))
    )
    return Warehouse.fresh(spark).replace(
        mart_df, f"{MART_SCHEMA}.market_datamart_by_boundary"
    )


def poi_duplicate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster the POI ids that refer to the same physical place, so that they can be deduplicated."""
    return pois.find_duplicate_clusters(
        ParquetFolder(spark, source_dir).read("data_services")
    )


def popularity_heat_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the footfall of busy restaurants and shops per grid cell."""
    return heat.heat_grid(ParquetFolder(spark, source_dir).read("favorite_place"))


def village_retail_catchment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each village's class-A population and outlet count within 2 km, regardless of district boundaries."""
    source = ParquetFolder(spark, source_dir)
    return villages.retail_catchment(
        source.read("demografi"), source.read("data_services")
    )


def outlet_demand_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate class-A customers per retail outlet, allocating more of each village's demand to closer outlets."""
    source = ParquetFolder(spark, source_dir)
    return villages.allocate_demand(
        source.read("demografi"), source.read("data_services")
    )


def affluent_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group adjacent affluent villages into market zones."""
    return villages.affluent_zones(ParquetFolder(spark, source_dir).read("demografi"))


def store_site_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Greedily select twenty store sites by class-A population coverage, ranked in suggested opening order."""
    return villages.select_store_sites(
        ParquetFolder(spark, source_dir).read("demografi")
    )
