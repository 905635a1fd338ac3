"""Data-quality reports and validated loads over a folder of Parquet tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martflow.operators.profiling import profile_columns
from martflow.operators.sizing import spread_if_small
from martflow.plans import SNAPSHOT_TIME, SOURCE_TABLES
from martflow.plans.quality import (
    addresses,
    census,
    integrity,
    mart,
    population,
    prices,
)
from martflow.session import run_concurrently
from martflow.sources import ParquetFolder, Warehouse


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile nulls, missing-value tokens, distinct values and string length for every column of every source table."""
    source = ParquetFolder(spark, source_dir)
    tables = run_concurrently(
        spark, (partial(source.read, table) for table in SOURCE_TABLES)
    )
    return profile_columns(dict(zip(SOURCE_TABLES, tables)))


def retail_filter_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the points of interest (POIs) dropped by each retail filter, per province."""
    return mart.filter_losses(ParquetFolder(spark, source_dir).read("data_services"))


def market_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each district's class-A total between the census and the mart."""
    source = ParquetFolder(spark, source_dir)
    return mart.reconcile_district_totals(
        source.read("demografi"), source.read("data_services")
    )


def district_homonyms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the districts that share a name and are therefore merged into one mart row."""
    return mart.find_homonyms(ParquetFolder(spark, source_dir).read("demografi"))


def district_name_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return district spellings not found in the census, with the closest census name for each."""
    source = ParquetFolder(spark, source_dir)
    return mart.fuzzy_match_districts(
        source.read("data_services"), source.read("demografi")
    )


def census_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine the village records that would undercount or distort class-A totals, and list their rule violations."""
    return census.validate_census(
        ParquetFolder(spark, source_dir).read("demografi"), Warehouse.fresh(spark)
    )


def manifest_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load orders and line items, quarantine orphaned rows, and count the rows per outcome."""
    return integrity.load_consistent_orders(
        ParquetFolder(spark, source_dir), Warehouse.fresh(spark)
    )


def poi_address_standardization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each POI address into street, number and unit, and report whether it is a valid address."""
    pois = ParquetFolder(spark, source_dir).read("data_services")
    return addresses.standardize_addresses(
        spread_if_small(pois.select("poi_id", "address"))
    )


def population_coercion_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the population sheet cells that cleaning coerces to zero or truncates, by column and cause."""
    return population.coercion_report(
        ParquetFolder(spark, source_dir).read("australian_population")
    )


def property_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the listings with a valid timestamp and price, and return the rejected ones with their reason."""
    listings = ParquetFolder(spark, source_dir).read("australian_property")
    rejected = prices.load_valid_listings(
        listings, Warehouse.fresh(spark), SNAPSHOT_TIME
    )
    return rejected.select("listing_id", "RunDate", "price", "reason")


def property_price_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the asking price range from the free-text price of each listing snapshot."""
    listings = ParquetFolder(spark, source_dir).read("australian_property")
    return prices.with_price_range(listings.select("listing_id", "RunDate", "price"))
