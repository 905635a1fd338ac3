"""Public-data ETL jobs and reports that read from a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martflow.plans import CLEANED_SCHEMA, MART_SCHEMA, SNAPSHOT_TIME
from martflow.plans.public_data import accidents, areas, cleaning, listings, loads
from martflow.sources import ParquetFolder, StageArea, Warehouse

ACCIDENTS = "australian_accident"
LISTINGS = "australian_property"
POPULATION = "australian_population"


def _load_to_fresh_warehouse(df: DataFrame, table: str) -> DataFrame:
    return loads.load_with_timestamp(
        df, Warehouse.fresh(df.sparkSession), table, SNAPSHOT_TIME
    )


def clean_accidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all crash victims into the cleaned layer with an integer speed limit, and return the table."""
    return _load_to_fresh_warehouse(
        cleaning.clean_accidents(ParquetFolder(spark, source_dir).read(ACCIDENTS)),
        ACCIDENTS,
    )


def clean_accidents_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the cleaned, deduplicated crash victims and return the table."""
    victims_df = ParquetFolder(spark, source_dir).read(ACCIDENTS)
    return _load_to_fresh_warehouse(
        cleaning.clean_accidents(victims_df, distinct=True), f"{ACCIDENTS}_distinct"
    )


def clean_accidents_complete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the cleaned crash victims, dropping duplicates and rows with nulls, and return the table."""
    victims_df = ParquetFolder(spark, source_dir).read(ACCIDENTS)
    return _load_to_fresh_warehouse(
        cleaning.clean_accidents(victims_df, distinct=True, complete_only=True),
        f"{ACCIDENTS}_complete",
    )


def clean_property(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all listings into the cleaned layer with an integer price and parsed ``RunDate``, and return the table."""
    return _load_to_fresh_warehouse(
        cleaning.clean_property(ParquetFolder(spark, source_dir).read(LISTINGS)),
        LISTINGS,
    )


def clean_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the population sheet with footer rows dropped and all columns cast to numbers, and return the table."""
    return _load_to_fresh_warehouse(
        cleaning.clean_population(ParquetFolder(spark, source_dir).read(POPULATION)),
        POPULATION,
    )


def clean_population_labeled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the cleaned population sheet with area codes and names kept as strings, and return the table."""
    sheet_df = ParquetFolder(spark, source_dir).read(POPULATION)
    return _load_to_fresh_warehouse(
        cleaning.clean_population(sheet_df, keep_labels=True), f"{POPULATION}_labeled"
    )


def public_data_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all public tables with Parquet staging and reconcile source and target row counts."""
    source = ParquetFolder(spark, source_dir)
    return loads.refresh_public_data(
        source, Warehouse.fresh(spark), StageArea.fresh(spark), run_time=SNAPSHOT_TIME
    )


def property_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill listings through September 2024, run an overlapping backfill from July on, and return daily counts."""
    listings_df = ParquetFolder(spark, source_dir).read(LISTINGS)
    warehouse = Warehouse.fresh(spark)
    loads.quarantine_undated(listings_df, warehouse)
    loads.backfill_listings(
        listings_df, warehouse, last_day=date(2024, 9, 30), run_time=SNAPSHOT_TIME
    )
    daily_df = loads.backfill_listings(
        listings_df, warehouse, first_day=date(2024, 7, 1), run_time=SNAPSHOT_TIME
    )
    return loads.daily_counts(daily_df)


def accident_speed_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count road victims and crashes by state, year and speed limit."""
    return accidents.speed_summary(ParquetFolder(spark, source_dir).read(ACCIDENTS))


def accident_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count road victims per area and month, with a rolling 12-month total."""
    return accidents.monthly_trend(ParquetFolder(spark, source_dir).read(ACCIDENTS))


def property_price_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact quartiles of the latest asking prices in each city."""
    return listings.price_quartiles(ParquetFolder(spark, source_dir).read(LISTINGS))


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate asking-price quantiles per state and property type."""
    return listings.approx_price_quantiles(
        ParquetFolder(spark, source_dir).read(LISTINGS)
    )


def property_agency_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top three agencies in each city and their market share."""
    return listings.agency_share(ParquetFolder(spark, source_dir).read(LISTINGS))


def property_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the listings that each full refresh would add, remove, reprice or leave unchanged."""
    return listings.snapshot_changes(ParquetFolder(spark, source_dir).read(LISTINGS))


def property_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the asking-price history that full reloads discard."""
    history_df = listings.price_history(ParquetFolder(spark, source_dir).read(LISTINGS))
    return Warehouse.fresh(spark).replace(
        history_df, f"{CLEANED_SCHEMA}.property_price_history"
    )


def population_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each area's year-over-year population growth from the latest revisions."""
    return areas.population_growth(ParquetFolder(spark, source_dir).read(POPULATION))


def area_year_datamart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and return the mart of population, road victims and listings per area and year."""
    mart_df = areas.area_year_datamart(
        *map(ParquetFolder(spark, source_dir).read, (POPULATION, ACCIDENTS, LISTINGS))
    )
    return Warehouse.fresh(spark).replace(mart_df, f"{MART_SCHEMA}.area_year_datamart")
