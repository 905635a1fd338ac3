"""Market ETL jobs and reports that read from a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators.ordering import sort_by
from martflow.plans import CLEANED_SCHEMA, MART_SCHEMA, SNAPSHOT_TIME
from martflow.plans.market import census, districts, loads, mart, outlets
from martflow.plans.refresh import outcome_report, raise_failures, step_report
from martflow.sources import ParquetFolder, StageArea, Warehouse, materialize


def census_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return village records with readable column names, sorted by class-A population descending, nulls first."""
    census_df = census.readable_census(
        ParquetFolder(spark, source_dir).read("demografi")
    )
    return sort_by(census_df, "Jumlah_SES_A", descending=True, nulls="first")


def ses_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each district's class-A population into ``silver.demografi`` and return it in descending order."""
    (loaded_df,) = loads.load_cleaned(
        ParquetFolder(spark, source_dir), Warehouse.fresh(spark), "demografi"
    )
    return sort_by(
        loaded_df,
        "Total_SES_A",
        descending=True,
        then_by=["Provinsi", "Kab/Kota", "Kecamatan"],
    )


def category_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load busy-place popularity per category into ``silver.favorite_place`` and return it in descending order."""
    (loaded_df,) = loads.load_cleaned(
        ParquetFolder(spark, source_dir), Warehouse.fresh(spark), "favorite_place"
    )
    category_col, popularity_col = loaded_df.columns
    return sort_by(loaded_df, popularity_col, descending=True, then_by=[category_col])


def retail_pois(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the retail outlets that have a source and an address into ``silver.data_services`` and return them."""
    (loaded_df,) = loads.load_cleaned(
        ParquetFolder(spark, source_dir), Warehouse.fresh(spark), "data_services"
    )
    return loaded_df


def market_datamart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the cleaned census and outlets, build ``gold.market_datamart``, and return it sorted by district."""
    warehouse = Warehouse.fresh(spark)
    loads.load_cleaned(
        ParquetFolder(spark, source_dir), warehouse, "demografi", "data_services"
    )
    return sort_by(
        warehouse.replace(loads.build_mart_from_cleaned(warehouse), loads.MART_TABLE),
        "kecamatan",
    )


def market_datamart_merged_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the mart with one row per district name to avoid duplicate class-A totals, and return it sorted by name."""
    source = ParquetFolder(spark, source_dir)
    ses_df = census.ses_by_district(census.readable_census(source.read("demografi")))
    mart_df = mart.market_datamart(
        ses_df, outlets.retail_pois(source.read("data_services")), merge_case=True
    )
    return sort_by(
        Warehouse.fresh(spark).replace(
            mart_df, f"{MART_SCHEMA}.market_datamart_merged_case"
        ),
        "kecamatan",
    )


def market_datamart_with_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and return the mart of residents, outlets and footfall per district."""
    source = ParquetFolder(spark, source_dir)
    mart_df = mart.build_mart_with_popularity(
        *map(source.read, ("demografi", "data_services", "favorite_place"))
    )
    return Warehouse.fresh(spark).replace(
        mart_df, f"{MART_SCHEMA}.market_datamart_with_popularity"
    )


def sql_file_materialize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize and return the mart by running its SQL file against the cleaned tables."""
    warehouse = Warehouse.fresh(spark)
    loads.load_cleaned(
        ParquetFolder(spark, source_dir), warehouse, "demografi", "data_services"
    )
    return materialize(
        warehouse, loads.MART_STATEMENT, loads.MART_TABLE, schema=CLEANED_SCHEMA
    )


def market_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full daily market job with CSV staging and return control totals for its four output tables."""
    warehouse = Warehouse.fresh(spark)
    raise_failures(
        loads.refresh_market(
            ParquetFolder(spark, source_dir), warehouse, StageArea.fresh(spark, "csv")
        )
    )
    return loads.control_totals(warehouse)


def market_refresh_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate a restart: stop the market job after extracting outlets, resume, and report which run did each step."""
    job_args = (
        ParquetFolder(spark, source_dir),
        Warehouse.fresh(spark),
        StageArea.fresh(spark, "csv"),
    )
    run_id = SNAPSHOT_TIME.date().isoformat()
    raise_failures(
        loads.refresh_market(
            *job_args, run_id=run_id, stop_after={"data_services": "extract"}
        )
    )
    outcomes = loads.refresh_market(*job_args, run_id=run_id)
    raise_failures(outcomes)
    return step_report(spark, outcomes)


def market_refresh_failed_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate a failure: run the market job with a table that has no transform, and report each table's outcome."""
    job_args = (
        ParquetFolder(spark, source_dir),
        Warehouse.fresh(spark),
        StageArea.fresh(spark, "csv"),
    )
    manifest = ["favorite_place", "district", "demografi", "data_services"]
    return outcome_report(spark, loads.refresh_market(*job_args, manifest))


def market_area_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up class-A population and outlet counts by district, regency and province, with a grand total."""
    source = ParquetFolder(spark, source_dir)
    return districts.area_rollup(
        districts.district_totals(
            source.read("demografi"), source.read("data_services")
        )
    )


def market_underserved_districts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each province's top five candidate districts for a new outlet."""
    source = ParquetFolder(spark, source_dir)
    totals_df = districts.district_totals(
        source.read("demografi"), source.read("data_services")
    )
    return districts.underserved_districts(totals_df)


def retail_brand_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find districts where a chain has no outlets, within regencies where it already operates."""
    source = ParquetFolder(spark, source_dir)
    return districts.brand_gaps(source.read("demografi"), source.read("data_services"))


def district_demographic_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each district's customers by age, education, socioeconomic class, income and spending."""
    return census.demographic_profile(
        ParquetFolder(spark, source_dir).read("demografi")
    )


def village_affluence_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all villages by class-A population, with their cumulative share of the affluent market."""
    return census.affluence_rank(ParquetFolder(spark, source_dir).read("demografi"))


def retail_tag_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which business tags are over- or underrepresented in each district."""
    return outlets.tag_mix(ParquetFolder(spark, source_dir).read("data_services"))


def approx_outlet_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate how much duplicates and record versions inflate outlet counts, per province and overall."""
    return outlets.approx_outlet_counts(
        ParquetFolder(spark, source_dir).read("data_services")
    )


def approx_frequent_outlet_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return outlet names frequent enough to be chains, with approximate row counts."""
    return outlets.frequent_outlet_names(
        ParquetFolder(spark, source_dir).read("data_services")
    )
