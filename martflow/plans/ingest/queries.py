"""Raw load, copy and import/export queries over a folder of Parquet tables."""

from __future__ import annotations

from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.aggregation import union_by_name
from martflow.operators.inference import infer_types
from martflow.operators.inline import inline_table
from martflow.operators.projection import MissingColumnsError
from martflow.plans import CLEANED_SCHEMA, SNAPSHOT_TIME, SOURCE_TABLES
from martflow.plans.public_data.cleaning import UNUSED_PROPERTY_COLUMNS
from martflow.session import run_concurrently
from martflow.sources import ParquetFolder, SqlEndpoints, StageArea, Warehouse

OPERATIONAL_MANIFEST = Path(__file__).with_name("operational_tables.yaml")
RAW_DISTRICTS_STATEMENT = Path(__file__).with_name("statements") / "raw_districts.sql"


def csv_stage_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the POIs as CSV and read them back. Text is preserved, and missing-value tokens become null."""
    pois_df = ParquetFolder(spark, source_dir).read("data_services")
    return StageArea.fresh(spark, "csv").pass_through(
        pois_df, "data_services", "extracted"
    )


def csv_type_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage places and property listings as CSV, then infer each column's type from the staged files alone."""
    source = ParquetFolder(spark, source_dir)
    staging_area = StageArea.fresh(spark, "csv")

    def stage_and_infer_types(table: str) -> DataFrame:
        staging_area.write(source.read(table), table, "extracted")
        return infer_types(staging_area.read(table, "extracted")).select(
            F.lit(table).alias("table_name"), "*"
        )

    return union_by_name(
        run_concurrently(
            spark,
            (
                partial(stage_and_infer_types, table)
                for table in ("favorite_place", "australian_property")
            ),
        )
    )
