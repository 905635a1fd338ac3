"""Feed schemas and helpers for configuring stream readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from martflow.sources import Warehouse

PLACES_SCHEMA = """
    place_id bigint, title string, categories_0 string, categories_1 string, total_popular_time bigint,
    searchString string, neighborhood string, location_lat double, location_lng double, totalScore double,
    reviewsCount bigint, scrapedAt timestamp_ntz
"""
POIS_SCHEMA = """
    poi_id bigint, poi_name string, brand string, tags string, source string, address string, district string,
    regency string, province string, latitude double, longitude double, updated_at timestamp_ntz
"""
LISTINGS_SCHEMA = """
    listing_id bigint, breadcrumb string, category_name string, property_type string, building_size string,
    land_size string, preferred_size string, open_date string, listing_agency string, price string,
    location_type string, location_name string, address string, address_1 string, city string, state string,
    zip_code string, latitude double, longitude double, bedroom_count bigint, bathroom_count bigint,
    parking_count bigint, RunDate string
"""


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream. ``files_per_batch`` limits the micro-batch size."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def build_stream_writer(
    stream_df: DataFrame, warehouse: Warehouse, table: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Return a stream writer with its trigger configured and its checkpoint in the folder of ``table``."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{warehouse.folder(table)}/checkpoint"
    )
    return (
        writer.trigger(availableNow=True)
        if trigger_interval is None
        else writer.trigger(processingTime=trigger_interval)
    )
