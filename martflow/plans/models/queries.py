"""Model training and scoring jobs that read from a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.plans.market.districts import district_totals
from martflow.plans.models import demand, prices, segments, tags
from martflow.sources import ParquetFolder


def village_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster villages into five customer segments by occupation mix."""
    return segments.village_segments(ParquetFolder(spark, source_dir).read("demografi"))


def retail_demand_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each district's outlet count with the count predicted from its population and affluence."""
    source = ParquetFolder(spark, source_dir)
    return demand.predict_supply(
        district_totals(source.read("demografi"), source.read("data_services"))
    )


def retail_tag_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the probability that each point of interest is a retail outlet, using only its name and brand."""
    return tags.classify_retail(ParquetFolder(spark, source_dir).read("data_services"))


def property_price_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict an asking price for each listing observation from its location, property type and room counts."""
    return prices.estimate_prices(
        ParquetFolder(spark, source_dir).read("australian_property")
    )
