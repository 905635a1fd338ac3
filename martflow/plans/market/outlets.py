"""Retail outlet filters and reports for the POI table (``data_services``), which has one row per ingested version."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import is_present, name_key
from martflow.operators.filters import (
    filter_contains,
    filter_not_missing,
    filter_not_null,
)
from martflow.operators.joins import salted_join
from martflow.operators.projection import missing_to_null
from martflow.operators.sketches import approx_top_k
from martflow.plans.market.census import DISTRICT_KEY
from martflow.scratch import settle

RETAIL_TAG = "Retail"

# 2 ** 14 registers give a standard error of 0.8% in at most 16 kB per HyperLogLog sketch.
DISTINCT_SKETCH_BITS = 14


def tagged_pois(pois: DataFrame, tag: str = RETAIL_TAG) -> DataFrame:
    """Keep rows with a non-null source whose tags contain the substring ``tag``. Supports predicate pushdown."""
    return filter_contains(filter_not_null(pois, "source"), "tags", tag)


def with_address(pois: DataFrame) -> DataFrame:
    """Keep rows that have an address, and normalize missing values in all columns to null."""
    return missing_to_null(filter_not_missing(pois, "address"))


def retail_pois(pois: DataFrame, tag: str = RETAIL_TAG) -> DataFrame:
    """Return cleaned retail rows that have a source and an address. Duplicates and older versions are retained."""
    return with_address(tagged_pois(pois, tag))


def is_retail_row() -> Column:
    """Return the ``retail_pois`` filter as a predicate, for reports that read raw source rows."""
    return (
        F.col("source").isNotNull()
        & F.col("tags").contains(RETAIL_TAG)
        & is_present("address")
    )


def retail_rows(pois: DataFrame, *required_columns: str) -> DataFrame:
    """Keep raw retail rows that have a value in each of ``required_columns``."""
    return pois.filter(
        is_retail_row() & is_present(*required_columns)
        if required_columns
        else is_retail_row()
    )


def outlets_by_district(
    pois: DataFrame, required_column: str, *columns: Column
) -> DataFrame:
    """Select the normalized ``DISTRICT_KEY`` and ``columns`` from retail rows with a full key and ``required_column``."""
    key_columns = (name_key(name).alias(name) for name in DISTRICT_KEY)
    return retail_rows(pois, required_column, *DISTRICT_KEY).select(
        *key_columns, *columns
    )


def tag_mix(pois: DataFrame) -> DataFrame:
    """Count outlets by district and tag, with each tag's district ``share`` and ``lift`` over its overall share.

    A null tag is added to every outlet, so one distinct count yields both the per-tag counts and the district totals.
    """
    normalized_tags = F.transform(
        F.split(F.lower("tags"), ","), lambda tag: F.trim(tag)
    )
    category_tags = F.array_except(normalized_tags, F.lit(["", RETAIL_TAG.lower()]))
    counts_df = settle(
        retail_rows(pois, "district")
        .select(
            name_key("district").alias("district"),
            "poi_id",
            F.explode(F.array_append(category_tags, None)).alias("tag"),
        )
        .groupBy("district", "tag")
        .agg(F.count_distinct("poi_id").alias("outlets"))
    )
    tag_counts_df = counts_df.filter(F.col("tag").isNotNull())
    district_totals_df = counts_df.filter(F.col("tag").isNull()).select(
        "district", F.col("outlets").alias("in_district")
    )
    tag_totals_df = tag_counts_df.groupBy("tag").agg(F.sum("outlets").alias("with_tag"))

    share = F.col("outlets") / F.col("in_district")
    overall_share = (
        F.col("with_tag") / district_totals_df.agg(F.sum("in_district")).scalar()
    )
    joined_df = salted_join(
        tag_counts_df, district_totals_df, ["district"], spread_by=["tag"]
    )
    return salted_join(
        joined_df, tag_totals_df, ["tag"], spread_by=["district"]
    ).select(
        "district",
        "tag",
        "outlets",
        share.alias("share"),
        (share / overall_share).alias("lift"),
    )


def approx_outlet_counts(pois: DataFrame) -> DataFrame:
    """Return the retail row count and approximate distinct outlet count, per province and overall.

    Only fixed-size HyperLogLog sketches are shuffled. The overall estimate comes from merging the province sketches.
    """
    provinces_df = (
        retail_rows(pois, "province")
        .groupBy(name_key("province").alias("province"))
        .agg(
            F.count(F.lit(1)).alias("retail_rows"),
            F.hll_sketch_agg("poi_id", DISTINCT_SKETCH_BITS).alias("ids"),
        )
    )
    overall_df = provinces_df.agg(
        F.coalesce(F.sum("retail_rows"), F.lit(0)).alias("retail_rows"),
        F.hll_union_agg("ids").alias("ids"),
    )
    return provinces_df.unionByName(overall_df, allowMissingColumns=True).select(
        F.when(F.col("province").isNull(), "all").otherwise("province").alias("level"),
        "province",
        "retail_rows",
        F.hll_sketch_estimate("ids").alias("approx_outlets"),
    )


def frequent_outlet_names(pois: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find likely chains: all names on at least ``min_share`` of named retail rows, and none below half that share.

    The estimation error is less than ``min_share / 8``, and the cutoff is the midpoint of the two bounds.
    """
    named_df = retail_rows(pois, "poi_name")
    top_names_df = approx_top_k(
        named_df,
        name_key("poi_name"),
        k=math.ceil(2 / min_share),
        tracked=math.ceil(24 / min_share),
    )
    chains_df = top_names_df.filter(
        F.col("approx_rows") >= 0.75 * min_share * F.col("all_rows")
    )
    return chains_df.select(F.col("value").alias("outlet_name"), "approx_rows")
