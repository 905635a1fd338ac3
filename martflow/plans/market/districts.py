"""District-level supply and demand reports, keyed by province, regency and district name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import name_key
from martflow.operators.aggregation import union_by_name, sum_across_frames
from martflow.operators.inline import inline_table
from martflow.operators.joins import salted_join
from martflow.operators.ordering import top_k_per_group
from martflow.plans.market.census import (
    CLASS_A,
    DISTRICT_KEY,
    POPULATION,
    villages_by_district,
)
from martflow.plans.market.outlets import outlets_by_district
from martflow.scratch import settle


def district_totals(census: DataFrame, pois: DataFrame) -> DataFrame:
    """Compute ``population``, ``total_ses_a`` and ``total_poi`` for each district with villages or named outlets."""
    villages_df = villages_by_district(
        census,
        F.col(POPULATION).alias("population"),
        F.col(CLASS_A).alias("total_ses_a"),
    )
    outlets_df = outlets_by_district(pois, "poi_name", F.lit(1).alias("total_poi"))
    return sum_across_frames([villages_df, outlets_df], DISTRICT_KEY)


def area_rollup(totals: DataFrame) -> DataFrame:
    """Roll up ``district_totals`` to regency, province and grand totals, adding class-A residents per outlet."""
    # A rollup of empty input has no grand total, so add a zero row with null keys and filter it out at lower levels.
    zero_row_df = inline_table(
        totals.sparkSession, [(0, 0)], "total_ses_a long, total_poi long"
    )
    level = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in reversed(DISTRICT_KEY)),
        F.lit("all"),
    )
    return (
        union_by_name([totals, zero_row_df])
        .rollup(*DISTRICT_KEY)
        .agg(
            level.alias("level"),
            F.sum("total_ses_a").alias("total_ses_a"),
            F.sum("total_poi").alias("total_poi"),
        )
        .filter(F.col("province").isNotNull() | (F.col("level") == "all"))
        .select("level", *DISTRICT_KEY, "total_ses_a", "total_poi")
        .withColumn("ses_a_per_poi", F.try_divide("total_ses_a", "total_poi"))
    )


def underserved_districts(totals: DataFrame, k: int = 5) -> DataFrame:
    """Return each province's top ``k`` districts by class-A residents per outlet, assuming one additional outlet."""
    candidates_df = totals.filter(F.col("total_ses_a") > 0).withColumn(
        "potential", F.col("total_ses_a") / (F.col("total_poi") + 1)
    )
    top_k_df = top_k_per_group(
        candidates_df, ["province"], [F.desc("potential"), "regency", "district"], k
    )
    return top_k_df.select(
        "province",
        "position",
        "regency",
        "district",
        "total_ses_a",
        "total_poi",
        "potential",
    )


def brand_gaps(census: DataFrame, pois: DataFrame, min_districts: int = 2) -> DataFrame:
    """Find census districts missing a brand that operates in at least ``min_districts`` others in the same regency.

    Every row produced by the regency join is either a gap or a district the brand serves, so its size is bounded by
    the output plus the input. Regencies with many districts are salted to reduce skew.
    """
    brand_districts_df = settle(
        outlets_by_district(pois, "brand", name_key("brand").alias("brand")).distinct()
    )
    eligible_brands_df = (
        brand_districts_df.groupBy("province", "regency", "brand")
        .agg(F.count(F.lit(1)).alias("districts_served"))
        .filter(F.col("districts_served") >= min_districts)
    )
    districts_df = sum_across_frames(
        [villages_by_district(census, F.col(CLASS_A).alias("total_ses_a"))],
        DISTRICT_KEY,
    )
    return (
        salted_join(
            districts_df,
            eligible_brands_df,
            ["province", "regency"],
            spread_by=["district"],
        )
        .join(brand_districts_df, [*DISTRICT_KEY, "brand"], "left_anti")
        .select(*DISTRICT_KEY, "brand", "districts_served", "total_ses_a")
    )
