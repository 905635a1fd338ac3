"""Reconcile the market mart with its sources: filtered rows, missing keys, spelling variants and name collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import is_present, name_key, null_tokens
from martflow.operators.filters import filter_not_missing
from martflow.operators.fuzzy import find_nearest_names
from martflow.operators.joins import salted_join
from martflow.plans.market.census import (
    CLASS_A,
    DISTRICT,
    PROVINCE,
    REGENCY,
    filter_located_villages,
)
from martflow.plans.market.outlets import RETAIL_TAG, retail_rows
from martflow.scratch import settle

# Short for "kecamatan", which some feeds prepend to the district name.
DISTRICT_PREFIX = r"^KEC\. "


def filter_losses(pois: DataFrame) -> DataFrame:
    """Count rows per province by first failed retail filter, plus rows kept and rows whose tag differs only in case."""
    outcomes = ("no_source", "not_retail", "no_address", "kept")
    outcome = (
        F.when(F.col("source").isNull(), "no_source")
        .when(
            F.col("tags").isNull() | ~F.col("tags").contains(RETAIL_TAG), "not_retail"
        )
        .when(~is_present("address"), "no_address")
        .otherwise("kept")
    )
    is_case_mismatch = (F.col("fate") == "not_retail") & F.lower("tags").contains(
        RETAIL_TAG.lower()
    )
    return (
        pois.withColumn("fate", outcome)
        .groupBy(name_key(null_tokens("province")).alias("province"))
        .agg(
            F.count(F.lit(1)).alias("source_rows"),
            *(F.count_if(F.col("fate") == name).alias(name) for name in outcomes),
            F.count_if(is_case_mismatch).alias("wrong_case"),
        )
    )


def reconcile_district_totals(census: DataFrame, pois: DataFrame) -> DataFrame:
    """Return the class-A total per district name in the census, the cleaned layer and the mart.

    Cleaning drops villages with a missing place name, and the mart fans out the rest once per district spelling in
    the outlet data.
    """
    class_a = F.coalesce(CLASS_A, F.lit(0))
    totals = census.groupBy(null_tokens(DISTRICT).alias("kecamatan")).agg(
        F.sum(class_a).alias("census_ses_a"),
        F.sum(
            F.when(is_present(PROVINCE, REGENCY, DISTRICT), class_a).otherwise(0)
        ).alias("cleaned_ses_a"),
    )
    spelling_counts = (
        retail_rows(pois, "district")
        .groupBy(F.upper("district").alias("kecamatan"))
        .agg(F.count_distinct("district").alias("spellings"))
    )
    return (
        totals.join(spelling_counts, "kecamatan", "left")
        .fillna(0, "spellings")
        .withColumn(
            "mart_ses_a", F.col("cleaned_ses_a") * F.greatest("spellings", F.lit(1))
        )
    )


def find_homonyms(census: DataFrame) -> DataFrame:
    """Return the districts that the mart merges because they share a name, with individual and combined totals."""
    regency_keys = (
        name_key(PROVINCE).alias("province"),
        name_key(REGENCY).alias("regency"),
    )
    districts = settle(
        filter_located_villages(census)
        .groupBy(F.col(DISTRICT).alias("kecamatan"), *regency_keys)
        .agg(F.coalesce(F.sum(CLASS_A), F.lit(0)).alias("own_ses_a"))
    )
    shared_names = (
        districts.groupBy("kecamatan")
        .agg(
            F.count(F.lit(1)).alias("namesakes"),
            F.sum("own_ses_a").alias("combined_ses_a"),
        )
        .filter(F.col("namesakes") > 1)
    )
    return salted_join(
        districts, shared_names, ["kecamatan"], spread_by=["province", "regency"]
    ).select(
        "kecamatan", "province", "regency", "namesakes", "own_ses_a", "combined_ses_a"
    )


def fuzzy_match_districts(pois: DataFrame, census: DataFrame) -> DataFrame:
    """Return district spellings not found in the census, with the closest census name within edit distance 2."""
    census_names = settle(
        filter_not_missing(census, DISTRICT)
        .select(F.col(DISTRICT).alias("written"))
        .distinct()
    )
    unmatched = settle(
        filter_not_missing(pois, "district")
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("poi_rows"))
        .join(census_names, F.upper("district") == F.col("written"), "left_anti")
        .withColumn(
            "spelling", F.regexp_replace(name_key("district"), DISTRICT_PREFIX, "")
        )
    )
    matches = find_nearest_names(
        unmatched, census_names.select(name_key("written").alias("name"))
    )
    return unmatched.join(matches, "spelling", "left").select(
        "district", "poi_rows", F.col("name").alias("census_name"), "distance"
    )
