"""Population metrics per area and year, and a mart combining them with road victims and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.numbers import to_long
from martflow.functions.text import name_key, strip_commas
from martflow.functions.times import real_time
from martflow.operators.aggregation import greatest_per_key, union_by_name
from martflow.operators.projection import normalize_column_names
from martflow.plans.public_data.accidents import AREA
from martflow.plans.public_data.cleaning import SHEET_ORDER_COLUMN, drop_footer_rows
from martflow.scratch import settle


def get_latest_population(sheet: DataFrame) -> DataFrame:
    """Return ``(code, year, label, persons)`` from the latest revision (last sheet row) for each code and year.

    Missing or non-numeric counts are null here, whereas the cleaned table uses 0.
    """
    population_df = (
        drop_footer_rows(sheet)
        .dropna(subset=["Code", "Year"])
        .select(
            SHEET_ORDER_COLUMN,
            F.col("Code").alias("code"),
            F.col("Year").alias("year"),
            F.col("Label").alias("label"),
            to_long(strip_commas("Persons_no"), default=None).alias("persons"),
        )
    )
    return greatest_per_key(
        population_df, ["code", "year"], by=[SHEET_ORDER_COLUMN]
    ).drop(SHEET_ORDER_COLUMN)


def population_growth(sheet: DataFrame) -> DataFrame:
    """Compute each area's year-over-year population change, or null if either year's count is missing."""
    latest_df = settle(get_latest_population(sheet))
    prev_year_df = latest_df.select(
        "code",
        F.try_add("year", F.lit(1)).alias("year"),
        F.col("persons").alias("earlier"),
    )
    change = F.try_subtract("persons", "earlier")
    growth = F.when(F.col("earlier") > 0, change / F.col("earlier"))
    return latest_df.join(prev_year_df, ["code", "year"], "left").select(
        *latest_df.columns, change.alias("change"), growth.alias("growth")
    )


def area_year_datamart(
    sheet: DataFrame, accidents: DataFrame, listings: DataFrame
) -> DataFrame:
    """Aggregate population, road victims and distinct listings for every area name and year found in any input."""
    population_df = get_latest_population(sheet).select(
        name_key("label").alias("area"), "year", "persons"
    )
    victims_df = normalize_column_names(accidents).select(
        name_key(AREA).alias("area"),
        F.col("Year").alias("year"),
        F.lit(True).alias("victim"),
    )
    distinct_listings_df = listings.select(
        name_key("city").alias("area"),
        F.year(real_time("RunDate")).cast("long").alias("year"),
        "listing_id",
    ).distinct()
    persons = F.col("persons")
    return (
        union_by_name([population_df, victims_df, distinct_listings_df])
        .dropna(subset=["area", "year"])
        .groupBy("area", "year")
        .agg(
            F.try_sum(persons).alias("persons"),
            F.count("victim").alias("victims"),
            F.count("listing_id").alias("listings"),
        )
        .withColumn(
            "victims_per_100k",
            F.when(persons > 0, 100_000 * F.col("victims") / persons),
        )
    )
