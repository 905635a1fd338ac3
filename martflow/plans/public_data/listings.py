"""Property market reports from ``australian_property``, which has one row per observation of a listing in a scrape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.numbers import digits_as_long
from martflow.functions.prices import plain_amount
from martflow.functions.text import name_key
from martflow.functions.times import real_time
from martflow.operators.ordering import exact_quantiles, top_k_per_group
from martflow.operators.periods import validity_periods

CITY_KEY = ("state", "city")

QUARTILES = {"price_p25": 0.25, "price_median": 0.5, "price_p75": 0.75}
ESTIMATED_QUANTILES = {
    "price_p10": 0.10,
    "price_p50": 0.50,
    "price_p90": 0.90,
    "price_p99": 0.99,
}
# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000


def _normalize_city_keys(listings: DataFrame) -> DataFrame:
    return listings.dropna(subset=list(CITY_KEY)).withColumns(
        {name: name_key(name) for name in CITY_KEY}
    )


def _filter_plain_prices(listings: DataFrame) -> DataFrame:
    return listings.withColumn("amount", plain_amount("price")).filter(
        F.col("amount").isNotNull()
    )


def price_quartiles(listings: DataFrame) -> DataFrame:
    """Compute exact asking-price quartiles per city, counting each listing once at its latest plain numeric price."""
    latest_df = (
        _filter_plain_prices(_normalize_city_keys(listings))
        .groupBy(*CITY_KEY, "listing_id")
        .agg(F.max(F.struct("RunDate", "amount"))["amount"].alias("amount"))
    )
    return exact_quantiles(latest_df, CITY_KEY, "amount", QUARTILES).withColumnRenamed(
        "rows", "listings"
    )


def approx_price_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate quantiles of all observed plain numeric prices per state and property type, using mergeable sketches."""
    quantiles = F.percentile_approx(
        "amount", list(ESTIMATED_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _filter_plain_prices(listings)
        .groupBy("state", "property_type")
        .agg(
            F.count(F.lit(1)).alias("sightings"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(ESTIMATED_QUANTILES)
            ),
        )
    )


def agency_share(listings: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` agencies by listing count in each city, with their share of the city's listings.

    Every listing is also counted under a null agency, so one distinct count yields both agency and city totals.
    """
    agency = F.nullif(F.lower(F.trim("listing_agency")), F.lit(""))
    counts_df = (
        _normalize_city_keys(listings)
        .select(
            *CITY_KEY,
            "listing_id",
            F.explode(F.array(agency, F.lit(None))).alias("agency"),
        )
        .groupBy(*CITY_KEY, "agency")
        .agg(F.count_distinct("listing_id").alias("listings"))
    )
    # The city total always ranks first because no agency's count can exceed it, so take k + 1 rows.
    ranked_df = top_k_per_group(
        counts_df, CITY_KEY, [F.desc("listings"), F.asc_nulls_first("agency")], k + 1
    )
    return (
        ranked_df.withColumn(
            "share",
            F.col("listings") / F.max("listings").over(Window.partitionBy(*CITY_KEY)),
        )
        .filter(F.col("agency").isNotNull())
        .select(
            *CITY_KEY,
            (F.col("position") - 1).alias("position"),
            "agency",
            "listings",
            "share",
        )
    )


def price_history(listings: DataFrame) -> DataFrame:
    """Build each listing's validity periods of unchanged cleaned price, using the highest price within a scrape."""
    observations_df = (
        listings.withColumn("seen_at", real_time("RunDate"))
        .filter(F.col("seen_at").isNotNull())
        .groupBy("listing_id", "seen_at")
        .agg(F.max(digits_as_long("price")).alias("price"))
    )
    return validity_periods(observations_df, "listing_id", "seen_at", "price")


def snapshot_changes(listings: DataFrame) -> DataFrame:
    """Count listings added, removed, repriced and unchanged between consecutive daily snapshots.

    To avoid a self-join, each observation is used twice: as "now" for its own snapshot and as "before" for the next.
    Price strings are compared row by row, so they are never collected into a per-listing set.
    """
    day, run_date = F.col("day"), F.col("run_date")
    observations_df = listings.select(
        "listing_id", "price", F.to_date(real_time("RunDate")).alias("day")
    )
    per_price_df = (
        observations_df.join(
            F.broadcast(_consecutive_snapshot_pairs(observations_df)), "day"
        )
        .groupBy("run_date", "previous_date", "listing_id", "price")
        .agg(F.max(day == run_date).alias("now"), F.max(day < run_date).alias("before"))
    )
    in_curr = F.col("now")
    in_prev = F.col("before")
    has_changed = F.col("differs")
    return (
        per_price_df.groupBy("run_date", "previous_date", "listing_id")
        .agg(
            F.max(in_curr).alias("now"),
            F.max(in_prev).alias("before"),
            F.max(in_curr != in_prev).alias("differs"),
        )
        .groupBy("run_date", "previous_date")
        .agg(
            F.count_if(~in_prev).alias("added"),
            F.count_if(~in_curr).alias("removed"),
            F.count_if(in_curr & in_prev & has_changed).alias("repriced"),
            F.count_if(~has_changed).alias("unchanged"),
        )
    )


def _consecutive_snapshot_pairs(observations: DataFrame) -> DataFrame:
    """Return two rows per pair of consecutive snapshot dates, one with each date as the ``day`` join key.

    The size is bounded regardless of input volume: at most 732 narrow rows per year, and years have four digits.
    """

    def pair_with_previous_date(day: Column, index: Column) -> Column:
        return F.struct(
            day.alias("run_date"), F.get("days", index - 1).alias("previous_date")
        )

    return (
        observations.agg(F.sort_array(F.collect_set("day")).alias("days"))
        .select(F.inline(F.transform("days", pair_with_previous_date)))
        .filter(F.col("previous_date").isNotNull())
        .withColumn("day", F.explode(F.array("run_date", "previous_date")))
    )
