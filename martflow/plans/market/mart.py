"""The market data mart: class-A resident and retail outlet counts by district name.

The district name is the only join key, so districts with the same name in different regencies are aggregated together.
See ``districts`` for reports that use the full district key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import name_key
from martflow.operators.aggregation import group_count, group_sum, sum_across_frames
from martflow.operators.filters import filter_not_missing
from martflow.operators.joins import full_outer_join_summaries
from martflow.plans.market.census import CLASS_A, DISTRICT, filter_located_villages
from martflow.plans.market.outlets import retail_rows
from martflow.plans.market.places import busy_hits


def market_datamart(
    ses_totals: DataFrame, outlets: DataFrame, merge_case: bool = False
) -> DataFrame:
    """Build ``(kecamatan, total_ses_a, total_poi)`` from the cleaned census and outlet tables.

    By default, outlets are counted by raw district name, which is then upper-cased for the census join. ``Gubeng`` and
    ``GUBENG`` therefore produce two rows that each repeat the class-A total, as existing reports expect. With
    ``merge_case``, both sides are upper-cased before aggregation, producing one row per name.
    """
    return build_mart_from_counts(
        ses_totals, count_outlets_by_raw_district(outlets), merge_case
    )


def count_outlets_by_raw_district(outlets: DataFrame) -> DataFrame:
    """Count named outlets by raw district name, returning ``(district, total_poi)``. Supports streaming input."""
    return group_count(outlets, ["district"], "poi_name", "total_poi")


def build_mart_from_counts(
    ses_totals: DataFrame, outlet_counts: DataFrame, merge_case: bool = False
) -> DataFrame:
    """Build the mart from the cleaned census and ``count_outlets_by_raw_district``, aggregating before the join."""
    outlets_df = outlet_counts.select(
        F.upper("district").alias("kecamatan"), "total_poi"
    )
    district_name = F.upper("Kecamatan") if merge_case else F.col("Kecamatan")
    residents_df = ses_totals.select(
        district_name.alias("kecamatan"), F.col("Total_SES_A").alias("total_ses_a")
    )
    if merge_case:
        return sum_across_frames([residents_df, outlets_df], ["kecamatan"])
    resident_totals_df = group_sum(
        residents_df, ["kecamatan"], "total_ses_a", drop_null_keys=False
    )
    return full_outer_join_summaries(resident_totals_df, outlets_df, "kecamatan")


def build_mart_with_popularity(
    census: DataFrame, pois: DataFrame, places: DataFrame
) -> DataFrame:
    """Aggregate class-A residents, outlets and the popularity of busy places by trimmed, upper-cased district name."""
    return sum_across_frames(
        [
            filter_located_villages(census).select(
                name_key(DISTRICT).alias("kecamatan"),
                F.col(CLASS_A).alias("total_ses_a"),
            ),
            retail_rows(pois, "poi_name", "district").select(
                name_key("district").alias("kecamatan"), F.lit(1).alias("total_poi")
            ),
            filter_not_missing(busy_hits(places), "neighborhood").select(
                name_key("neighborhood").alias("kecamatan"),
                F.col("popularity").alias("total_popularity"),
            ),
        ],
        ["kecamatan"],
    )
