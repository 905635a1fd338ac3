"""Road safety reports from ``australian_accident``, which has one row per victim."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.text import name_key
from martflow.operators.joins import salted_join
from martflow.operators.projection import digits_to_integer, normalize_column_names
from martflow.scratch import settle

AREA = "National_LGA_Name_2017"
# Years outside this range are data entry errors. The range also caps each area's time series at 2,412 months.
FIRST_YEAR, LAST_YEAR = 1900, 2100


def speed_summary(accidents: DataFrame) -> DataFrame:
    """Count victims and crashes per state, year and cleaned speed limit, with the share of state-year victims."""
    # A struct join key makes the join null-safe for a missing state or year.
    state_year = F.struct(name_key("State").alias("state"), F.col("Year").alias("year"))
    victims_df = digits_to_integer(
        normalize_column_names(accidents), "Speed_Limit"
    ).select(
        state_year.alias("state_year"),
        F.col("Speed_Limit").alias("speed_limit"),
        "Crash_ID",
    )
    per_limit_df = settle(
        victims_df.groupBy("state_year", "speed_limit").agg(
            F.count(F.lit(1)).alias("victims"),
            F.count_distinct("Crash_ID").alias("crashes"),
        )
    )
    per_year_df = per_limit_df.groupBy("state_year").agg(
        F.sum("victims").alias("all_victims")
    )
    share = F.col("victims") / F.col("all_victims")
    return salted_join(
        per_limit_df, per_year_df, ["state_year"], spread_by=["speed_limit"]
    ).select(
        "state_year.*", "speed_limit", "victims", "crashes", share.alias("victim_share")
    )


def monthly_trend(accidents: DataFrame) -> DataFrame:
    """Count victims per area and month, zero-filling gaps, with a rolling 12-month total and the prior-year count."""
    month = F.col("month_number")
    monthly_df = (
        normalize_column_names(accidents)
        .filter(
            F.col("Year").between(FIRST_YEAR, LAST_YEAR)
            & F.col("Month").between(1, 12)
            & F.col(AREA).isNotNull()
        )
        .groupBy(
            name_key(AREA).alias("area"),
            (F.col("Year") * 12 + F.col("Month") - 1).alias("counted_month"),
        )
        .agg(F.count(F.lit(1)).alias("victims"))
    )
    next_observed_month = F.lead("counted_month").over(
        Window.partitionBy("area").orderBy("counted_month")
    )
    area_window = Window.partitionBy("area").orderBy(month)
    return (
        monthly_df.withColumn(
            "until", F.coalesce(next_observed_month - 1, "counted_month")
        )
        .withColumn("month_number", F.explode(F.sequence("counted_month", "until")))
        .withColumn(
            "victims",
            F.when(month == F.col("counted_month"), F.col("victims")).otherwise(0),
        )
        .select(
            "area",
            F.make_date(F.floor(month / 12), month % 12 + 1, F.lit(1)).alias(
                "month_start"
            ),
            "victims",
            F.sum("victims").over(area_window.rowsBetween(-11, 0)).alias("victims_12m"),
            F.lag("victims", 12).over(area_window).alias("victims_year_before"),
        )
    )
