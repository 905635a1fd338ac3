"""Parse and validate free-text prices, which the basic cleaning strips down to their digits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.prices import (
    has_digit,
    is_distorted_by_stripping,
    quoted_amounts,
)
from martflow.functions.times import real_time
from martflow.operators.projection import add_extracted_at
from martflow.plans.public_data.cleaning import clean_property
from martflow.plans.quality.quarantine import REASON_COLUMN, load_or_quarantine
from martflow.sources import Target


def with_price_range(listings: DataFrame) -> DataFrame:
    """Add ``price_low`` and ``price_high``, the minimum and maximum amounts in the price text; null if it has none."""
    return (
        listings.withColumn("_amounts", quoted_amounts("price"))
        .withColumns(
            {
                "price_low": F.array_min("_amounts"),
                "price_high": F.array_max("_amounts"),
            }
        )
        .drop("_amounts")
    )


def with_rejection_reason(listings: DataFrame) -> DataFrame:
    """Add the first ``reason`` the basic cleaning would fail on the row or produce a wrong price; null if valid."""
    reason = (
        F.when(real_time("RunDate").isNull(), "bad_run_date")
        .when(~has_digit("price"), "no_price")
        .when(is_distorted_by_stripping("price"), "distorted_price")
    )
    return listings.withColumn(REASON_COLUMN, reason)


def load_valid_listings(
    listings: DataFrame, target: Target, run_time: datetime | None = None
) -> DataFrame:
    """Clean and load the valid listings, quarantine the rest, and return the quarantine table."""

    def clean(valid_df: DataFrame) -> DataFrame:
        return add_extracted_at(clean_property(valid_df), run_time, as_text=True)

    return load_or_quarantine(
        with_rejection_reason(listings), target, "australian_property", clean
    )
