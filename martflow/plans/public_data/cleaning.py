"""Type casting and column pruning that prepare the three public tables for the cleaned layer.

The defaults are lenient and lossy to match the existing cleaned tables: invalid values become 0 and duplicates are
kept. For stricter handling, use the flags here or the jobs in ``quality``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.times import to_timestamp
from martflow.operators.aggregation import dedupe
from martflow.operators.filters import drop_incomplete, drop_last
from martflow.operators.projection import (
    coerce_by_name,
    drop_columns,
    digits_to_integer,
    normalize_column_names,
)

# Source columns excluded from the cleaned tables.
UNUSED_ACCIDENT_COLUMNS = (
    "National_Road_Type",
    "National_Remoteness_Areas",
    "SA4_Name_2016",
    "National_LGA_Name_2017",
    "Heavy_Rigid_Truck_Involvement",
)
UNUSED_PROPERTY_COLUMNS = (
    "building_size",
    "land_size",
    "preferred_size",
    "open_date",
    "latitude",
    "longitude",
    "breadcrumb",
    "category_name",
    "location_type",
    "location_name",
    "address_1",
)

# Number of footnote rows at the end of the population sheet.
FOOTER_ROW_COUNT = 6
SHEET_ORDER_COLUMN = "row_id"


def clean_accidents(
    accidents: DataFrame, distinct: bool = False, complete_only: bool = False
) -> DataFrame:
    """Normalize column names, drop unused columns and parse the speed limit as an integer.

    ``distinct`` drops duplicate rows and ``complete_only`` drops rows containing a null. Both use the raw values of the
    retained columns, so rows that differ only by ``60`` versus ``60 km/h`` are not duplicates.
    """
    df = drop_columns(normalize_column_names(accidents), UNUSED_ACCIDENT_COLUMNS)
    if complete_only:
        df = drop_incomplete(df)
    if distinct:
        df = dedupe(df)
    return digits_to_integer(df, "Speed_Limit")


def clean_property(
    listings: DataFrame, run_date_format: str | None = None
) -> DataFrame:
    """Drop unused columns, convert the price's digits to an integer, lowercase the agency and parse ``RunDate``.

    The job fails if a non-null ``RunDate`` cannot be parsed as an ISO timestamp or with ``run_date_format``.
    """
    return digits_to_integer(
        drop_columns(listings, UNUSED_PROPERTY_COLUMNS), "price"
    ).withColumns(
        {
            "listing_agency": F.lower("listing_agency"),
            "RunDate": to_timestamp("RunDate", run_date_format),
        }
    )


def drop_footer_rows(sheet: DataFrame, order_by: str = SHEET_ORDER_COLUMN) -> DataFrame:
    """Drop the population sheet's footer. Tables are unordered, so ``order_by`` must be a unique row number column."""
    return drop_last(sheet, FOOTER_ROW_COUNT, order_by)


def clean_population(
    sheet: DataFrame, keep_labels: bool = False, order_by: str = SHEET_ORDER_COLUMN
) -> DataFrame:
    """Drop the footer and cast each column by the unit in its name. Set ``keep_labels`` to preserve text labels."""
    return coerce_by_name(
        drop_footer_rows(sheet, order_by), keep_labels, skip=[order_by]
    )


CLEANERS = {
    "australian_accident": clean_accidents,
    "australian_property": clean_property,
    "australian_population": clean_population,
}
