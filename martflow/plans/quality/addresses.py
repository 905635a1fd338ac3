"""Outlet address standardization, distinguishing real addresses from placeholders and free-text directions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions import addresses


def standardize_addresses(df: DataFrame, address_col: str = "address") -> DataFrame:
    """Add the parsed address components, a ``standard_address`` built from them, and an ``address_status``.

    The components are ``street``, ``kilometre``, ``alley``, ``house_number``, ``unit``, ``building``, ``ward`` and
    ``remarks`` (any remaining text). The status is ``complete`` (street and number), ``street_only``, ``directions``
    (directions only), ``stand_in`` (placeholders such as ``-`` or ``Jl. N/A``), ``missing`` (null) or ``unrecognized``.
    Only ``complete`` and ``street_only`` rows get a standard address.
    """
    text, parts, remainder, street, house_number = map(
        F.col, ("_text", "_cut", "_rest", "street", "house_number")
    )
    status = (
        F.when(F.col(address_col).isNull(), "missing")
        .when(parts.isNull(), "stand_in")
        .when(house_number.isNotNull(), "complete")
        .when(street.isNotNull(), "street_only")
        .when(addresses.contains_directions(text), "directions")
        .otherwise("unrecognized")
    )
    street_line = F.concat_ws(
        " ", street, "kilometre", "alley", F.concat(F.lit("No. "), house_number)
    )
    standard_address = F.concat_ws(", ", "building", street_line, "unit", "ward")
    return (
        df.withColumn("_text", addresses.normalize_address(address_col))
        .withColumn("_text", F.when(~addresses.is_placeholder(text), text))
        .withColumn("_cut", addresses.split_around_street(text))
        .withColumn("_cut", F.when(~addresses.has_placeholder_street(parts), parts))
        .withColumn("_rest", addresses.address_remainder(parts))
        .withColumns(
            {
                "street": addresses.street(parts),
                "kilometre": addresses.extract_kilometre(parts),
                "alley": addresses.extract_alley(parts),
                "house_number": addresses.house_number(parts),
                "unit": addresses.extract_unit(remainder),
                "building": addresses.extract_building(remainder),
                "ward": addresses.extract_ward(remainder),
                "remarks": addresses.remarks(remainder),
            }
        )
        .withColumns(
            {
                "standard_address": F.when(street.isNotNull(), standard_address),
                "address_status": status,
            }
        )
        .drop("_text", "_cut", "_rest")
    )
