"""Parse monetary amounts from free-text asking prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.functions.names import column
from martflow.functions.text import strip_commas

_PLAIN_PRICE = r"^\$,*+(?:[0-9],*+){1,12}\z"
_AMOUNT = r"\$([0-9][0-9,]*+(?:\.[0-9]++)?[kKmM]?)"
_UNSAFE_TO_STRIP = r"[0-9][^0-9]++[0-9]|[0-9]{19}|[0-9][kKmM]"


def plain_amount(price: Column | str) -> Column:
    """Parse a price such as ``$450,000`` (a dollar sign, commas and 1 to 12 digits). Return null for other formats."""
    price = column(price)
    return F.when(
        price.rlike(_PLAIN_PRICE), strip_commas(F.substr(price, F.lit(2))).cast("long")
    )


def quoted_amounts(price: Column | str) -> Column:
    """Extract all amounts in whole dollars: ``$500K-$1.2m`` becomes ``[500000, 1200000]``.

    Unless the text is all digits, an amount must follow a dollar sign, which excludes dates and times.
    Amounts that overflow 64 bits become null elements.
    """
    price = column(price)
    matches = F.when(price.rlike(r"^[0-9]++\z"), F.array(price)).otherwise(
        F.regexp_extract_all(price, F.lit(_AMOUNT), 1)
    )
    return F.transform(matches, _parse_whole_dollars)


def _parse_whole_dollars(stretch: Column) -> Column:
    # Half-up rounding of millions depends only on the first seven decimal places, so the rest can be safely truncated.
    amount = F.regexp_extract(
        strip_commas(stretch), r"^[0-9]++(?:\.[0-9]{1,7})?", 0
    ).try_cast("decimal(26,7)")
    suffix = F.right(stretch, F.lit(1))
    multiplier = (
        F.when(suffix.isin("k", "K"), 1_000)
        .when(suffix.isin("m", "M"), 1_000_000)
        .otherwise(1)
    )
    return F.round(amount * multiplier.cast("decimal(7,0)")).try_cast("long")


def has_digit(price: Column | str) -> Column:
    """Check whether the text contains an ASCII digit. Return false for null."""
    return F.coalesce(column(price).rlike("[0-9]"), F.lit(False))


def is_distorted_by_stripping(price: Column | str) -> Column:
    """Check whether stripping non-digits would corrupt the price: ranges, decimals, ``k``, ``m`` or too many digits."""
    return strip_commas(price).rlike(_UNSAFE_TO_STRIP)
