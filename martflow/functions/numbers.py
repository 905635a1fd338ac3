"""Parse numbers from strings without failing on malformed input, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.functions.names import column
from martflow.functions.text import digits_only

# Spark casts also accept "1d", "NaN" and "Infinity", so validate strings against these patterns before casting.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INTEGER_PATTERN = r"[+-]?[0-9]++"


def is_number(text: Column | str) -> Column:
    """Check whether the value is a decimal number with optional sign, fraction, exponent and surrounding whitespace."""
    return column(text).rlike(rf"^\s*+{DECIMAL_PATTERN}\s*+\z")


def to_number(text: Column | str) -> Column:
    """Cast the value to double, returning null if it is not a decimal number."""
    return F.when(is_number(text), column(text).try_cast("double"))


def to_double(text: Column | str, default: float = 0.0) -> Column:
    """Cast the value to double, returning ``default`` if it is not a decimal number."""
    return F.coalesce(to_number(text), F.lit(float(default)))


def to_long(text: Column | str, default: int | None = 0) -> Column:
    """Cast the value to long, truncating toward zero. Return ``default`` if it is non-numeric or overflows 64 bits.

    The cast goes through decimal because a double would lose precision beyond 53 bits. The double is only used to
    filter out extreme exponents that a decimal would have to expand digit by digit.
    """
    text = column(text)
    magnitude = F.abs(to_number(text))
    truncated = (
        F.when(
            text.rlike(rf"^{INTEGER_PATTERN}(?:\.[0-9]*+)?\z"),
            F.substring_index(text, ".", 1).try_cast("long"),
        )
        .when(magnitude < 1, F.lit(0))
        .when(magnitude < 1e19, text.try_cast("decimal(38,19)").try_cast("long"))
    )
    return truncated if default is None else F.coalesce(truncated, F.lit(default))


def has_fraction(text: Column | str) -> Column:
    """Check whether the value is a non-integer decimal number. Inspects the digits, so it is exact at any precision."""
    text = column(text)
    integer_part, fraction, exponent = (
        F.regexp_extract(
            text, r"^\s*+[+-]?([0-9]*+)\.?([0-9]*+)[eE]?([+-]?[0-9]*+)", group
        )
        for group in (1, 2, 3)
    )
    last_nonzero_pos = F.length(F.rtrim(F.concat(integer_part, fraction), F.lit("0")))
    decimal_point_pos = F.length(integer_part) + F.when(exponent == "", 0.0).otherwise(
        exponent.try_cast("double")
    )
    return is_number(text) & (
        last_nonzero_pos > F.greatest(decimal_point_pos, F.lit(0.0))
    )


def digits_as_long(text: Column | str) -> Column:
    """Strip non-digits and cast to long, returning 0 if there are no digits or the result overflows 64 bits.

    Signs, decimal points and range separators are discarded: ``-9`` becomes 9 and ``60/80`` becomes 6080.
    """
    return F.coalesce(
        F.concat(F.lit("0"), digits_only(text)).try_cast("long"), F.lit(0)
    )
