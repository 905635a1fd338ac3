"""Missing-value handling and normalization for string columns."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.functions.names import column

# Missing-value markers written by CSV tools. Matched against the entire value, case-sensitively and without trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing_token(text: Column | str) -> Column:
    """Check whether the value is in ``MISSING_TOKENS``. Return null for null input."""
    return column(text).isin(*MISSING_TOKENS)


def is_present(*texts: Column | str) -> Column:
    """Check whether every value is neither null nor a missing token. The result is never null."""
    return reduce(
        operator.and_,
        (column(text).isNotNull() & ~is_missing_token(text) for text in texts),
    )


def null_tokens(text: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~column(text).isin(*tokens), column(text))


def name_key(text: Column | str) -> Column:
    """Build a comparison key for a place, brand or outlet name by trimming spaces and uppercasing."""
    return F.upper(F.trim(column(text)))


def digits_only(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(column(text), "[^0-9]+", "")


def strip_commas(text: Column | str) -> Column:
    """Remove commas (thousands separators)."""
    return F.replace(column(text), F.lit(","), F.lit(""))


def placeholder_to_zero(text: Column | str) -> Column:
    """Replace a lone ``-``, the spreadsheet placeholder for no value, with ``0``. Values like ``-5`` are unchanged."""
    return F.when(column(text) == "-", "0").otherwise(column(text))


def to_text(value: Column | str) -> Column:
    """Cast the value to string, preserving nulls."""
    return column(value).cast("string")
