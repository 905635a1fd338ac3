"""Select, rename, add and cast columns. Each operator is a single projection and needs no shuffle."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from martflow.functions.names import column
from martflow.functions.numbers import digits_as_long, to_double, to_long
from martflow.functions.text import (
    null_tokens,
    placeholder_to_zero,
    strip_commas,
    to_text,
)

EXTRACTED_AT_COLUMN = "extracted_at"

# Unit markers in the column names of statistical spreadsheets, mapped to the suffixes used in file exports.
COUNT_MARKERS = {"(no.)": "_no"}
MEASURE_MARKERS = {
    "(%)": "_pct",
    "(persons/km2)": "_persons_km2",
    "(years)": "_years",
    "(rate)": "_rate",
}
# Column name substrings that indicate an identifier rather than a numeric measure.
LABEL_WORDS = ("Code", "Label")


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, names: Collection[str]) -> None:
    """Raise ``MissingColumnsError`` unless ``df`` has all the given columns. Names must match exactly."""
    missing_columns = [name for name in names if name not in df.columns]
    if missing_columns:
        raise MissingColumnsError(
            f"the columns {missing_columns} are not among {df.columns}"
        )


def project(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``, in mapping order."""
    return df.select(*(column(old).alias(new) for old, new in column_mapping.items()))


def rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns in ``column_mapping`` and keep the rest. Raise if a mapped column is missing."""
    require_columns(df, column_mapping)
    return df.withColumnsRenamed(dict(column_mapping))


def drop_columns(df: DataFrame, names: Sequence[str], strict: bool = True) -> DataFrame:
    """Drop the given columns. With ``strict``, raise if one is missing, since that indicates source schema drift."""
    if strict:
        require_columns(df, names)
    return df.drop(*names)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Replace spaces in column names with underscores, preserving case."""
    return df.toDF(*(name.replace(" ", "_") for name in df.columns))


def add_extracted_at(
    df: DataFrame, extracted_at: datetime | None = None, as_text: bool = False
) -> DataFrame:
    """Add a constant ``extracted_at`` column, defaulting to the current time.

    With ``as_text``, the value is the given wall-clock time formatted to the second. Otherwise it is a timestamp, and
    a naive datetime is interpreted as UTC.
    """
    extracted_at = extracted_at or datetime.now(UTC)
    if as_text:
        return df.withColumn(
            EXTRACTED_AT_COLUMN, F.lit(extracted_at.strftime("%Y-%m-%d %H:%M:%S"))
        )
    aware_time = (
        extracted_at if extracted_at.tzinfo else extracted_at.replace(tzinfo=UTC)
    )
    return df.withColumn(
        EXTRACTED_AT_COLUMN, F.lit(aware_time.isoformat()).cast("timestamp")
    )


def missing_to_null(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens in string columns and NaN in floating-point columns with null."""

    def normalize_missing(field: StructField) -> Column:
        value = column(field.name)
        if isinstance(field.dataType, StringType):
            return null_tokens(value)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            return F.when(~F.isnan(value), value)
        return value

    return df.select(
        *(normalize_missing(field).alias(field.name) for field in df.schema)
    )


def digits_to_integer(df: DataFrame, name: str) -> DataFrame:
    """Parse the digits of a string column as an integer, or truncate a numeric column toward zero. Nulls become 0."""
    if isinstance(df.schema[name].dataType, StringType):
        return df.withColumn(name, digits_as_long(name))
    return df.withColumn(name, to_long(to_text(name)))


def is_count_column(name: str) -> bool:
    """Return whether the column name has a unit marker for integer counts."""
    return _has_unit_marker(name, COUNT_MARKERS)


def coerce_by_name(
    df: DataFrame, keep_labels: bool = False, skip: Collection[str] = ()
) -> DataFrame:
    """Cast spreadsheet columns based on the unit markers in their names. Non-numeric values become 0.

    Counts are cast to long and all other columns to double, including codes and labels. With ``keep_labels``, only
    marked measures are cast to double; codes and labels become strings, and unmarked columns are unchanged.
    """

    def coerce_column(name: str) -> Column:
        if name in skip:
            return column(name)
        numeric_text = strip_commas(to_text(name))
        if is_count_column(name):
            return to_long(numeric_text)
        if not keep_labels or _has_unit_marker(name, MEASURE_MARKERS):
            return to_double(numeric_text)
        if any(word in name for word in LABEL_WORDS):
            return placeholder_to_zero(to_text(name))
        return column(name)

    return df.select(*(coerce_column(name).alias(name) for name in df.columns))


def _has_unit_marker(name: str, markers: Mapping[str, str]) -> bool:
    return any(
        marker in name or name.endswith(suffix) for marker, suffix in markers.items()
    )
