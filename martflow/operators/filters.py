"""Row filters. The simple ones compare a column directly, allowing predicate pushdown to Parquet and JDBC sources."""

from __future__ import annotations

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from martflow.functions.names import column
from martflow.functions.text import is_present


def filter_at_least(df: DataFrame, column_name: str, min_value: float) -> DataFrame:
    """Keep rows where the column is at least ``min_value``. Nulls are dropped."""
    return df.filter(column(column_name) >= min_value)


def filter_in(df: DataFrame, column_name: str, values: Collection[object]) -> DataFrame:
    """Keep rows where the column equals one of ``values``. Matching is case- and whitespace-sensitive."""
    return df.filter(column(column_name).isin(*values))


def filter_not_null(df: DataFrame, column_name: str) -> DataFrame:
    """Keep rows where the column is not null. Empty strings are kept."""
    return df.filter(column(column_name).isNotNull())


def filter_contains(df: DataFrame, column_name: str, substring: str) -> DataFrame:
    """Keep rows where the column contains ``substring`` (case-sensitive)."""
    return df.filter(column(column_name).contains(substring))


def filter_not_missing(df: DataFrame, *column_names: str) -> DataFrame:
    """Keep rows where none of the given string columns is null or a missing-value token."""
    return df.filter(is_present(*column_names))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with null or NaN in any column. Unlike ``dropna``, this supports dots in column names."""

    def has_value(field: StructField) -> Column:
        value = column(field.name)
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        return value.isNotNull() & ~F.isnan(value) if is_float else value.isNotNull()

    return df.filter(reduce(operator.and_, map(has_value, df.schema)))


def drop_last(df: DataFrame, n: int, order_by: str) -> DataFrame:
    """Drop the ``n`` rows with the largest values of ``order_by``, which must be unique and non-null.

    Each task returns its top ``n`` values, and the cutoff derived from them is applied as a filter. This avoids
    sorting or shuffling the full table.
    """
    if n == 0:
        return df
    sort_key = column(order_by)
    cutoff = (
        df.select(sort_key)
        .orderBy(sort_key.desc())
        .limit(n)
        .agg(F.min(sort_key))
        .scalar()
    )
    return df.filter(sort_key < cutoff)
