"""Grouped aggregations. All use map-side partial aggregation, so a hot key shuffles only one row per task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.names import column


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def group_sum(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    alias: str | None = None,
    drop_null_keys: bool = True,
) -> DataFrame:
    """Sum ``value_col`` grouped by ``keys``.

    By default, rows with a null key are dropped and an all-null group sums to 0. With ``drop_null_keys=False``, SQL
    semantics apply: null is a valid grouping key and an all-null group sums to null.
    """
    total = F.sum(column(value_col))
    if drop_null_keys:
        df = reduce(DataFrame.where, (column(key).isNotNull() for key in keys), df)
        total = F.coalesce(total, F.lit(0))
    return df.groupBy(*map(column, keys)).agg(total.alias(alias or value_col))


def group_count(
    df: DataFrame, keys: Sequence[str], value_col: str, alias: str
) -> DataFrame:
    """Count the non-null values of ``value_col`` grouped by ``keys``. Null is a valid grouping key."""
    return df.groupBy(*map(column, keys)).agg(F.count(column(value_col)).alias(alias))


def sum_across_frames(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column by key across all DataFrames, defaulting to 0 where there are no values.

    Equivalent to aggregating each DataFrame and full outer joining the results with null-safe keys, in one shuffle.
    """
    unioned = union_by_name(dfs)
    measures = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*map(column, keys)).agg(
        *(F.coalesce(F.sum(column(name)), F.lit(0)).alias(name) for name in measures)
    )


def dedupe(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns, treating nulls as equal."""
    return df.distinct()


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest values in the ``by`` columns for each key.

    Ties are broken by the remaining columns in schema order, so row order and duplicates do not affect the result. Null
    sorts lowest, NaN sorts highest, and strings compare by code point.
    """
    sort_cols = [
        *by,
        *(name for name in df.columns if name not in keys and name not in by),
    ]
    max_rows = df.groupBy(*map(column, keys)).agg(
        F.max(F.struct(*map(column, sort_cols))).alias("_row")
    )
    return max_rows.select(
        *(
            column(name) if name in keys else F.col("_row")[name].alias(name)
            for name in df.columns
        )
    )
