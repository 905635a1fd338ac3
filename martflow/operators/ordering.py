"""Sorting, top-k and running totals that avoid processing an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.names import column
from martflow.scratch import materialize_with_metric

# Each window partition in running_totals spans this many bits of the sort key, or at most about two million rows.
BAND_BITS = 21


def sort_by(
    df: DataFrame,
    column_name: str,
    descending: bool = False,
    nulls: Literal["first", "last"] = "last",
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Sort by one column with explicit null ordering, since Spark and databases have opposite defaults.

    Ties are ordered by ``then_by``, ascending.
    """
    sort_functions = {
        (False, "first"): F.asc_nulls_first,
        (False, "last"): F.asc_nulls_last,
        (True, "first"): F.desc_nulls_first,
        (True, "last"): F.desc_nulls_last,
    }
    return df.orderBy(
        sort_functions[descending, nulls](column(column_name)), *map(column, then_by)
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with a 1-based row number in ``position``.

    Spark also applies the row number limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def running_totals(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    measures: Sequence[str],
) -> DataFrame:
    """Add ``<measure>_below``, the sum over smaller values in the group, and ``<measure>_total``, the group total.

    ``histogram`` has one row per ``keys`` and ``value_column``, a non-negative integer; none of these may be null.
    Prefix sums are computed within bands of adjacent values, then recursively over the band totals until a single band
    remains. This bounds window partition size regardless of group size.
    """
    histogram, max_value = materialize_with_metric(
        histogram, F.coalesce(F.max(value_column), F.lit(0))
    )
    return _banded_running_totals(
        histogram, keys, value_column, measures, max_value.bit_length()
    )


def _banded_running_totals(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    measures: Sequence[str],
    value_bits: int,
) -> DataFrame:
    band = f"_band_{value_bits}"
    banded = histogram.withColumn(band, F.shiftright(F.col(value_column), BAND_BITS))
    band_window = Window.partitionBy(*keys, band).orderBy(value_column)
    preceding_window = band_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = {
        f"{name}_below": F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
        for name in measures
    }
    if value_bits <= BAND_BITS:
        full_window = band_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return banded.withColumns(
            prefix_sums
            | {f"{name}_total": F.sum(name).over(full_window) for name in measures}
        ).drop(band)

    band_sums = banded.groupBy(*keys, band).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = (
        _banded_running_totals(band_sums, keys, band, measures, value_bits - BAND_BITS)
        .drop(*measures)
        .withColumnsRenamed({name: f"_{name}" for name in prefix_sums})
    )
    return (
        banded.withColumns(prefix_sums)
        .join(offsets, [*keys, band])
        .withColumns({name: F.col(name) + F.col(f"_{name}") for name in prefix_sums})
        .drop(band, *(f"_{name}" for name in prefix_sums))
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_column: str, quantiles: dict[str, float]
) -> DataFrame:
    """Return each group's row count (``rows``) and linearly interpolated quantiles of a non-negative integer column.

    Spark's ``percentile`` holds all of a group's values in one task's memory. This instead computes the rank range of
    each distinct value and interpolates between the two values around each target rank.
    """
    histogram = df.groupBy(*keys, value_column).agg(F.count(F.lit(1)).alias("rows"))
    cumulative_counts = running_totals(histogram, keys, value_column, ["rows"])

    def get_value_at(index: Column) -> Column:
        offset = index - F.col("rows_below")
        return F.max(
            F.when((offset >= 0) & (offset < F.col("rows")), F.col(value_column))
        )

    def interpolate(quantile: float) -> Column:
        rank = (F.col("rows_total") - 1) * quantile
        lower = get_value_at(F.floor(rank))
        upper = get_value_at(F.ceil(rank))
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    return cumulative_counts.groupBy(*keys).agg(
        F.max("rows_total").alias("rows"),
        *(interpolate(quantile).alias(name) for name, quantile in quantiles.items()),
    )
