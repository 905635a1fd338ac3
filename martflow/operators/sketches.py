"""Approximate frequent-item detection using sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.operators.sizing import coalesce_to_cores


def approx_top_k(df: DataFrame, value: Column, k: int, tracked: int) -> DataFrame:
    """Return up to ``k`` of the most frequent values as ``(value, approx_rows, all_rows)``.

    Fixed-size sketches are built in a single pass, and only the sketches are shuffled. The error of each estimate is
    less than ``3 * all_rows / tracked``.
    """
    sketch = F.call_function("approx_top_k", value, F.lit(k), F.lit(tracked))
    return (
        coalesce_to_cores(df)
        .agg(sketch.alias("leaders"), F.count(F.lit(1)).alias("all_rows"))
        .select(F.inline("leaders").alias("value", "approx_rows"), "all_rows")
    )
