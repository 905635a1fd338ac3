"""Build validity periods from timestamped observations (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_periods(
    observations: DataFrame, key: str, time_column: str, value_column: str
) -> DataFrame:
    """Return one row per key and run of consecutive equal values in ``value_column``, as ordered by ``time_column``.

    ``valid_from`` is the run's start time, ``valid_to`` is the next run's (null for the last), and ``observations`` is
    its row count. The input must have one row per key and timestamp, with timestamps in whole seconds.

    To avoid processing a key's full history in one task, runs are first computed per calendar month. Only each month's
    first and last runs, which may extend into adjacent months, are then merged across months.
    """
    month_index = F.year(time_column) * 12 + F.month(time_column)
    periods = observations.select(
        key,
        month_index.alias("_block"),
        F.col(time_column).alias("valid_from"),
        F.lit(None).cast(observations.schema[time_column].dataType).alias("valid_to"),
        value_column,
        F.lit(1).alias("observations"),
    )
    monthly = _merge_adjacent_periods(periods, [key, "_block"], value_column)
    is_interior = (F.col("_run") > 1) & F.col("valid_to").isNotNull()
    merged = _merge_adjacent_periods(
        monthly.withColumn("_block", F.when(is_interior, F.col("_block"))),
        [key, "_block"],
        value_column,
    )
    return merged.select(key, "valid_from", "valid_to", value_column, "observations")


def _merge_adjacent_periods(
    periods: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Within each group, close every open period at the start of the next, and merge the two if their values are equal."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    follows_open_period = F.lag(F.col("valid_to").isNull(), default=False).over(window)
    continues_run = follows_open_period & F.lag(value_column).over(window).eqNullSafe(
        F.col(value_column)
    )
    return (
        periods.withColumns(
            {
                "_starts_run": (~continues_run).cast("int"),
                "_end": F.coalesce("valid_to", F.lead("valid_from").over(window)),
            }
        )
        .withColumn("_run", F.sum("_starts_run").over(window))
        .groupBy(*keys, "_run", value_column)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("_end", "valid_from").alias("valid_to"),
            F.sum("observations").alias("observations"),
        )
    )
