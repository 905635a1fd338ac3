"""Table size estimation and partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martflow.session import parallelism

# Scans above this many bytes per core have enough parallelism without repartitioning.
MIN_BYTES_PER_CORE = 32 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for scans and materialized tables."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin to parallelize expensive per-row work.

    Spark sizes partitions by bytes, so a few megabytes of geometries or names would otherwise run in a single task.
    """
    return df.repartition(parallelism(df.sparkSession))


def spread_if_small(
    df: DataFrame, min_bytes_per_core: int = MIN_BYTES_PER_CORE
) -> DataFrame:
    """Apply ``repartition_evenly`` if the scan is too small to use every core. Larger scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_evenly(df)
        if estimated_bytes(df) < num_cores * min_bytes_per_core
        else df
    )


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce input partitions, without a shuffle, before an aggregation with large partial results.

    Partial results are merged in a single task, so their number should scale with cluster size rather than data size.
    """
    return df.coalesce(parallelism(df.sparkSession))
