"""Summary joins and salted joins for skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.names import column
from martflow.operators.sizing import fits_broadcast
from martflow.operators.sketches import approx_top_k
from martflow.scratch import materialize_with_metric
from martflow.session import parallelism

# Limits on how many keys are salted and how small a salt bucket can be. Spark's own skew handling applies to the rest.
MAX_HOT_KEYS = 256
MIN_ROWS_PER_SALT_BUCKET = 1000
# Salt buckets are hash-partitioned, so several per task are needed for an even distribution.
SALT_BUCKETS_PER_TASK = 4

JoinKind = Literal["inner", "left", "left_semi", "left_anti"]


def full_outer_join_summaries(
    left: DataFrame, right: DataFrame, key: str, fill_value: int = 0
) -> DataFrame:
    """Full outer join two summaries on ``key``, replacing null measures with ``fill_value``.

    Null keys never match and are kept as separate rows.
    """
    joined = left.join(right, key, "full_outer")
    measures = [name for name in joined.columns if name != key]
    return joined.select(
        key,
        *(F.coalesce(column(name), F.lit(fill_value)).alias(name) for name in measures),
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping of key hash to salt bucket count for keys with too many rows for one task."""
    target_bucket_size = F.col("all_rows") / (
        SALT_BUCKETS_PER_TASK * parallelism(df.sparkSession)
    )
    num_buckets = F.ceil(
        F.col("approx_rows")
        / F.greatest(target_bucket_size, F.lit(MIN_ROWS_PER_SALT_BUCKET))
    )
    top_keys = approx_top_k(
        df, F.xxhash64(*keys), MAX_HOT_KEYS, tracked=8 * MAX_HOT_KEYS
    )
    return dict(top_keys.filter(num_buckets > 1).select("value", num_buckets).collect())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: JoinKind = "inner",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Compute ``left.join(right, keys, how)``, salting hot keys to distribute their rows across tasks.

    Salting is skipped if ``right`` is small enough to broadcast, since there is no shuffle. Otherwise, hot keys are
    detected in an extra pass unless ``hot`` is given, so ``left`` should be cheap to read twice: a scan or a
    materialized table. A hot key's rows in ``left`` are salted by ``spread_by``, and its rows in ``right`` are
    replicated for every salt bucket. The salt includes the input partition id to spread exact duplicates; unlike a
    random number, it is stable across task retries.

    The join keys must have the same types on both sides.
    """
    if fits_broadcast(right):
        hot = {}
    elif hot is None:
        hot = find_hot_keys(left, keys)
    if not hot:
        return left.join(right, list(keys), how)

    num_buckets_by_hash = F.expr(
        f"map({', '.join(f'{number}L' for entry in hot.items() for number in entry)})"
    )
    num_buckets = F.coalesce(
        F.try_element_at(num_buckets_by_hash, F.xxhash64(*keys)), F.lit(1)
    )
    salted = left.withColumn(
        "_slice", F.pmod(F.xxhash64(F.spark_partition_id(), *spread_by), num_buckets)
    )
    replicated = right.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*keys, "_slice"], how).drop("_slice")


@dataclass(frozen=True)
class MaterializedTotals:
    """A materialized aggregate with one row per key, along with the hot keys in its source rows."""

    table: DataFrame
    keys: Sequence[str]
    hot: Mapping[int, int]
    rows_per_slice: int

    def beside(
        self, df: DataFrame, spread_by: Sequence[str], how: JoinKind = "inner"
    ) -> DataFrame:
        """Join ``df`` to the per-key totals, salting hot keys."""
        return salted_join(df, self.table, self.keys, spread_by, how, self.hot)


def materialize_totals(
    totals: DataFrame, keys: Sequence[str], count_column: str
) -> MaterializedTotals:
    """Materialize an aggregate to be joined back, detecting hot keys from ``count_column`` to avoid a source rescan."""
    table, (total_rows, max_count) = materialize_with_metric(
        totals, F.struct(F.sum(count_column), F.max(count_column))
    )
    bucket_size = max(
        (total_rows or 0) // (SALT_BUCKETS_PER_TASK * parallelism(totals.sparkSession)),
        MIN_ROWS_PER_SALT_BUCKET,
    )
    if (max_count or 0) <= bucket_size:
        return MaterializedTotals(table, keys, {}, bucket_size)
    skewed_totals = (
        table.filter(F.col(count_column) > bucket_size)
        .orderBy(F.desc(count_column))
        .limit(MAX_HOT_KEYS)
    )
    hot = skewed_totals.select(
        F.xxhash64(*keys), F.ceil(F.col(count_column) / bucket_size)
    )
    return MaterializedTotals(table, keys, dict(hot.collect()), bucket_size)
