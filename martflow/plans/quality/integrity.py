"""Referential integrity checks for orders and line items.

Tables extracted at different times can be inconsistent, because the source keeps changing between extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.aggregation import union_by_name
from martflow.operators.inline import inline_table
from martflow.operators.joins import salted_join
from martflow.plans import CLEANED_SCHEMA
from martflow.plans.quality.quarantine import REASON_COLUMN, load_or_quarantine
from martflow.scratch import settle
from martflow.sources import Source, Target

ACCEPTED = "accepted"
OUTCOMES = {
    "orders": ("no_customer", ACCEPTED),
    "lineitem": ("no_order", "rejected_order", "no_part", ACCEPTED),
}
_ORDER_KEYS = {"orders": "o_orderkey", "lineitem": "l_orderkey"}


def check_referential_integrity(
    orders: DataFrame, line_items: DataFrame, customers: DataFrame, parts: DataFrame
) -> list[DataFrame]:
    """Return the orders and line items with a ``reason`` column naming the first failed check, or null if valid.

    Invalid keys are found using only the key columns. There are usually few, in which case full rows are not shuffled.
    """
    orphan_customer_keys = _find_orphan_keys(
        orders, "o_custkey", customers, "c_custkey", "no_customer"
    )
    orders = _with_reason(orders, "o_custkey", orphan_customer_keys, "no_customer")

    rejected_order_keys = (
        orders.filter(F.col(REASON_COLUMN).isNotNull())
        .select(F.col("o_orderkey").alias("l_orderkey"))
        .distinct()
    )
    orphan_order_keys = _find_orphan_keys(
        line_items, "l_orderkey", orders, "o_orderkey", "no_order"
    )
    orphan_part_keys = _find_orphan_keys(
        line_items, "l_partkey", parts, "p_partkey", "no_part"
    )
    invalid_order_keys = union_by_name(
        [
            orphan_order_keys,
            rejected_order_keys.withColumn("_fault", F.lit("rejected_order")),
        ]
    )
    line_items = _with_reason(line_items, "l_orderkey", invalid_order_keys, "no_order")
    return [orders, _with_reason(line_items, "l_partkey", orphan_part_keys, "no_part")]


def load_consistent_orders(source: Source, target: Target) -> DataFrame:
    """Write each order and line item to ``silver.<table>_accepted`` or ``quarantine.<table>`` and count the written rows.

    Returns ``(table_name, outcome, row_count, order_count)`` for all ``OUTCOMES``.
    """
    checked_dfs = check_referential_integrity(
        *map(source.read, ("orders", "lineitem", "customer", "part"))
    )
    zero_count_rows = [
        (table, outcome, None, 0)
        for table, outcomes in OUTCOMES.items()
        for outcome in outcomes
    ]
    outcomes_df = inline_table(
        source.spark,
        zero_count_rows,
        "table_name string, outcome string, order_key long, row_count int",
    )
    for (table, key), df in zip(_ORDER_KEYS.items(), checked_dfs):
        rejected = load_or_quarantine(df, target, table)
        accepted = target.read(f"{CLEANED_SCHEMA}.{table}_accepted").withColumn(
            REASON_COLUMN, F.lit(ACCEPTED)
        )
        outcomes_df = outcomes_df.union(
            union_by_name([rejected, accepted]).select(
                F.lit(table), REASON_COLUMN, key, F.lit(1)
            )
        )
    return outcomes_df.groupBy("table_name", "outcome").agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct("order_key").alias("order_count"),
    )


def _find_orphan_keys(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
    reason: str,
) -> DataFrame:
    """Return the foreign keys with no parent row. Map-side aggregation of both inputs avoids skew from hot keys."""
    parent_keys = parent_df.select(
        F.col(parent_key).alias(foreign_key), F.lit(True).alias("is_known")
    )
    all_keys = (
        union_by_name([child_df.select(foreign_key), parent_keys])
        .groupBy(foreign_key)
        .agg(F.max("is_known").alias("is_known"))
    )
    return all_keys.filter(F.col("is_known").isNull()).select(
        foreign_key, F.lit(reason).alias("_fault")
    )


def _with_reason(
    df: DataFrame, key: str, invalid_keys: DataFrame, null_key_reason: str
) -> DataFrame:
    existing_reason = [REASON_COLUMN] if REASON_COLUMN in df.columns else []
    joined = salted_join(df, settle(invalid_keys), [key], df.columns, "left")
    reason = F.coalesce(
        *existing_reason, "_fault", F.when(F.col(key).isNull(), null_key_reason)
    )
    return joined.select(*df.drop(REASON_COLUMN).columns, reason.alias(REASON_COLUMN))
