"""Track each property listing's asking price across scrapes to flag price reductions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.functions.prices import plain_amount
from martflow.functions.times import real_time
from martflow.plans import CLEANED_SCHEMA
from martflow.sources import KeyedTable, Warehouse
from martflow.streaming.feeds import build_stream_writer

LISTING_STATE_TABLE = f"{CLEANED_SCHEMA}.listing_state"


def follow_listings(
    listings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each listing's first and latest scrape time and plain price into ``silver.listing_state``.

    These are all min/max aggregates, which are order-independent and idempotent. The table itself therefore serves as
    the state, which avoids an unbounded state store holding every listing ever seen.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _state_table(warehouse).merge(batch_df)

    return (
        build_stream_writer(
            _to_state_rows(listings), warehouse, LISTING_STATE_TABLE, every
        )
        .foreachBatch(upsert_batch)
        .start()
    )


def read_listing_state(warehouse: Warehouse) -> DataFrame:
    """Return the tracked listings, flagged as ``reduced`` if the latest plain price is below the first."""
    is_reduced = F.coalesce(F.col("last_price") < F.col("first_price"), F.lit(False))
    return (
        _state_table(warehouse)
        .read()
        .select(
            "listing_id",
            "first_seen",
            "last_seen",
            "first_price",
            "last_price",
            is_reduced.alias("reduced"),
        )
    )


def _state_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, LISTING_STATE_TABLE, ["listing_id"], _merge_states)


def _to_state_rows(listings: DataFrame) -> DataFrame:
    """Convert each record with a valid scrape time to a single-observation state row."""
    seen_at, amount = F.col("seen"), F.col("amount")
    priced_at = F.when(amount.isNotNull(), seen_at)
    return (
        listings.select(
            "listing_id",
            real_time("RunDate").alias("seen"),
            plain_amount("price").alias("amount"),
        )
        .filter(seen_at.isNotNull())
        .select(
            "listing_id",
            seen_at.alias("first_seen"),
            seen_at.alias("last_seen"),
            priced_at.alias("first_priced"),
            priced_at.alias("last_priced"),
            amount.alias("first_price"),
            amount.alias("last_price"),
        )
    )


def _merge_states(states: DataFrame) -> DataFrame:
    """Aggregate to one state row per listing. Timestamp ties use the higher price, for both first and last price."""
    first_price_order = F.when(
        F.col("first_price").isNotNull(),
        F.struct("first_priced", -F.col("first_price")),
    )
    return states.groupBy("listing_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("first_priced").alias("first_priced"),
        F.max("last_priced").alias("last_priced"),
        F.min_by("first_price", first_price_order).alias("first_price"),
        F.max_by("last_price", F.struct("last_priced", "last_price")).alias(
            "last_price"
        ),
    )
