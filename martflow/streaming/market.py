"""Streaming jobs that update the market tables from the outlet and place feeds.

Aggregation uses Spark's state store, which counts each row exactly once. The jobs write running totals rather than
increments, so replaying a batch after a crash is idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.operators.aggregation import greatest_per_key
from martflow.operators.filters import filter_not_missing, filter_not_null
from martflow.plans import MART_SCHEMA
from martflow.plans.market.loads import CLEANED_CENSUS_TABLE, MART_TABLE
from martflow.plans.market.mart import (
    build_mart_from_counts,
    count_outlets_by_raw_district,
)
from martflow.plans.market.outlets import retail_pois
from martflow.plans.market.places import busy_hits
from martflow.sources import KeyedTable, Warehouse
from martflow.streaming.feeds import build_stream_writer

DAILY_POPULARITY_TABLE = f"{MART_SCHEMA}.category_popularity_daily"


def follow_outlets(
    pois: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update ``gold.market_datamart`` to match a full rebuild from all outlet rows so far and the stored census.

    The state holds one count per raw district name. The census is reloaded for each batch to pick up refreshes.
    """

    def rebuild_mart(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.spark.catalog.refreshTable(CLEANED_CENSUS_TABLE)
        warehouse.replace(
            build_mart_from_counts(warehouse.read(CLEANED_CENSUS_TABLE), batch_df),
            MART_TABLE,
        )

    counts_df = count_outlets_by_raw_district(retail_pois(pois))
    return (
        build_stream_writer(counts_df, warehouse, MART_TABLE, every)
        .outputMode("complete")
        .foreachBatch(rebuild_mart)
        .start()
    )


def daily_popularity_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of totals per day and category. Hits only increase, so the row with the most is the latest."""
    keys = ["scrape_date", "category"]
    return KeyedTable(
        warehouse,
        DAILY_POPULARITY_TABLE,
        keys,
        partial(greatest_per_key, keys=keys, by=["hits"]),
    )


def follow_places(
    places: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert only the changed totals into ``daily_popularity_table``. Late hits update their original scrape date."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            daily_popularity_table(warehouse).merge(batch_df)
        finally:
            batch_df.unpersist()

    totals_df = (
        filter_not_missing(filter_not_null(busy_hits(places), "scrapedAt"), "category")
        .groupBy(F.to_date("scrapedAt").alias("scrape_date"), "category")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.sum("popularity").alias("total_popularity"),
        )
    )
    return (
        build_stream_writer(totals_df, warehouse, DAILY_POPULARITY_TABLE, every)
        .outputMode("update")
        .foreachBatch(upsert_batch)
        .start()
    )
