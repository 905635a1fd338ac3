"""Streaming ingestion into the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.operators.projection import EXTRACTED_AT_COLUMN
from martflow.plans import RAW_SCHEMA
from martflow.sources import Warehouse
from martflow.streaming.feeds import build_stream_writer


def land_in_bronze(
    arrivals: DataFrame,
    warehouse: Warehouse,
    table: str = "favorite_place",
    every: str | None = None,
) -> StreamingQuery:
    """Append each incoming row to ``bronze.<table>`` exactly once, adding its micro-batch timestamp.

    Spark's file sink logs the files of each committed batch, and readers of the table see only those. A session that
    has already read the table must run ``REFRESH TABLE`` to see later batches.
    """
    qualified_name = f"{RAW_SCHEMA}.{table}"
    folder = f"{warehouse.folder(qualified_name)}/appended"
    timestamped_df = arrivals.withColumn(EXTRACTED_AT_COLUMN, F.current_timestamp())
    warehouse.register(qualified_name, folder, timestamped_df.schema)
    return (
        build_stream_writer(timestamped_df, warehouse, qualified_name, every)
        .format("parquet")
        .start(folder)
    )
