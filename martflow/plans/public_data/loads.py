"""Public-data loads: single-table loads, manifest-driven refreshes and daily listing backfills."""

from __future__ import annotations

from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.times import real_time
from martflow.operators.audit import audit_loads
from martflow.operators.dispatch import apply_transform
from martflow.operators.projection import add_extracted_at
from martflow.plans import CLEANED_SCHEMA, QUARANTINE_SCHEMA
from martflow.plans.public_data.cleaning import CLEANERS, clean_property
from martflow.plans.refresh import Refresh, raise_failures
from martflow.sources import Source, StageArea, Target, Warehouse
from martflow.sources.manifest import Manifest
from martflow.sources.tables import unqualified_name

PUBLIC_MANIFEST = Path(__file__).with_name("public_tables.yaml")

DAILY_LISTINGS_TABLE = f"{CLEANED_SCHEMA}.australian_property_daily"
UNDATED_LISTINGS_TABLE = f"{QUARANTINE_SCHEMA}.australian_property_undated"


def load_with_timestamp(
    df: DataFrame, target: Target, table: str, run_time: datetime | None = None
) -> DataFrame:
    """Overwrite ``silver.<table>`` with cleaned rows plus the run time as a string, and return the stored table."""
    return target.replace(
        add_extracted_at(df, run_time, as_text=True), f"{CLEANED_SCHEMA}.{table}"
    )


def refresh_public_data(
    source: Source,
    target: Target,
    staging_area: StageArea,
    manifest: Manifest = PUBLIC_MANIFEST,
    run_time: datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Extract, clean, timestamp and load each table in the manifest, then reconcile source and target row counts.

    Failures are raised only after all other tables are loaded. Rerunning with the same ``run_id`` executes only the
    remaining steps.
    """
    run_time = run_time or datetime.now(UTC)

    def clean_table(df: DataFrame, table: str) -> DataFrame:
        return add_extracted_at(
            apply_transform(df, table, CLEANERS, on_unknown="pass"),
            run_time,
            as_text=True,
        )

    outcomes = Refresh(target, staging_area, run_id).tables(
        source, manifest, CLEANED_SCHEMA, clean_table
    )
    raise_failures(outcomes)
    return audit_loads(
        (
            outcome.table,
            outcome.receipts["extract"].row_count,
            target.read(f"{CLEANED_SCHEMA}.{unqualified_name(outcome.table)}"),
        )
        for outcome in outcomes
    )


def backfill_listings(
    listings: DataFrame,
    warehouse: Warehouse,
    first_day: date = date.min,
    last_day: date = date.max,
    run_time: datetime | None = None,
) -> DataFrame:
    """Overwrite the daily listing partitions from ``first_day`` through ``last_day`` and return the table.

    Overlapping reruns never duplicate rows. Partitions outside the range are untouched, and those in range that no
    longer exist in the source are dropped. Undated rows are handled by ``quarantine_undated``.
    """
    # Well-formed timestamps sort lexicographically, so the range predicate can be pushed down to the source.
    in_range = F.col("RunDate").between(
        first_day.isoformat(), f"{last_day.isoformat()} 23:59:59"
    )
    cleaned_df = clean_property(
        listings.filter(in_range & real_time("RunDate").isNotNull())
    )
    daily_df = add_extracted_at(cleaned_df, run_time, as_text=True).withColumn(
        "run_date", F.to_date("RunDate")
    )
    return warehouse.replace_partitions(
        daily_df.hint("rebalance", "run_date"),
        DAILY_LISTINGS_TABLE,
        "run_date",
        covers=lambda day: first_day <= date.fromisoformat(day) <= last_day,
    )


def quarantine_undated(listings: DataFrame, target: Target) -> DataFrame:
    """Overwrite the quarantine table with listings that daily loads skip because ``RunDate`` is null or invalid."""
    return target.replace(
        listings.filter(real_time("RunDate").isNull()), UNDATED_LISTINGS_TABLE
    )


def daily_counts(daily_listings: DataFrame) -> DataFrame:
    """Count rows, distinct listings and priced rows for each day in the daily listing table."""
    return daily_listings.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("listing_id").alias("listings"),
        F.count_if(F.col("price") > 0).alias("priced_rows"),
    )
