"""Incrementally update the outlet table and the mart from incoming batches, avoiding a full reload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import is_present
from martflow.operators.aggregation import (
    greatest_per_key,
    union_by_name,
    sum_across_frames,
)
from martflow.operators.inline import inline_table
from martflow.plans import CLEANED_SCHEMA, MART_SCHEMA
from martflow.plans.market.loads import CLEANED_CENSUS_TABLE
from martflow.plans.market.mart import build_mart_from_counts
from martflow.plans.market.outlets import is_retail_row
from martflow.scratch import materialize_with_metric
from martflow.sources import KeyedTable, Warehouse
from martflow.sources.keyed import LAYER_COLUMN

CURRENT_POIS_TABLE = f"{CLEANED_SCHEMA}.poi_current"
COUNTED_POIS_TABLE = f"{CLEANED_SCHEMA}.poi_counted"
OUTLET_TOTALS_TABLE = f"{CLEANED_SCHEMA}.outlet_totals"
CURRENT_MART_TABLE = f"{MART_SCHEMA}.market_datamart_current"


def current_versions(pois: DataFrame) -> DataFrame:
    """Return the latest full record for each POI, breaking timestamp ties deterministically on the other columns."""
    return greatest_per_key(pois, ["poi_id"], by=["updated_at"])


def upsert_pois(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Upsert a batch into ``silver.poi_current`` and return the updated table.

    New IDs are inserted and older versions are replaced. Late or replayed batches never overwrite a newer version.
    """
    return KeyedTable(
        warehouse,
        CURRENT_POIS_TABLE,
        ["poi_id"],
        current_versions,
        ranked_by=["updated_at"],
    ).merge(batch)


def update_mart(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Update ``gold.market_datamart_current`` from a batch and the stored census, and return the updated table.

    Each outlet is counted once, using its latest version. When that changes, the previous district's count is
    decremented and the new district's is incremented, so totals are never recomputed from scratch.

    Changed records are appended as a layer of ``silver.poi_counted``, and the totals store the last applied layer as a
    high-water mark. If the job fails between the two writes, the next call applies the pending layer. Compaction runs
    only afterwards, and keeps the state size close to the number of outlets regardless of the number of updates.
    """
    state = KeyedTable(warehouse, COUNTED_POIS_TABLE, ["poi_id"], current_versions)
    state.append(
        _find_changed_versions(state, current_versions(batch)).withColumn(
            "counted", _counted_district()
        )
    )

    if warehouse.is_new(OUTLET_TOTALS_TABLE):
        totals_df = inline_table(
            warehouse.spark,
            [(None, 0, 0)],
            f"district string, total_poi long, {LAYER_COLUMN} int",
        )
    else:
        totals_df = warehouse.read(OUTLET_TOTALS_TABLE)
    pending_df = warehouse.read(state.layers_table).filter(
        F.col(LAYER_COLUMN) > totals_df.first()[LAYER_COLUMN]
    )
    deltas = F.array(
        F.struct(F.col("counted").alias("district"), F.lit(1).alias("total_poi")),
        F.struct(
            F.col("counted_before").alias("district"), F.lit(-1).alias("total_poi")
        ),
    )
    # The null district holds the offsetting deltas. Always keep it so the high-water mark persists with no outlets.
    updated_totals_df = (
        sum_across_frames(
            [totals_df.drop(LAYER_COLUMN), pending_df.select(F.inline(deltas))],
            ["district"],
        )
        .filter((F.col("total_poi") > 0) | F.col("district").isNull())
        .withColumn(
            LAYER_COLUMN,
            F.lit(max(map(int, warehouse.partitions(state.layers_table)), default=0)),
        )
    )
    counts_df = warehouse.replace(updated_totals_df, OUTLET_TOTALS_TABLE).filter(
        F.col("district").isNotNull()
    )
    state.compact()
    return warehouse.replace(
        build_mart_from_counts(
            warehouse.read(CLEANED_CENSUS_TABLE), counts_df, merge_case=True
        ),
        CURRENT_MART_TABLE,
    )


def _find_changed_versions(state: KeyedTable, batch: DataFrame) -> DataFrame:
    """Return records that are new or supersede stored ones, with the previous district as ``counted_before``.

    Only the ID, timestamp and counted district are read from the state. Full rows are read only to break timestamp ties.
    """
    if state.warehouse.is_new(state.layers_table):
        return batch.withColumn("counted_before", F.lit(None).cast("string"))

    updated_at = F.struct("updated_at")
    stored_df = _get_latest_values(
        state.rows_to_join(batch), F.struct(updated_at.alias("time"), "counted")
    )
    is_newer = F.col("stored").isNull() | (updated_at > F.col("stored.time"))
    is_tied = updated_at == F.col("stored.time")
    candidates_df, tied_id_range = materialize_with_metric(
        batch.join(stored_df, "poi_id", "left").filter(is_newer | is_tied),
        F.struct(
            *(agg_fn(F.when(is_tied, F.col("poi_id"))) for agg_fn in (F.min, F.max))
        ),
    )
    output_columns = [*batch.columns, F.col("stored.counted").alias("counted_before")]
    newer_df = candidates_df.filter(is_newer).select(*output_columns)
    if tied_id_range[0] is None:
        return newer_df

    tied_df = candidates_df.filter(is_tied).select(*output_columns)
    row_struct = F.struct(*batch.columns)
    in_range_df = state.warehouse.read(state.layers_table).filter(
        F.col("poi_id").between(*tied_id_range)
    )
    stored_tied_df = _get_latest_values(
        in_range_df.join(tied_df.select("poi_id"), "poi_id", "left_semi"), row_struct
    )
    return union_by_name(
        [
            newer_df,
            tied_df.join(stored_tied_df, "poi_id")
            .filter(row_struct > F.col("stored"))
            .drop("stored"),
        ]
    )


def _get_latest_values(layers: DataFrame, value: Column) -> DataFrame:
    """Return each ID's value from its latest layer as ``(poi_id, stored)``."""
    # IDs are unique within a layer, so map-side sorting and partial aggregation would not reduce the shuffle.
    return (
        layers.repartition("poi_id")
        .groupBy("poi_id")
        .agg(F.max_by(value, LAYER_COLUMN).alias("stored"))
    )


def _counted_district() -> Column:
    """Return the district a record counts toward, or null if it is not a named retail outlet."""
    return F.when(
        is_retail_row() & is_present("poi_name", "district"), F.col("district")
    )
