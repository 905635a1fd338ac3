"""Upserts into a merge-on-read table that exposes one row per key."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow import files
from martflow.functions.names import column, quoted
from martflow.operators.dispatch import Transform
from martflow.operators.sizing import fits_broadcast
from martflow.sources.warehouse import Warehouse

LAYER_COLUMN = "layer"
MIN_LAYERS_TO_COMPACT = 3


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table where each upsert writes only new and changed rows.

    Those rows form a new *layer*, a single partition of ``<name>__layers``, so every merge commits atomically. The view
    ``name`` returns each key's row from the latest layer that contains the key. Keys must not be null.

    ``combine`` reduces any mix of existing and incoming rows to one row per key. If it is idempotent, a merge is safe
    to retry or replay.

    If ``combine`` is ``greatest_per_key``, pass its ``by`` as ``ranked_by``. A key's rank then never decreases, so a
    merge only compares incoming rows with existing ones and does not need to re-aggregate the existing rows.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    combine: Transform
    ranked_by: Sequence[str] = ()

    @property
    def layers_table(self) -> str:
        """The name of the backing table that stores the layers."""
        return f"{self.name}__layers"

    def merge(self, incoming_df: DataFrame) -> DataFrame:
        """Upsert rows that have the table's columns, creating the table if needed, and return the updated table."""
        self.append(self._changes(incoming_df))
        self.compact()
        return self.read()

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later merges."""
        return self._current(min(self._layers(), default=0))

    def rows_to_join(self, incoming_df: DataFrame) -> DataFrame:
        """Return rows from all layers, including at least every row whose key is in ``incoming_df``.

        If the keys are small enough to broadcast, a semi join filters the rows before the shuffle. A larger key set
        could only filter after it, which the caller's join does anyway, so the extra scan of ``incoming_df`` is skipped.
        """
        layers_df = self.warehouse.read(self.layers_table)
        keys_df = incoming_df.select(*self.keys).distinct()
        return (
            layers_df.join(keys_df, list(self.keys), "left_semi")
            if fits_broadcast(keys_df)
            else layers_df
        )

    def append(self, changes_df: DataFrame) -> None:
        """Write ``changes_df``, which must have one row per key, as the latest layer. Empty input adds no layer."""
        is_new = self.warehouse.is_new(self.layers_table)
        self._write_layer(
            changes_df, 1 if is_new else max(self._layers(), default=0) + 1
        )
        if not self.warehouse.holds(self.name):
            query = self._newest_rows(
                self.layers_table, self.layers_table, changes_df.columns
            )
            self.warehouse.replace_view(self.name, query)

    def compact(self) -> None:
        """Compact the latest layers into one without changing the table's contents.

        Compaction extends to the oldest layer that is no larger than all newer layers combined. Layer sizes therefore
        decrease geometrically, which keeps both the layer count and write amplification logarithmic.
        """
        layers = self._layers()
        newer_bytes = 0
        layers_to_compact = []
        newest_first = sorted(layers, reverse=True)
        for count, layer_id in enumerate(newest_first, start=1):
            layer_bytes = files.get_size_bytes(self.warehouse.spark, layers[layer_id])
            layers_to_compact = (
                newest_first[:count]
                if layer_bytes <= newer_bytes
                else layers_to_compact
            )
            newer_bytes += layer_bytes
        if len(layers_to_compact) >= MIN_LAYERS_TO_COMPACT:
            self._write_layer(
                self._folded(layers_to_compact[-1]),
                layers_to_compact[0],
                layers_to_compact,
            )

    def _layers(self) -> dict[int, str]:
        return {
            int(value): folder
            for value, folder in self.warehouse.partitions(self.layers_table).items()
        }

    def _write_layer(
        self, df: DataFrame, layer_id: int, replaced_layers: Sequence[int] = ()
    ) -> None:
        layer_df = df.withColumn(LAYER_COLUMN, F.lit(layer_id)).sortWithinPartitions(
            LAYER_COLUMN, *self.keys
        )
        self.warehouse.replace_partitions(
            layer_df,
            self.layers_table,
            LAYER_COLUMN,
            covers=lambda value: int(value) in replaced_layers,
        )

    def _changes(self, incoming_df: DataFrame) -> DataFrame:
        if self.warehouse.is_new(self.layers_table):
            return self.combine(incoming_df)
        if self.ranked_by:
            return self._unbeaten(incoming_df)
        keys = list(self.keys)
        row_struct = F.struct(*map(column, incoming_df.columns))
        matched_df = self.warehouse.read(self.layers_table).join(
            incoming_df.select(*keys).distinct(), keys, "left_semi"
        )
        existing_df = matched_df.groupBy(*keys).agg(
            F.max_by(row_struct, LAYER_COLUMN).alias("_stored")
        )
        combined_df = self.combine(
            incoming_df.unionByName(existing_df.select("_stored.*"))
        )
        changes_df = combined_df.join(existing_df, keys, "left").filter(
            ~row_struct.eqNullSafe(F.col("_stored"))
        )
        return changes_df.select(*map(column, incoming_df.columns))

    def _unbeaten(self, incoming_df: DataFrame) -> DataFrame:
        """Return the top-ranked incoming row per key, if it outranks every existing row for that key."""
        existing_df = self.rows_to_join(incoming_df).select(
            *map(column, incoming_df.columns)
        )
        # Union with an empty DataFrame to widen narrower column types to the table's schema.
        candidates_df = self.combine(incoming_df.unionByName(existing_df.limit(0)))
        tie_breakers = [
            name
            for name in incoming_df.columns
            if name not in (*self.keys, *self.ranked_by)
        ]
        rank = F.struct(*map(column, (*self.ranked_by, *tie_breakers)))
        existing_ranks_df = existing_df.select(
            *(column(key).alias(f"_stored_{key}") for key in self.keys),
            rank.alias("_stored"),
        )
        key_conditions = [column(key) == column(f"_stored_{key}") for key in self.keys]
        return candidates_df.join(
            existing_ranks_df, [*key_conditions, rank <= F.col("_stored")], "left_anti"
        )

    def _current(self, base_layer: int) -> DataFrame:
        """Return the latest row per key from ``base_layer`` onward.

        The base layer is by far the largest and supersedes no rows, so it is not shuffled as long as the newer layers'
        keys can be broadcast.
        """
        layers_df = self.warehouse.read(self.layers_table).filter(
            F.col(LAYER_COLUMN) >= base_layer
        )
        query = self._newest_rows(
            "{rows}", "{newer}", layers_df.drop(LAYER_COLUMN).columns
        )
        return layers_df.sparkSession.sql(
            query,
            rows=layers_df,
            newer=layers_df.filter(F.col(LAYER_COLUMN) > base_layer),
        )

    def _folded(self, base_layer: int) -> DataFrame:
        """Return the same rows as ``_current``, partitioned by key, using one scan and one shuffle.

        As in ``_current``, rows with a null key are not deduplicated.
        """
        layers_df = (
            self.warehouse.read(self.layers_table)
            .filter(F.col(LAYER_COLUMN) >= base_layer)
            .hint("rebalance", *self.keys)
        )
        is_latest = (
            F.rank().over(Window.partitionBy(*self.keys).orderBy(F.desc(LAYER_COLUMN)))
            == 1
        )
        is_visible = reduce(
            operator.or_, (column(key).isNull() for key in self.keys), is_latest
        )
        return (
            layers_df.withColumn("_shown", is_visible)
            .filter("_shown")
            .drop("_shown", LAYER_COLUMN)
        )

    def _newest_rows(
        self, relation: str, newer_relation: str, columns: Sequence[str]
    ) -> str:
        key_condition = " AND ".join(
            f"own.{key} = newer.{key}" for key in map(quoted, self.keys)
        )
        return (
            f"SELECT {', '.join(map(quoted, columns))} FROM {relation} own "
            f"LEFT ANTI JOIN {newer_relation} newer ON {key_condition} AND newer.{LAYER_COLUMN} > own.{LAYER_COLUMN}"
        )
