"""Clustering of sets by a Jaccard similarity threshold, using precomputed candidate buckets (*tiles*).

Each set is a graph *node*, and any two sets that meet the threshold must share a tile. An *entry* assigns a node to a
tile and holds the statistics needed to prune candidate pairs without reading the sets:

* ``size``: the number of elements in the set.
* ``bitmap``: a hashed signature covering at least every element that also occurs in another node.
* ``signed``: the number of elements hashed into ``bitmap``.
* ``rest``: an upper bound on the overlap with any node that shares no earlier tile with this one.

A large cluster of near-duplicates has quadratically many edges, but connected components need only one per node. Nodes
are therefore compared with one *hub* node per tile first, and only the unresolved pairs are then compared in blocks.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.batches import (
    Columns,
    passthrough_columns,
    flatten_values,
    map_batches,
)
from martflow.operators.components import connected_components
from martflow.operators.joins import (
    MaterializedTotals,
    find_hot_keys,
    salted_join,
    materialize_totals,
)
from martflow.scratch import settle, materialize_with_metric

DIGEST = ["digest_high", "digest_low"]
DIGEST_FIELDS = "digest_high long, digest_low long"
SET_FIELDS = "node long, size int, shingles array<long>"

BITMAP_WORDS = 16
BLOCK_ENTRIES = 512
# Repeat the hub pass while unresolved pairs per entry exceed this limit and the previous pass resolved at least 25%.
OPEN_PAIRS_PER_ENTRY = BLOCK_ENTRIES

_ENTRY = ["node", "label", "size", "signed", "rest", "bitmap"]


def group_exact_duplicates(
    rows: DataFrame, order_columns: Sequence[str], *shared_columns: str
) -> MaterializedTotals:
    """Group rows into one ``node`` per digest, with the minimum of ``order_columns`` as ``first``.

    ``shared_columns`` are carried through and must be constant within each group.
    """
    exact_groups = rows.groupBy(*DIGEST).agg(
        F.min(F.struct(*order_columns)).alias("first"),
        F.count(F.lit(1)).alias("copies"),
        *(F.any_value(name).alias(name) for name in shared_columns),
    )
    return materialize_totals(
        exact_groups.withColumn("node", F.monotonically_increasing_id()),
        DIGEST,
        "copies",
    )


def with_representatives(
    rows: DataFrame,
    exact_groups: MaterializedTotals,
    labels: DataFrame,
    order_columns: Sequence[str],
) -> DataFrame:
    """Add ``leader``: the minimum of ``order_columns`` over each row's exact duplicates and connected component."""
    members = exact_groups.table.select(*DIGEST, "node", "first").join(
        labels, "node", "left"
    )
    members = settle(members.withColumn("label", F.coalesce("label", "node")))
    components = members.groupBy("label").agg(
        F.min("first").alias("leader"), F.count(F.lit(1)).alias("nodes")
    )
    representatives = (
        materialize_totals(components, ["label"], "nodes")
        .beside(members, ["node"])
        .select(*DIGEST, "leader")
    )
    return salted_join(
        rows, representatives, DIGEST, order_columns, hot=exact_groups.hot
    )


def bitmap_bit(hash_column: str) -> Column:
    """Return the index of the bit that an element (a 64-bit hash) toggles in its set's bitmap."""
    return F.pmod(hash_column, 64 * BITMAP_WORDS).cast("int").alias("bit")


def bitmap_words() -> list[Column]:
    """Return one XOR aggregate per bitmap word, computed over the ``bitmap_bit`` of a set's elements.

    Shared elements cancel out, so the Hamming distance between two bitmaps is a lower bound on the size of the sets'
    symmetric difference.
    """
    return [
        F.expr(f"bit_xor(if(bit div 64 = {word}, 1L << (bit % 64), 0L))")
        for word in range(BITMAP_WORDS)
    ]


def link_similar(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return ``(node, label)`` for every node in ``sets``, where ``label`` identifies its connected component.

    Two nodes are linked if they share a tile and ``100 * intersection >= percent * union``. ``sets`` must already be
    materialized.
    """
    entries = entries.withColumn("label", F.col("node"))
    labels = sets.select("node", F.col("node").alias("label"))
    prev_unresolved = 0
    for attempt in itertools.count():
        tiles = _find_unresolved_tiles(entries)
        centrality = F.sum("members").over(Window.partitionBy("node"))
        can_match = (100 + percent) * F.col("rest").cast("long") >= percent * (
            F.col("size") + F.col("least_size")
        )
        entries, (n_entries, n_unresolved) = materialize_with_metric(
            tiles.beside(entries, ["node"])
            .filter(can_match)
            .withColumn("centrality", centrality),
            F.struct(F.count(F.lit(1)), F.sum(F.col("outsiders").cast("double"))),
        )
        if not n_entries:
            break
        within_limit = n_unresolved <= OPEN_PAIRS_PER_ENTRY * n_entries
        stalled = n_unresolved > 0.75 * prev_unresolved
        is_last = attempt > 0 and (within_limit or stalled)
        pairs = (
            _build_remaining_pairs(entries, percent)
            if is_last
            else _build_hub_pairs(entries, tiles, attempt, percent)
        )
        pairs, n_pairs = materialize_with_metric(pairs)
        entries = entries.select("tile", *_ENTRY)
        if n_pairs:
            components = settle(connected_components(_verified(pairs, sets, percent)))
            labels = _relabel(labels, components)
            entries = entries if is_last else _relabel(entries, components)
        if is_last:
            break
        prev_unresolved = n_unresolved
    return labels


def _find_unresolved_tiles(entries: DataFrame) -> MaterializedTotals:
    """Return statistics for the tiles that contain more than one label.

    ``members`` is the entry count, ``major`` the most frequent label, and ``outsiders`` the number of entries with
    any other label.
    """
    label_stats = entries.groupBy("tile", "label").agg(
        F.count(F.lit(1)).alias("count"), F.min("size").alias("size")
    )
    tiles = label_stats.groupBy("tile").agg(
        F.min("size").cast("long").alias("least_size"),
        F.sum("count").alias("members"),
        F.max_by("label", "count").alias("major"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return materialize_totals(tiles.filter(F.col("outsiders") > 0), ["tile"], "members")


def _suffixed_entry_columns(name: str) -> list[Column]:
    return [F.col(column).alias(f"{column}_{name}") for column in _ENTRY]


def _is_candidate_pair(percent: int) -> Column:
    """Check that entries ``a`` and ``b`` have different labels and their overlap upper bounds meet the threshold."""
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(bitmap_a[{word}] ^ bitmap_b[{word}])"
            for word in range(BITMAP_WORDS)
        )
    )
    threshold = percent * (F.col("size_a").cast("long") + F.col("size_b"))
    return (
        (F.col("label_a") != F.col("label_b"))
        & ((100 + percent) * F.least("rest_a", "rest_b").cast("long") >= threshold)
        & (
            (100 + percent)
            * (F.col("signed_a").cast("long") + F.col("signed_b") - hamming_distance)
            >= 2 * threshold
        )
    )


def _build_hub_pairs(
    entries: DataFrame, tiles: MaterializedTotals, attempt: int, percent: int
) -> DataFrame:
    """Pair each node with its highest-scoring candidate hub.

    The first attempt uses each tile's most central node as its hub. Later attempts use a random node that does not
    have the tile's most frequent label.
    """
    score = F.xxhash64(F.lit(attempt), "node") if attempt else F.col("centrality")
    eligible = entries.filter(F.col("label") != F.col("major")) if attempt else entries
    hub = F.struct(
        score.alias("merit"),
        (-F.col("node")).alias("seniority"),
        *_suffixed_entry_columns("b"),
    )
    hubs = eligible.groupBy("tile").agg(F.max(hub).alias("hub")).select("tile", "hub.*")
    pairs = salted_join(
        entries.select("tile", *_suffixed_entry_columns("a")),
        hubs,
        ["tile"],
        ["node_a"],
        hot=tiles.hot,
    )
    best_hub = F.max(F.struct("merit", "seniority", "node_b", "label_b")).alias("hub")
    best_pairs = (
        pairs.filter(_is_candidate_pair(percent))
        .groupBy("node_a", "label_a")
        .agg(best_hub)
    )
    return best_pairs.select("node_a", "label_a", "hub.node_b", "hub.label_b")


def _build_remaining_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Return all remaining candidate pairs.

    Within each tile, entries without the most frequent label are cross-joined with all members. The join is split
    into block pairs so that a large tile can be spread across tasks.
    """

    def count_blocks(count_column: str) -> Column:
        return F.ceil(F.col(count_column) / BLOCK_ENTRIES)

    def assign_block(count_column: str) -> Column:
        return F.pmod(F.xxhash64("node"), count_blocks(count_column))

    def explode_blocks(count_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), count_blocks(count_column) - 1))

    has_major_label = F.col("label") == F.col("major")
    minority_entries = entries.filter(~has_major_label).select(
        "tile",
        assign_block("outsiders").alias("down"),
        explode_blocks("members").alias("across"),
        *_suffixed_entry_columns("a"),
    )
    all_entries = entries.select(
        "tile",
        explode_blocks("outsiders").alias("down"),
        assign_block("members").alias("across"),
        has_major_label.alias("is_major"),
        *_suffixed_entry_columns("b"),
    )
    pairs = minority_entries.join(all_entries, ["tile", "down", "across"])
    is_canonical_order = F.col("is_major") | (F.col("node_a") < F.col("node_b"))
    return (
        pairs.filter(is_canonical_order & _is_candidate_pair(percent))
        .select("node_a", "label_a", "node_b", "label_b")
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return label edges ``(a, b)`` for pairs whose exact similarity meets the threshold. Each set must be sorted."""

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        sets_a, sets_b = (
            np.split(*flatten_values(batch[name]))[1:-1] for name in ("set_a", "set_b")
        )
        is_match = []
        for set_a, set_b in zip(sets_a, sets_b):
            overlap = np.count_nonzero(
                set_b.take(np.searchsorted(set_b, set_a), mode="clip") == set_a
            )
            is_match.append(
                100 * overlap >= percent * (len(set_a) + len(set_b) - overlap)
            )
        return passthrough_columns(batch, ["a", "b"], np.flatnonzero(is_match))

    candidate_nodes = settle(
        pairs.select(F.explode(F.array("node_a", "node_b")).alias("node")).distinct()
    )
    sets = settle(sets.join(candidate_nodes, "node", "left_semi"))
    joined = pairs.withColumnsRenamed({"label_a": "a", "label_b": "b"})
    for side, other_side in (("a", "b"), ("b", "a")):
        side_sets = sets.select(
            F.col("node").alias(f"node_{side}"), F.col("shingles").alias(f"set_{side}")
        )
        joined = salted_join(
            joined,
            side_sets,
            [f"node_{side}"],
            [f"node_{other_side}"],
            hot=find_hot_keys(pairs, [f"node_{side}"]),
        )
    return map_batches(
        joined.select("a", "b", "set_a", "set_b"), verify_batch, "a long, b long"
    )


def _relabel(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = salted_join(
        rows, components.withColumnRenamed("node", "label"), ["label"], ["node"], "left"
    )
    return joined.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )
