"""Connected components of a graph whose nodes are 64-bit ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.joins import MaterializedTotals, salted_join, materialize_totals
from martflow.scratch import settle, materialize_with_metric


def link_members(df: DataFrame, group_keys: Sequence[str], node_col: str) -> DataFrame:
    """Return edges ``(a, b)`` connecting each group as a star around its smallest node, avoiding all-pairs edges."""
    hubs = (
        df.groupBy(*group_keys)
        .agg(F.min(node_col).alias("a"), F.max(node_col).alias("_last"))
        .filter(F.col("a") != F.col("_last"))
        .drop("_last")
    )
    star_edges = salted_join(
        df.select(*group_keys, node_col), hubs, group_keys, spread_by=[node_col]
    )
    return star_edges.select("a", F.col(node_col).alias("b")).filter(
        F.col("a") != F.col("b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the edges ``(a, b)``. The component id is an arbitrary member.

    Each pass merges every node into the neighbour with the smallest hash until no edges remain. This shrinks any graph
    by a constant factor on average (randomised contraction; Bögeholz, Brand and Todor, 2020), so the number of passes
    grows with the logarithm of a component's size rather than with its diameter. Each pass is materialized to shared
    storage.
    """
    edges, has_edges = settle(edges.distinct()), True
    merges = []
    while has_edges:
        merges.append(
            materialize_totals(
                _find_merge_targets(edges, passes_done=len(merges)), ["node"], "degree"
            )
        )
        edges, has_edges = materialize_with_metric(_contract_edges(edges, merges[-1]))

    labels = merges.pop().table.select("node", F.col("target").alias("component"))
    for merge in reversed(merges):
        # Reuse the degree-based hot keys, since only a high-degree node can be the target of many others.
        target_labels = labels.withColumnRenamed("node", "target")
        labelled = salted_join(
            merge.table, target_labels, ["target"], ["node"], "left", merge.hot
        )
        labels = labelled.select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return labels


def _find_merge_targets(edges: DataFrame, passes_done: int) -> DataFrame:
    """Return each node's degree and merge target, the node with the lowest rank among itself and its neighbours.

    Each ranking is used for two passes, which is enough to contract any star. The first ranking uses ids rather than
    hashes, so the stars built by ``link_members`` contract in a single pass.
    """
    rank_seed = passes_done // 2
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    rank_a, rank_b = (
        F.xxhash64(F.lit(rank_seed), endpoint) if rank_seed else F.col(endpoint)
        for endpoint in ("a", "b")
    )
    min_rank_endpoint = F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b"))
    target = F.min_by(min_rank_endpoint, F.least(rank_a, rank_b))
    return endpoints.groupBy("node").agg(
        target.alias("target"), F.count(F.lit(1)).alias("degree")
    )


def _contract_edges(edges: DataFrame, merge: MaterializedTotals) -> DataFrame:
    """Map each endpoint to its merge target, then drop self-loops and duplicate edges."""
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        targets = merge.table.select(F.col("node").alias(endpoint), "target")
        joined = salted_join(
            edges, targets, [endpoint], [other_endpoint], hot=merge.hot
        )
        edges = joined.select(F.col("target").alias(endpoint), other_endpoint)
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
