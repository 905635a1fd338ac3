"""Find candidate text spans for duplicate window detection, with no false negatives.

A window's anchor is the minimum hash of its shingles, i.e. its MinHash. Identical windows have identical anchors, and
adjacent windows usually share one, so a text splits into a small number of spans of windows with the same anchor
(winnowing; Schleimer, Wilkerson and Aiken, 2003). A span whose anchor occurs only once contains no duplicate window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.batches import (
    Columns,
    passthrough_columns,
    change_mask,
    flatten_bytes,
    map_batches,
)
from martflow.llm.documents import KEY, KEY_FIELDS, repartition_if_small
from martflow.llm.words import mix64, window_hashes
from martflow.operators.joins import materialize_totals
from martflow.scratch import settle, settled_step

# Longer anchors produce fewer false positives, while shorter ones produce fewer spans.
ANCHOR_FRACTION = 0.4

_BLOCK_WINDOWS = 2**15
_MAX_PERIODIC_WINDOWS = 128
_POSITION_BITS = np.uint64(2**24 - 1)
_BYTE_HASHES = mix64(np.arange(256))


@dataclass(frozen=True)
class AnchorSpans:
    """Ranges in a batch's flattened values, each covering consecutive windows of one row that share an anchor.

    ``recurs`` flags spans that contain their anchor more than once and so may have internal duplicates.
    """

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def find_stretches(values: np.ndarray, offsets: np.ndarray, width: int) -> AnchorSpans:
    """Group all sliding windows of ``width`` values (bytes or word hashes) into anchor spans."""
    blocks = [
        _find_block_spans(values, start, width)
        for start in range(0, len(values) - width + 1, _BLOCK_WINDOWS)
    ]
    if not blocks:
        return AnchorSpans(*np.zeros((5, 0), np.int64))
    raw_starts, anchors, recurs = map(np.concatenate, zip(*blocks))
    starts = np.sort(np.concatenate([raw_starts, offsets[offsets < len(values)]]))
    rows = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(values)) + width - 1, offsets[rows + 1]
    )
    valid_mask = stops - starts >= width
    raw_idx = np.searchsorted(raw_starts, starts[valid_mask], "right") - 1
    return AnchorSpans(
        rows[valid_mask],
        starts[valid_mask],
        stops[valid_mask],
        anchors[raw_idx].view(np.int64),
        recurs[raw_idx],
    )


def _find_block_spans(
    values: np.ndarray, start: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return span starts, anchors and recurrence flags for a block of windows sized to fit the CPU cache."""
    block = values[start : start + _BLOCK_WINDOWS + width - 1]
    anchor_width = max(round(ANCHOR_FRACTION * width), 1)
    hashes = window_hashes(
        _BYTE_HASHES.take(block) if block.dtype == np.uint8 else block, anchor_width
    )
    min_hashes = (hashes & ~_POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    while step := min(n_covered, width - anchor_width + 1 - n_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step
    run_starts = np.flatnonzero(change_mask(min_hashes))
    anchors = hashes[min_hashes[run_starts] & _POSITION_BITS]
    first_run_idx = np.flatnonzero(
        change_mask(anchors) | change_mask(run_starts // _MAX_PERIODIC_WINDOWS)
    )
    return (
        start + run_starts[first_run_idx],
        anchors[first_run_idx],
        np.diff(first_run_idx, append=len(run_starts)) > 1,
    )


@settled_step
def shared_stretches(
    documents: DataFrame,
    find: Callable[[np.ndarray, np.ndarray], AnchorSpans],
    max_per_task: int = 2**31,
) -> DataFrame:
    """Return the spans of keyed documents whose anchor occurs at least twice. Only numbers are shuffled, not text.

    ``find`` maps a batch's flattened text bytes to byte ranges. Output columns are ``KEY``, ``start``, ``stop``,
    ``anchor`` and ``n_tasks``: the number of tasks to split the anchor across so that none exceeds its target row
    count or ``max_per_task``.
    """

    def extract_spans(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_bytes(batch["text"])
        spans = find(data, offsets)
        return passthrough_columns(batch, KEY, spans.rows) | {
            "start": spans.starts - offsets[spans.rows],
            "stop": spans.stops - offsets[spans.rows],
            "anchor": spans.anchors,
            "weight": 1 + spans.recurs,
        }

    schema = f"{KEY_FIELDS}, start int, stop int, anchor long, weight int"
    spans_df = settle(
        map_batches(
            repartition_if_small(documents.select(*KEY, "text")), extract_spans, schema
        )
    )
    anchor_counts_df = spans_df.groupBy("anchor").agg(
        F.sum("weight").alias("sightings")
    )
    shared_anchors = materialize_totals(
        anchor_counts_df.filter(F.col("sightings") > 1), ["anchor"], "sightings"
    )
    n_tasks = F.ceil(
        F.col("sightings") / min(shared_anchors.rows_per_slice, max_per_task)
    )
    return shared_anchors.beside(spans_df, [*KEY, "start"]).select(
        *KEY, "start", "stop", "anchor", n_tasks.alias("n_tasks")
    )
