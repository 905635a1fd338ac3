"""Exact substring deduplication of a corpus using sharded suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.anchors import find_stretches, shared_stretches
from martflow.llm.batches import (
    Columns,
    to_binary_column,
    passthrough_columns,
    flatten_bytes,
    map_batches,
    map_tasks,
    find_runs,
)
from martflow.llm.documents import (
    KEY,
    KEY_FIELDS,
    remove_spans,
    flatten_spans,
    to_keyed_documents,
    extract_span_bytes,
    with_spans,
)
from martflow.llm.suffix_sort import sort_suffixes
from martflow.scratch import settle, settled_step

REPEAT_BYTES = 100
# Bounds the memory of one suffix array, since each stretch has at most about a hundred suffixes.
MAX_SHARD_STRETCHES = 2**14


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that has an earlier occurrence.

    An earlier occurrence starts in a previous document or at a lower offset in the same one. Occurrences may overlap,
    never cross a document boundary, and are all detected in the original input. See ``martflow.llm.documents`` for how
    irregular rows are handled.

    Returns ``doc_id``, the columns of ``remove_spans``, and ``text`` for every row. ``text`` is the decoded ``kept``
    bytes, with U+FFFD wherever a removed span split a character.
    """
    documents = to_keyed_documents(docs)
    deduplicated = remove_spans(documents, repeated_spans(documents, length))
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


@settled_step
def repeated_spans(documents: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Return ``(KEY, start, stop)`` byte ranges that cover exactly the duplicate substrings in keyed documents.

    Suffixes with the same first ``length`` bytes share an anchor, so a separate suffix array is built for each shard of
    anchors. A hot anchor with too many stretches is salted across several shards. The first occurrences in those shards
    are then resharded by content hash and sorted again, with at most one copy of a substring from each original shard.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    stretches = shared_stretches(
        documents, partial(find_stretches, width=length), MAX_SHARD_STRETCHES
    )
    shard = F.xxhash64("anchor", F.pmod(F.xxhash64(*KEY, "start"), "n_tasks"))
    sharded_spans = stretches.select(
        *KEY,
        "start",
        "stop",
        shard.alias("shard"),
        (F.col("n_tasks") > 1).alias("is_split"),
    )
    first_pass = settle(
        _find_shard_repeats(_extract_segments(documents, sharded_spans), length)
    )

    unresolved_runs = first_pass.filter(F.col("bytes").isNotNull())
    substrings = unresolved_runs.select(
        "*", F.explode(F.sequence("start", F.col("stop") - length)).alias("at")
    ).select(
        *KEY,
        F.col("at").alias("start"),
        F.substring("bytes", F.col("at") - F.col("start") + 1, length).alias("bytes"),
        F.lit(False).alias("is_split"),
    )
    second_pass = _find_shard_repeats(
        substrings.withColumn("shard", F.xxhash64("bytes")), length
    )
    return (
        first_pass.unionByName(second_pass)
        .filter(F.col("bytes").isNull())
        .select(*KEY, "start", "stop")
    )


def _extract_segments(documents: DataFrame, sharded_spans: DataFrame) -> DataFrame:
    def extract_batch(batch: pa.RecordBatch) -> Columns:
        rows, span = flatten_spans(batch)
        return (
            passthrough_columns(batch, KEY, rows)
            | span
            | {"bytes": to_binary_column(*extract_span_bytes(batch, rows, span))}
        )

    schema = f"{KEY_FIELDS}, start int, bytes binary, is_split boolean, shard long"
    return map_batches(
        with_spans(documents.select(*KEY, "text"), sharded_spans), extract_batch, schema
    )


def _find_shard_repeats(segments: DataFrame, length: int) -> DataFrame:
    """Return runs of duplicate substrings, plus unresolved runs (``bytes`` set) that need a check across shards."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _rebatch_by_shard(batches):
            yield from _find_block_repeats(block, length)

    sharded = segments.repartition("shard").sortWithinPartitions("shard")
    return map_tasks(
        sharded, process_partition, f"{KEY_FIELDS}, start int, stop int, bytes binary"
    )


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by shard so that no shard spans multiple batches."""
    buffered = []
    for batch in batches:
        shards = batch["shard"].to_numpy()
        last_shard_start = int(np.searchsorted(shards, shards[-1]))
        if last_shard_start:
            yield pa.concat_batches([*buffered, batch.slice(0, last_shard_start)])
            buffered = []
        buffered.append(batch.slice(last_shard_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _find_block_repeats(block: pa.RecordBatch, length: int) -> Iterator[Columns]:
    data, offsets = flatten_bytes(block["bytes"])
    segment_starts = block["start"].to_numpy()
    _, document_ranks = np.unique(
        np.column_stack([block[name] for name in KEY]), axis=0, return_inverse=True
    )

    suffixes = sort_suffixes(data, offsets, length)
    position_keys = ((document_ranks.ravel() << 32) + segment_starts)[
        suffixes.rows
    ] + suffixes.starts
    is_group_start = suffixes.common_prefixes < length
    is_duplicate = (
        position_keys
        > np.minimum.reduceat(position_keys, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )
    is_unresolved = ~is_duplicate & block["is_split"].to_numpy(False)[suffixes.rows]

    for suffix_mask, include_bytes in ((is_duplicate, False), (is_unresolved, True)):
        start_mask = np.zeros(len(data), bool)
        start_mask[
            offsets[suffixes.rows[suffix_mask]] + suffixes.starts[suffix_mask]
        ] = True
        starts, stops = find_runs(start_mask)
        rows, stops = np.searchsorted(offsets, starts, "right") - 1, stops + length - 1
        shift = segment_starts[rows] - offsets[rows]
        content = [
            data[start:stop].tobytes() if include_bytes else None
            for start, stop in zip(starts, stops)
        ]
        yield passthrough_columns(block, KEY, rows) | {
            "start": starts + shift,
            "stop": stops + shift,
            "bytes": content,
        }
