"""Deduplication of paragraphs, and of long passages that do not align with paragraph boundaries."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.anchors import AnchorSpans, find_stretches, shared_stretches
from martflow.llm.batches import (
    Columns,
    passthrough_columns,
    to_list_column,
    map_batches,
    offsets_to_row_indices,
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
from martflow.llm.paragraphs import BandingConfig, repeated_paragraphs
from martflow.llm.words import ascii_lower, split_words, window_hashes, window_starts
from martflow.operators.joins import materialize_totals
from martflow.scratch import settle, settled_step

PASSAGE_WORDS = 50
# An anchor with more spans than this is salted across several tasks.
MAX_SLICE_SPANS = 128


def remove_repeated_text(
    docs: DataFrame,
    banding: BandingConfig = BandingConfig(),
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Deduplicate text and return ``(doc_id, text, n_bytes, n_removed, n_paragraph_bytes, n_passage_bytes)`` per row.

    Paragraphs similar to earlier ones are removed according to ``BandingConfig``. That misses passages quoted inside
    otherwise different paragraphs, so windows of ``passage_words`` words with colliding MinHashes are also compared,
    and exact word matches of an earlier window are removed. Both passes read the full input, since removals by one
    would break up the other's matches; bytes found by both count as paragraph bytes. Duplicates are detected within
    and across documents, ignoring ASCII case. For edge cases, see ``martflow.llm.documents``.
    """
    documents = to_keyed_documents(docs)
    paragraphs = repeated_paragraphs(documents, banding)
    spans = paragraphs.unionByName(repeated_passages(documents, passage_words))
    paragraph_bytes = paragraphs.groupBy(*KEY).agg(
        F.sum(F.col("stop") - F.col("start")).alias("n_paragraph_bytes")
    )
    docs_with_counts = documents.join(paragraph_bytes, KEY, "left").fillna(
        0, "n_paragraph_bytes"
    )
    return remove_spans(
        docs_with_counts, spans, "doc_id long, n_paragraph_bytes long"
    ).select(
        "doc_id",
        F.col("kept").cast("string").alias("text"),
        "n_bytes",
        "n_removed",
        "n_paragraph_bytes",
        (F.col("n_removed") - F.col("n_paragraph_bytes")).alias("n_passage_bytes"),
    )


@settled_step
def repeated_passages(documents: DataFrame, width: int) -> DataFrame:
    """Return ``(KEY, start, stop)`` byte ranges covering exactly the ``width``-word windows that also occur earlier.

    One row per window would be many times larger than the text. Windows are therefore shuffled as one array per span,
    exploded only in the task that compares their anchor's windows, and merged into ranges there. An anchor with many
    spans is salted into slices, and the first occurrences within each slice are compared again across slices.
    """
    packed = _pack_candidate_windows(documents, width)
    salted = packed.withColumn(
        "slice", F.pmod(F.xxhash64(*KEY, "stretch"), "n_tasks")
    ).repartition("anchor", "slice")
    span_columns = ["anchor", "slice", "n_tasks", *KEY, "stretch"]
    exploded = salted.select(
        *span_columns,
        F.posexplode(F.arrays_zip("window", "start", "stop")).alias("number", "found"),
    )
    is_first = (
        F.rank().over(
            Window.partitionBy("window", "anchor", "slice").orderBy(*KEY, "start")
        )
        == 1
    )
    windows = exploded.select(*span_columns, "number", "found.*").withColumn(
        "window", F.when(is_first, F.col("window"))
    )

    # Duplicates have a null hash, so they group together. Up to ``width`` consecutive windows overlap as one range.
    is_duplicate = F.col("window").isNull()
    candidates = windows.filter(is_duplicate | (F.col("n_tasks") > 1)).withColumn(
        "part", F.floor(F.col("number") / width)
    )
    ranges = candidates.groupBy(*span_columns, "part", "window").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    slice_results = settle(ranges.select(*KEY, "start", "stop", "anchor", "window"))
    return (
        slice_results.filter(is_duplicate)
        .select(*KEY, "start", "stop")
        .unionByName(_find_duplicate_windows(slice_results.filter(~is_duplicate)))
    )


def _pack_candidate_windows(documents: DataFrame, width: int) -> DataFrame:
    """Return one row per span that may contain a duplicate, with its window hashes and byte ranges as arrays."""

    def find_anchor_spans(data: np.ndarray, offsets: np.ndarray) -> AnchorSpans:
        words = split_words(ascii_lower(data), offsets)
        word_spans = find_stretches(words.hashes, words.bounds, width)
        return replace(
            word_spans,
            starts=words.starts[word_spans.starts],
            stops=words.stops[word_spans.stops - 1],
        )

    def hash_windows(batch: pa.RecordBatch) -> Columns:
        rows, span = flatten_spans(batch)
        data, offsets = extract_span_bytes(batch, rows, span)
        words = split_words(ascii_lower(data), offsets)
        start_indices, window_offsets = window_starts(words.bounds, width)
        span_indices = offsets_to_row_indices(window_offsets)
        shift = span["start"][span_indices] - offsets[span_indices]
        return passthrough_columns(batch, KEY, rows) | {
            "stretch": span["start"],
            "anchor": span["anchor"],
            "n_tasks": span["n_tasks"],
            "window": to_list_column(
                window_hashes(words.hashes, width)[start_indices].view(np.int64),
                window_offsets,
            ),
            "start": to_list_column(
                words.starts[start_indices] + shift, window_offsets
            ),
            "stop": to_list_column(
                words.stops[start_indices + width - 1] + shift, window_offsets
            ),
        }

    candidate_spans = shared_stretches(documents, find_anchor_spans, MAX_SLICE_SPANS)
    array_fields = "window array<long>, start array<int>, stop array<int>"
    schema = f"{KEY_FIELDS}, stretch int, anchor long, n_tasks long, {array_fields}"
    return map_batches(
        with_spans(documents.select(*KEY, "text"), candidate_spans),
        hash_windows,
        schema,
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return ``(KEY, start, stop)`` for windows that duplicate an earlier one. ``windows`` must be materialized."""
    position = F.struct(*KEY, "start")
    occurrences = windows.groupBy("anchor", "window").agg(
        F.min(position).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    duplicate_groups = materialize_totals(
        occurrences.filter(F.col("copies") > 1), ["anchor", "window"], "copies"
    )
    return (
        duplicate_groups.beside(windows, [*KEY, "start"])
        .filter(position != F.col("first"))
        .select(*KEY, "start", "stop")
    )
