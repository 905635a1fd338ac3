"""Document keys, and helpers for joining results back to their source rows.

Operators read the columns ``doc_id`` (an integer) and ``text``, and handle edge cases the same way:

* Null text is treated as empty. Text is never truncated.
* Documents are ordered by id, nulls last. Different texts with the same id are ordered by hash.
* Rows with the same id and text count as one document. Reports repeat its result for each duplicate row.
* Other columns are ignored, regardless of name. Filters pass them through unchanged, and reports omit them.
* Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.batches import (
    Columns,
    to_binary_column,
    passthrough_columns,
    count_by_row,
    ranges_to_mask,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from martflow.llm.bloom import MAX_BITS, BloomFilter
from martflow.operators.sizing import spread_if_small

# Composite key that identifies and orders documents. Neither column is ever null.
KEY = ["place", "variant"]
KEY_FIELDS = "place long, variant long"

# Text processing is CPU-intensive, so even this little input justifies its own core.
_MIN_BYTES_PER_CORE = 4 * 2**20


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input files are too small to produce enough splits."""
    return spread_if_small(df, _MIN_BYTES_PER_CORE)


def text_or_empty(name: str = "text") -> Column:
    """Cast the column to string and replace nulls with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def key_columns() -> list[Column]:
    """Return the column expressions that compute ``KEY`` from ``doc_id`` and ``text``."""
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return [
        sort_key.alias("place"),
        F.xxhash64(F.col("doc_id").isNull(), text_or_empty()).alias("variant"),
    ]


def to_keyed_documents(docs: DataFrame) -> DataFrame:
    """Select ``KEY``, ``doc_id`` and ``text`` for each row."""
    return docs.select(*key_columns(), F.col("doc_id").cast("long"), text_or_empty())


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``KEY`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def prefilter_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return ``KEY`` and ``text`` of the keyed documents in ``keys_df``, plus a few Bloom filter false positives.

    A subsequent join on the key then shuffles only those texts. ``keys_df`` should already be materialized. If it has
    too many keys for the filter to be effective, all documents are returned.
    """
    texts = documents.select(*KEY, "text")
    key_hash = F.xxhash64(*KEY)
    n_keys = keys_df.count()
    if n_keys > MAX_BITS // 4:
        return texts
    key_filter = BloomFilter.of(keys_df, key_hash, n_keys)

    def apply_filter(batch: pa.RecordBatch) -> Columns:
        return passthrough_columns(
            batch, [*KEY, "text"], key_filter.passing(batch["hashed"].to_numpy())
        )

    return map_batches(
        texts.withColumn("hashed", key_hash), apply_filter, f"{KEY_FIELDS}, text string"
    )


def deduplicate_by_key(documents: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Keep one row per ``KEY``. This needs no extra shuffle directly after a join on that key."""
    row_number = F.row_number().over(
        Window.partitionBy(*KEY).orderBy(*KEY, *tie_breakers)
    )
    return (
        documents.withColumn("repeat", row_number)
        .filter(F.col("repeat") == 1)
        .drop("repeat")
    )


def with_spans(documents: DataFrame, spans: DataFrame, how: str = "inner") -> DataFrame:
    """Join each keyed document to its spans, collected into an array column.

    ``spans`` has ``KEY``, a byte range from ``start`` to ``stop``, and any extra columns. A document has no more spans
    than bytes, so the array size is bounded by the document size.
    """
    span = F.struct(*(name for name in spans.columns if name not in KEY))
    return documents.join(
        spans.groupBy(*KEY).agg(F.collect_set(span).alias("spans")), KEY, how
    )


def flatten_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten a batch of ``with_spans`` output into each span's row index and one array per span field."""
    spans = batch["spans"].flatten()
    fields = {
        field.name: values.to_numpy(False)
        for field, values in zip(spans.type, spans.flatten())
    }
    return (
        offsets_to_row_indices(
            lengths_to_offsets(batch["spans"].value_lengths().fill_null(0).to_numpy())
        ),
        fields,
    )


def extract_span_bytes(
    batch: pa.RecordBatch, rows: np.ndarray, span: dict[str, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of the spans from ``flatten_spans``."""
    data, offsets = flatten_bytes(batch["text"])
    view = memoryview(data)
    bounds = ((offsets[rows] + span[field]).tolist() for field in ("start", "stop"))
    joined = b"".join(view[start:stop] for start, stop in zip(*bounds))
    return np.frombuffer(joined, np.uint8), lengths_to_offsets(
        span["stop"] - span["start"]
    )


def remove_spans(
    documents: DataFrame, spans: DataFrame, passthrough_schema: str = "doc_id long"
) -> DataFrame:
    """Remove the byte ranges in ``spans``, which may overlap, from keyed documents.

    Returns the columns in the DDL ``passthrough_schema``, plus ``n_bytes``, ``n_removed``, ``n_spans`` (the number of
    ranges after merging overlapping and adjacent ones), ``removed`` (those ranges) and ``kept`` (the remaining bytes).
    """
    column_names = [field.split()[0] for field in passthrough_schema.split(",")]

    def remove_from_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_bytes(batch["text"])
        rows, span = flatten_spans(batch)
        removed = ranges_to_mask(
            offsets[rows] + span["start"], offsets[rows] + span["stop"], len(data)
        )
        continues_run = np.zeros(len(data) + 1, bool)
        continues_run[1:-1] = removed[1:] & removed[:-1]
        continues_run[offsets] = False
        starts = np.flatnonzero(removed & ~continues_run[:-1])
        stops = np.flatnonzero(removed & ~continues_run[1:]) + 1
        run_offsets = np.searchsorted(starts, offsets)
        n_removed = count_by_row(removed, offsets)
        doc_starts = offsets[offsets_to_row_indices(run_offsets)]
        runs = pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "stop"]
        )
        return passthrough_columns(batch, column_names) | {
            "n_bytes": np.diff(offsets),
            "n_removed": n_removed,
            "n_spans": np.diff(run_offsets),
            "removed": pa.ListArray.from_arrays(run_offsets, runs),
            "kept": to_binary_column(
                data[~removed], offsets - lengths_to_offsets(n_removed)
            ),
        }

    return map_batches(
        with_spans(documents, spans.select(*KEY, "start", "stop"), "left").select(
            *column_names, "text", "spans"
        ),
        remove_from_batch,
        f"{passthrough_schema}, n_bytes long, n_removed long, n_spans long, "
        "removed array<struct<start: long, stop: long>>, kept binary",
    )
