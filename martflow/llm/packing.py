"""Sequence packing: concatenate document tokens and split them into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.batches import (
    Columns,
    to_binary_column,
    passthrough_columns,
    flatten_bytes,
    map_batches,
    map_tasks,
    lengths_to_offsets,
    concat_ranges,
)
from martflow.llm.documents import repartition_if_small
from martflow.llm.tokenizer import ID_TYPE, TokenizerFile, encodable_text
from martflow.scratch import settle

SEQUENCE_LENGTH = 2048


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack documents into sequences and return one row per document chunk. All sequences but the last are full.

    Each document is tokenized in full and followed by ``end_id``, so a null or empty text yields only that token. Every
    row is packed, including duplicates and regardless of its id. Other columns are ignored, and empty input yields no
    chunks. Documents are ordered by partition of ``docs`` and then by id, so reruns produce the same packing.

    The first pass tokenizes each partition, computes every document's offset within it, and materializes both, so
    executor loss cannot change them. Prefix sums of the partition totals, one value per task, convert those offsets to
    global ones, and the second pass splits documents at sequence boundaries. Tokens are never shuffled.

    Columns: ``doc_id``; ``start``, the chunk's token offset in the document; ``length``; ``doc_tokens``;
    ``sequence_id``; ``offset`` in that sequence; and ``ids``, as little-endian unsigned 32-bit integers.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    encoded = settle(_encode(docs, tokenizer, end_id))
    totals = dict(encoded.groupBy("part").agg(F.sum("doc_tokens")).collect())
    partition_offsets = lengths_to_offsets(
        np.array(
            [
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0) + 1)
            ]
        )
    )
    broadcast_offsets = docs.sparkSession.sparkContext.broadcast(partition_offsets)

    def split_into_chunks(batch: pa.RecordBatch) -> Columns:
        doc_starts = (
            broadcast_offsets.value[batch["part"].to_numpy()]
            + batch["part_offset"].to_numpy()
        )
        doc_stops = doc_starts + batch["doc_tokens"].to_numpy()
        start_sequence = doc_starts // length
        stop_sequence = (doc_stops - 1) // length + 1
        sequence_ids = concat_ranges(start_sequence, stop_sequence)
        rows = np.repeat(np.arange(batch.num_rows), stop_sequence - start_sequence)
        starts = np.maximum(sequence_ids * length, doc_starts[rows])
        stops = np.minimum((sequence_ids + 1) * length, doc_stops[rows])
        return passthrough_columns(batch, ["doc_id", "doc_tokens"], rows) | {
            "start": starts - doc_starts[rows],
            "length": stops - starts,
            "sequence_id": sequence_ids,
            "offset": starts % length,
            "ids": to_binary_column(
                flatten_bytes(batch["ids"])[0],
                lengths_to_offsets(stops - starts) * ID_TYPE.itemsize,
            ),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return map_batches(encoded, split_into_chunks, schema)


def assemble_sequences(
    chunks: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assemble the chunks from ``pack_documents`` into ``(sequence_id, n_tokens, boundaries, ids)`` rows.

    ``boundaries`` records each chunk's source document and position, for attention masks and position ids. A short
    sequence is padded to ``length``, unless its own length is a power of two.
    """
    boundary_columns = ["offset", "doc_id", "start", "length"]
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct(*boundary_columns, "ids"))).alias(
            "pieces"
        ),
    )
    n_pad_tokens = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(length - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), n_pad_tokens)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
            "boundaries"
        ),
        F.concat(
            F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)),
            padding,
        ).alias("ids"),
    )


def _encode(docs: DataFrame, tokenizer: TokenizerFile, end_id: int) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode, token_offset = None, 0
        for batch in batches:
            encode = encode or tokenizer.encoder()
            data, offsets = flatten_bytes(encode(batch["text"]))
            bounds = offsets // ID_TYPE.itemsize
            ids = np.insert(data.view(ID_TYPE), bounds[1:], end_id)
            bounds += np.arange(len(bounds))
            yield passthrough_columns(batch, ["doc_id", "part"]) | {
                "part_offset": token_offset + bounds[:-1],
                "doc_tokens": np.diff(bounds),
                "ids": to_binary_column(ids.view(np.uint8), bounds * ID_TYPE.itemsize),
            }
            token_offset += len(ids)

    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), encodable_text())
    ).sortWithinPartitions("doc_id", "text")
    schema = "doc_id long, part int, part_offset long, doc_tokens long, ids binary"
    return map_tasks(
        texts.withColumn("part", F.spark_partition_id()), encode_partition, schema
    )
