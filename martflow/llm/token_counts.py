"""Token counting with a cache that avoids re-encoding a text with the same tokenizer."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow import files
from martflow.llm.batches import Columns, flatten_bytes, map_tasks
from martflow.llm.documents import repartition_if_small
from martflow.llm.tokenizer import ID_TYPE, TokenizerFile, encodable_text
from martflow.operators.inline import inline_table
from martflow.operators.joins import salted_join, materialize_totals
from martflow.scratch import releasing_shuffles, settle, materialize_with_metric

_CACHE_FIELDS = "digest binary, n_tokens long"


@dataclass(frozen=True)
class CountCache:
    """Append-only cache of token counts, keyed by the text's SHA-256 and partitioned by tokenizer version."""

    spark: SparkSession
    folder: str

    def read(self, tokenizer: TokenizerFile) -> DataFrame:
        """Return ``(digest, n_tokens)``, deduplicated because concurrent runs may have written the same digest."""
        if not files.exists(self.spark, self.partition(tokenizer)):
            return inline_table(self.spark, [], _CACHE_FIELDS)
        cached_counts = self.spark.read.schema(_CACHE_FIELDS).parquet(
            self.partition(tokenizer)
        )
        return cached_counts.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    def append(self, tokenizer: TokenizerFile, counts: DataFrame) -> None:
        """Append counts to the cache. A partial write leaves only valid entries."""
        counts.write.mode("append").parquet(self.partition(tokenizer))

    def partition(self, tokenizer: TokenizerFile) -> str:
        """Return the partition path for this tokenizer version."""
        return f"{self.folder}/tokenizer={tokenizer.version}"


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache: CountCache
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, was_cached)`` for every row, including duplicates.

    Only ``doc_id`` and ``text`` are read. Normalisation (``encodable_text``) never changes a count, and a null text has
    0 tokens. Text digests are joined to the cache. For each cache miss, one document is encoded in full and its count
    is appended. Texts are shuffled only if there are misses, and then by id, so heavy duplication does not cause skew.
    """
    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), "text")
    ).select(
        "doc_id",
        F.xxhash64("doc_id").alias("holder"),
        F.unhex(F.sha2(encodable_text(), 256)).alias("digest"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        encodable_text(),
    )
    with releasing_shuffles(docs.sparkSession):
        doc_metadata = settle(texts.drop("text"))
        digest_stats = doc_metadata.groupBy("digest").agg(
            F.min("holder").alias("holder"), F.count(F.lit(1)).alias("copies")
        )
        digest_stats = materialize_totals(
            digest_stats.join(cache.read(tokenizer), "digest", "left"),
            ["digest"],
            "copies",
        )
        hits = digest_stats.table.filter(F.col("n_tokens").isNotNull()).select(
            "digest", "n_tokens"
        )
        misses, n_misses = materialize_with_metric(
            digest_stats.table.filter(F.isnull("n_tokens")).select("holder", "digest")
        )
        counts = hits.withColumn("was_cached", F.lit(True))
        if n_misses:
            new_counts = settle(_encode_cache_misses(texts, misses, tokenizer))
            cache.append(tokenizer, new_counts.hint("rebalance"))
            counts = counts.unionByName(
                new_counts.withColumn("was_cached", F.lit(False))
            )
    doc_counts = salted_join(
        doc_metadata, counts, ["digest"], ["holder"], hot=digest_stats.hot
    )
    return doc_counts.select("doc_id", "n_bytes", "n_tokens", "was_cached")


def _encode_cache_misses(
    texts: DataFrame, misses: DataFrame, tokenizer: TokenizerFile
) -> DataFrame:
    def count_partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = None
        for batch in batches:
            encode = encode or tokenizer.encoder()
            _, offsets = flatten_bytes(encode(batch["text"]))
            yield {
                "digest": batch["digest"],
                "n_tokens": np.diff(offsets) // ID_TYPE.itemsize,
            }

    uncached_texts = texts.join(misses, ["holder", "digest"], "left_semi")
    row_number = F.row_number().over(
        Window.partitionBy("holder", "digest").orderBy("holder")
    )
    deduplicated = uncached_texts.withColumn("repeat", row_number).filter(
        F.col("repeat") == 1
    )
    return map_tasks(
        deduplicated.select("digest", "text"), count_partition_tokens, _CACHE_FIELDS
    )
