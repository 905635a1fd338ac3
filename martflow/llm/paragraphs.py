"""Exact and near-duplicate paragraph detection using MinHash LSH."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.batches import (
    Columns,
    passthrough_columns,
    flatten_bytes,
    flatten_values,
    to_list_column,
    map_batches,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from martflow.llm.bloom import BloomFilter
from martflow.llm.documents import (
    KEY,
    KEY_FIELDS,
    repartition_if_small,
    flatten_spans,
    extract_span_bytes,
    with_spans,
    deduplicate_by_key,
)
from martflow.llm.linking import (
    DIGEST,
    DIGEST_FIELDS,
    SET_FIELDS,
    bitmap_bit,
    bitmap_words,
    group_exact_duplicates,
    link_similar,
    with_representatives,
)
from martflow.llm.words import (
    SHINGLE_WORDS,
    ascii_lower,
    compute_digests,
    mix64,
    compute_shingle_sets,
    compute_shingles,
    split_lines,
    split_words,
)
from martflow.operators.joins import materialize_totals
from martflow.scratch import settle, materialize_with_metric, settled_step

_POSITION = [*KEY, "start", "stop"]


@dataclass(frozen=True)
class BandingConfig:
    """MinHash LSH settings for paragraph deduplication.

    Every line containing a word is a paragraph. Paragraphs match if their shingle similarity reaches ``percent``.
    Duplicates are removed only when a run of one or more totals ``min_words``, so a short, isolated boilerplate line is
    kept. ``recall`` is the collision probability of a pair exactly at the threshold; more similar pairs are missed far
    less often.
    """

    min_words: int = 25
    width: int = SHINGLE_WORDS
    percent: int = 80
    recall: float = 0.99
    max_hashes: int = 64

    def bands_and_rows(self) -> tuple[int, int]:
        """Maximize rows per band, to minimize false positives, while reaching ``recall`` within ``max_hashes``."""
        for rows in range(self.max_hashes, 0, -1):
            collision_prob = (self.percent / 100) ** rows
            bands = (
                1
                if collision_prob == 1
                else math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
            )
            if bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


@settled_step
def repeated_paragraphs(
    documents: DataFrame, banding: BandingConfig = BandingConfig()
) -> DataFrame:
    """Return ``(KEY, start, stop)`` byte ranges, including the line feed, of paragraphs in long enough duplicate runs.

    Every paragraph except the first in its connected component is a duplicate. Paragraphs with identical words collapse
    into one node. Nodes that collide in a band are linked only if their exact similarity reaches the threshold, so a
    collision alone never causes a removal.
    """
    paragraphs = settle(_compute_paragraph_signatures(documents, banding))
    candidate_bands = _find_candidate_bands(paragraphs)
    exact_groups = group_exact_duplicates(paragraphs, _POSITION)
    collisions = _find_band_collisions(
        settle(candidate_bands.join(exact_groups.table, DIGEST).select("node", "band"))
    )

    candidate_spans = exact_groups.table.join(collisions, "node", "left_semi").select(
        "first.*", "node"
    )
    shingle_sets = settle(
        _build_paragraph_sets(documents, candidate_spans, banding.width)
    )
    shingles = shingle_sets.select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    bits = shingles.select("node", "size", bitmap_bit("shingle"))
    signatures = bits.groupBy("node", "size").agg(
        F.array(*bitmap_words()).alias("bitmap")
    )
    entries = collisions.join(signatures, "node").withColumns(
        {"signed": F.col("size"), "rest": F.col("size")}
    )

    labels = link_similar(settle(entries), shingle_sets, banding.percent)
    labeled_groups = exact_groups.table.join(labels, "node", "left")
    duplicate_groups = labeled_groups.filter(
        (F.col("copies") > 1) | F.col("label").isNotNull()
    ).drop("label")
    clustered = with_representatives(
        paragraphs.drop("bands"),
        replace(exact_groups, table=duplicate_groups),
        labels,
        _POSITION,
    )
    return _keep_long_runs(
        clustered.filter(F.struct(*_POSITION) != F.col("leader")), banding.min_words
    )


def band_keys(
    hashes: np.ndarray, offsets: np.ndarray, bands: int, rows_per_band: int
) -> np.ndarray:
    """Compute one key per band of ``rows_per_band`` MinHash values for each non-empty row of shingle hashes."""
    hashes = hashes.astype(np.uint32)
    multipliers = (
        mix64(np.arange(bands * rows_per_band)).astype(np.uint32) | 1
    ).reshape(bands, rows_per_band)
    keys = np.tile(mix64(np.arange(bands)), (len(offsets) - 1, 1))
    for (band, _), multiplier in np.ndenumerate(multipliers):
        keys[:, band] = mix64(
            keys[:, band] ^ np.minimum.reduceat(hashes * multiplier, offsets[:-1])
        )
    return keys.view(np.int64)


def _compute_paragraph_signatures(
    documents: DataFrame, banding: BandingConfig
) -> DataFrame:
    bands, rows_per_band = banding.bands_and_rows()

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_bytes(batch["text"])
        words = split_words(ascii_lower(data), offsets)
        line_bounds = np.array(split_lines(data, offsets))
        word_bounds = np.searchsorted(words.starts, line_bounds)
        has_words = word_bounds[1] > word_bounds[0]
        (starts, stops), (word_starts, word_stops) = (
            line_bounds[:, has_words],
            word_bounds[:, has_words],
        )
        bounds = lengths_to_offsets(word_stops - word_starts)
        shingles, shingle_offsets = compute_shingles(
            words.hashes, bounds, banding.width
        )
        keys = band_keys(shingles, shingle_offsets, bands, rows_per_band)
        # If one extra shingle would break the threshold, a set can only match identical sets, so one band is enough.
        sizes = np.diff(shingle_offsets)
        n_bands = np.where(100 * sizes < banding.percent * (sizes + 1), 1, bands)
        rows = np.searchsorted(offsets, starts, "right") - 1
        return {
            **passthrough_columns(batch, KEY, rows),
            **compute_digests(words.hashes, bounds),
            "start": starts - offsets[rows],
            "stop": np.minimum(stops + 1, offsets[rows + 1]) - offsets[rows],
            "first_word": word_starts - words.bounds[rows],
            "n_words": word_stops - word_starts,
            "bands": to_list_column(
                keys[np.arange(bands) < n_bands[:, None]], lengths_to_offsets(n_bands)
            ),
        }

    schema = f"{KEY_FIELDS}, start int, stop int, first_word int, n_words int, {DIGEST_FIELDS}, bands array<long>"
    return map_batches(
        repartition_if_small(documents.select(*KEY, "text")), compute_signatures, schema
    )


@settled_step
def _find_candidate_bands(paragraphs: DataFrame) -> DataFrame:
    """Return ``(DIGEST, band)`` for bands shared by paragraphs with different words, plus Bloom false positives."""
    bands = paragraphs.select("digest_low", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(
        (F.min("digest_low") != F.max("digest_low")).alias("mixed")
    )
    shared_bands, n_shared_bands = materialize_with_metric(
        buckets.filter("mixed").select("band")
    )
    bloom_filter = BloomFilter.of(shared_bands, F.col("band"), n_shared_bands)

    def filter_bands(batch: pa.RecordBatch) -> Columns:
        keys, offsets = flatten_values(batch["bands"])
        matches = bloom_filter.passing(keys)
        return passthrough_columns(
            batch, DIGEST, offsets_to_row_indices(offsets)[matches]
        ) | {"band": keys[matches]}

    return map_batches(
        paragraphs.select(*DIGEST, "bands"), filter_bands, f"{DIGEST_FIELDS}, band long"
    ).distinct()


@settled_step
def _find_band_collisions(bands: DataFrame) -> DataFrame:
    """Return ``(node, tile)`` for nodes that collide in a band. Bands with the same set of nodes share a ``tile``."""
    buckets = bands.groupBy("band").agg(
        F.count(F.lit(1)).alias("nodes"), F.bit_xor(F.xxhash64("node")).alias("tile")
    )
    shared_buckets = materialize_totals(
        buckets.filter(F.col("nodes") > 1), ["band"], "nodes"
    )
    return shared_buckets.beside(bands, ["node"]).select("node", "tile").distinct()


def _build_paragraph_sets(
    documents: DataFrame, candidate_spans: DataFrame, width: int
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        rows, span = flatten_spans(batch)
        shingles, offsets = compute_shingle_sets(
            *extract_span_bytes(batch, rows, span), width
        )
        return {
            "node": span["node"],
            "size": np.diff(offsets),
            "shingles": to_list_column(shingles, offsets),
        }

    return map_batches(
        deduplicate_by_key(with_spans(documents, candidate_spans)).select(
            "text", "spans"
        ),
        shingle_batch,
        SET_FIELDS,
    )


def _keep_long_runs(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Keep duplicates in runs of at least ``min_words``. Only a non-duplicate word ends a run; blank lines do not."""
    duplicates = duplicates.select(*_POSITION, "first_word", "n_words").distinct()
    prior_duplicate_words = F.sum("n_words").over(
        Window.partitionBy(*KEY).orderBy("start")
    ) - F.col("n_words")
    runs = duplicates.withColumn(
        "own_before", F.col("first_word") - prior_duplicate_words
    )
    with_run_lengths = runs.withColumn(
        "run_words", F.sum("n_words").over(Window.partitionBy(*KEY, "own_before"))
    )
    return with_run_lengths.filter(F.col("run_words") >= min_words).select(*_POSITION)
