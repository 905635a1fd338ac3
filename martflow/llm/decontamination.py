"""Detect exact and edited copies of benchmark items in training data, using n-gram seed joins and local alignment."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.batches import (
    Columns,
    passthrough_columns,
    change_mask,
    flatten_bytes,
    flatten_values,
    to_list_column,
    map_batches,
    map_tasks,
    lengths_to_offsets,
    concat_ranges,
)
from martflow.llm.bloom import BloomFilter
from martflow.llm.documents import (
    KEY,
    KEY_FIELDS,
    repartition_if_small,
    key_columns,
    to_keyed_documents,
    to_keyed_rows,
    text_or_empty,
)
from martflow.llm.words import Words, mix64, split_words, window_hashes, window_starts
from martflow.operators.joins import salted_join, materialize_totals
from martflow.scratch import settle, materialize_with_metric, settled_step
from martflow.session import parallelism

MATCH, MISMATCH, GAP = 2, -1, -1

# Number of hash buckets for word counts. This is accurate enough to distinguish common words from rare ones.
WORD_SLOTS = 2**16
# Smoothing term added to the total word count, so a few occurrences in a small corpus don't make a word common.
_PRIOR_WORDS = 100_000


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for seed selection and matching.

    An n-gram of ``seed_words`` words is a seed if its probability under the corpus's unigram frequencies is at most
    ``max_seed_chance``, regardless of how many items contain it. Leakage inflates an n-gram's frequency but barely
    affects that of its words, so heavily copied items remain detectable. The least probable 25% of an item's n-grams
    are always seeds, as are the 25% shared with the fewest other items.

    A passage matches if it reaches ``min_share`` of the item's maximum score, or the score of ``enough_words`` matching
    words. Matches shorter than ``least_words`` count only if they cover the whole item.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-7
    min_share: float = 0.5
    enough_words: int = 13
    least_words: int = 8

    def needed_score(self, item_length: int) -> int:
        """Return the minimum alignment score needed to match an item of ``item_length`` words."""
        required_words = max(
            self.min_share * item_length, min(item_length, self.least_words)
        )
        return math.ceil(MATCH * min(required_words, self.enough_words))


@settled_step
def find_copies(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best match for each benchmark item ``(item_id, text)`` in each document that contains it.

    Matching ignores case and punctuation. The corpus is never shuffled, but is scanned twice: once to count words and
    once to extract passages around candidate seeds. The passages are joined to the items on seed and then aligned.
    Items shorter than a seed, including those with null text, never match. Duplicate items count once.

    Columns: ``KEY``, ``item_id``, ``score``, ``similarity`` (1 for an exact match of the whole item), ``start_word``,
    ``stop_word``.
    """
    texts = repartition_if_small(
        docs.select(*key_columns(), F.make_valid_utf8(text_or_empty()).alias("text"))
    )
    items, max_item_length = materialize_with_metric(
        _prepare_benchmark_items(benchmark, _estimate_word_log_probs(texts), matching),
        F.max(F.size("item_words")),
    )
    seeds, n_seeds = materialize_with_metric(_select_rare_seeds(items, matching))
    seed_filter = BloomFilter.of(seeds, F.col("seed"), n_seeds)
    passages = settle(
        _find_candidate_passages(
            texts, seed_filter, 2 * (max_item_length or 0), matching
        )
    )
    pairs = settle(_pair_passages_with_items(passages, seeds))
    pairs = salted_join(
        pairs, items.select("item", "item_id", "item_words"), ["item"], KEY
    )
    # Repartition to balance CPU load: a passage shared by many items takes little storage but needs many alignments.
    aligned = _align_pairs(
        pairs.repartition(parallelism(docs.sparkSession), *KEY, "item", "first"),
        matching,
    )
    alignment = F.struct("score", "similarity", "start_word", "stop_word")
    return (
        aligned.groupBy(*KEY, "item_id")
        .agg(F.max(alignment).alias("copy"))
        .select(*KEY, "item_id", "copy.*")
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_ids)`` for each row, plus its best match's score and similarity.

    See ``martflow.llm.documents`` for how nulls, duplicates and other edge cases are handled.
    """
    matches_by_doc = (
        find_copies(docs, benchmark, matching)
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.sort_array(F.collect_list("item_id")).alias("item_ids"),
            F.max(F.struct("score", "similarity")).alias("best"),
        )
    )
    joined = to_keyed_documents(docs).drop("text").join(matches_by_doc, KEY, "left")
    return joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
        F.coalesce("best.score", F.lit(0)).alias("score"),
        F.coalesce("best.similarity", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that match any benchmark item and return the rest unchanged."""
    return (
        to_keyed_rows(docs)
        .join(find_copies(docs, benchmark, matching).select(*KEY), KEY, "left_anti")
        .select("row.*")
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its end positions in the item and the passage.

    Only one row of the scoring matrix is kept in memory. With a linear gap penalty, gaps along a row reduce to a
    running maximum.
    """
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    gap_penalties = GAP * np.arange(len(row))
    for item_pos, word in enumerate(item, start=1):
        row[1:] = np.maximum(
            np.maximum(
                row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
            ),
            0,
        )
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[end := row.argmax()] > best[0]:
            best = int(row[end]), item_pos, int(end)
    return best


def _split_normalized_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric words. Latin-1 symbols and U+2000 to U+207F also act as delimiters."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    in_word = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] <= 0x81))
    in_word[concat_ranges(symbols, symbols + 2)] = in_word[
        concat_ranges(punctuation, punctuation + 3)
    ] = False
    return split_words(data, offsets, in_word)


def _word_slots(words: Words) -> np.ndarray:
    return words.hashes.view(np.int64) & (WORD_SLOTS - 1)


def _estimate_word_log_probs(texts: DataFrame) -> np.ndarray:
    """Estimate the smoothed unigram log probability of each word hash bucket from the corpus."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(WORD_SLOTS, np.int64)
        for batch in batches:
            counts += np.bincount(
                _word_slots(_split_normalized_words(batch["text"])),
                minlength=WORD_SLOTS,
            )
        yield {"slot": np.flatnonzero(counts), "n": counts[counts > 0]}

    totals = (
        map_tasks(texts.select("text"), count_words, "slot int, n long")
        .groupBy("slot")
        .sum("n")
        .toArrow()
    )
    counts = np.ones(WORD_SLOTS)
    counts[totals[0].to_numpy()] += totals[1].to_numpy()
    return np.log(counts / (counts.sum() + _PRIOR_WORDS))


def _prepare_benchmark_items(
    benchmark: DataFrame, bucket_log_probs: np.ndarray, matching: MatchConfig
) -> DataFrame:
    """Return the word hashes, n-gram hashes and n-gram log probabilities of each distinct item."""

    def extract_ngrams(batch: pa.RecordBatch) -> Columns:
        words = _split_normalized_words(batch["text"])
        starts, offsets = window_starts(words.bounds, matching.seed_words)
        log_probs = bucket_log_probs[_word_slots(words)]
        return passthrough_columns(batch, ["item", "item_id"]) | {
            "item_words": to_list_column(words.hashes.view(np.int64), words.bounds),
            "seed": to_list_column(
                mix64(window_hashes(words.hashes, matching.seed_words)[starts]).view(
                    np.int64
                ),
                offsets,
            ),
            "log_chance": to_list_column(
                sum(log_probs[starts + shift] for shift in range(matching.seed_words)),
                offsets,
            ),
        }

    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    ).distinct()
    schema = "item long, item_id long, item_words array<long>, seed array<long>, log_chance array<double>"
    return map_batches(
        items.withColumn("item", F.xxhash64("item_id", "text")), extract_ngrams, schema
    )


def _select_rare_seeds(items: DataFrame, matching: MatchConfig) -> DataFrame:
    ngrams = items.select(
        "item",
        F.size("item_words").alias("item_size"),
        F.inline(F.arrays_zip("seed", "log_chance")),
    )
    ngrams = ngrams.distinct()
    item_counts = materialize_totals(ngrams.groupBy("seed").count(), ["seed"], "count")
    prob_rank = F.percent_rank().over(Window.partitionBy("item").orderBy("log_chance"))
    item_count_rank = F.percent_rank().over(
        Window.partitionBy("item").orderBy("count", "log_chance")
    )
    is_rare = F.col("log_chance") <= math.log(matching.max_seed_chance)
    ranked = item_counts.beside(ngrams, ["item"]).withColumn(
        "rank", F.least(prob_rank, item_count_rank)
    )
    return ranked.filter(is_rare | (F.col("rank") <= 0.25)).select(
        "seed", "item", "item_size"
    )


def _find_candidate_passages(
    texts: DataFrame, seed_filter: BloomFilter, radius: int, matching: MatchConfig
) -> DataFrame:
    """Extract the passages within ``radius`` words of a candidate seed, along with the seeds and their positions."""

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        words = _split_normalized_words(batch["text"])
        ngrams = mix64(window_hashes(words.hashes, matching.seed_words)).view(np.int64)
        hits = seed_filter.passing(ngrams)
        rows = np.searchsorted(words.bounds, hits, "right") - 1
        in_bounds = hits + matching.seed_words <= words.bounds[rows + 1]
        hits, rows = hits[in_bounds], rows[in_bounds]
        is_passage_start = change_mask(rows) | (np.diff(hits, prepend=0) > 2 * radius)
        hit_offsets = np.append(np.flatnonzero(is_passage_start), len(hits))
        rows = rows[is_passage_start]
        starts = np.maximum(hits[is_passage_start] - radius, words.bounds[rows])
        stops = np.minimum(hits[hit_offsets[1:] - 1] + radius, words.bounds[rows + 1])
        return passthrough_columns(batch, KEY, rows) | {
            "passage": starts - words.bounds[rows],
            "words": to_list_column(
                words.hashes[concat_ranges(starts, stops)].view(np.int64),
                lengths_to_offsets(stops - starts),
            ),
            "seed": to_list_column(ngrams[hits], hit_offsets),
            "at": to_list_column(
                hits - np.repeat(starts, np.diff(hit_offsets)), hit_offsets
            ),
        }

    schema = f"{KEY_FIELDS}, passage long, words array<long>, seed array<long>, at array<long>"
    return map_batches(texts, extract_passages, schema)


def _pair_passages_with_items(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Group each item's seed hits into passage regions, and return the words a match in each region could span."""
    hits = passages.select(*KEY, "passage", F.inline(F.arrays_zip("seed", "at")))
    radius = 2 * F.col("item_size")
    regions = (
        salted_join(hits, seeds, ["seed"], KEY, hot=_find_skewed_seeds(hits, seeds))
        .groupBy(*KEY, "passage", "item", F.floor(F.col("at") / (4 * radius)))
        .agg(
            F.greatest(F.min(F.col("at") - radius), F.lit(0)).alias("start"),
            F.max(F.col("at") + radius).alias("stop"),
        )
    )
    words = F.slice(
        "words",
        (F.col("start") + 1).cast("int"),
        (F.col("stop") - F.col("start")).cast("int"),
    )
    word_offset = F.col("passage") + F.col("start")
    return passages.join(regions, [*KEY, "passage"]).select(
        *KEY, "item", word_offset.alias("first"), words.alias("words")
    )


def _find_skewed_seeds(hits: DataFrame, seeds: DataFrame) -> Mapping[int, int]:
    """Find the seeds that need salting, based on their join output size (hit count times item count)."""
    item_counts = seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("items"))
    seed_counts = hits.groupBy("seed").count().join(item_counts, "seed")
    return materialize_totals(
        seed_counts.select("seed", (F.col("count") * F.col("items")).alias("rows")),
        ["seed"],
        "rows",
    ).hot


def _align_pairs(pairs: DataFrame, matching: MatchConfig) -> DataFrame:
    def align(batch: pa.RecordBatch) -> Columns:
        items, passages = (
            np.split(*flatten_values(batch[name]))[1:-1]
            for name in ("item_words", "words")
        )
        matches = []
        for row, (item, passage) in enumerate(zip(items, passages)):
            score, item_stop, stop = smith_waterman(item, passage)
            if score >= matching.needed_score(len(item)):
                _, _, length = smith_waterman(
                    item[:item_stop][::-1], passage[:stop][::-1]
                )
                matches.append((row, score, len(item), stop - length, stop))
        rows, scores, item_lengths, starts, stops = (
            np.array(matches, np.int64).reshape(-1, 5).T
        )
        word_offsets = batch["first"].to_numpy()[rows]
        return passthrough_columns(batch, [*KEY, "item_id"], rows) | {
            "score": scores,
            "similarity": scores / (MATCH * item_lengths),
            "start_word": word_offsets + starts,
            "stop_word": word_offsets + stops,
        }

    schema = f"{KEY_FIELDS}, item_id long, score long, similarity double, start_word long, stop_word long"
    return map_batches(pairs, align, schema)
