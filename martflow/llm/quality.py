"""Document-level quality rules and host-level quality filtering."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.names import column
from martflow.llm.batches import (
    Columns,
    passthrough_columns,
    change_mask,
    count_by_row,
    ranges_to_mask,
    filter_batches,
    flatten_bytes,
    map_batches,
    offsets_to_row_indices,
)
from martflow.llm.documents import repartition_if_small, text_or_empty
from martflow.llm.words import (
    Words,
    hash_slices,
    is_not_space,
    mix64,
    split_lines,
    split_words,
    window_hashes,
    window_starts,
)
from martflow.operators.joins import MaterializedTotals, salted_join, materialize_totals
from martflow.scratch import settle

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8

_REPORTED_METRICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_METRICS = [*_REPORTED_METRICS, "dup_line_words", "n_capitals"]

Values = TypeVar("Values", Column, np.ndarray)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds: counts and percentages for documents, and document failure rates for hosts."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 50
    max_capital_percent: int = 50
    max_host_failure_rate: float = 0.5
    # A host must also exceed the mean host failure rate by this margin, so a raw crawl is not rejected entirely.
    min_host_excess: float = 0.1
    # Cap on the prior's weight, in documents, so observed data can outweigh it even when hosts are very similar.
    max_prior_documents: float = 1000.0

    def base_failed(self, get_metric: Callable[[str], Values]) -> Values:
        """Return whether a document is too short or too repetitive."""
        too_repetitive = 100 * get_metric(
            "n_repeat_words"
        ) > self.max_repeat_percent * get_metric("n_words")
        return (get_metric("n_words") < self.min_words) | too_repetitive

    def style_failed(self, get_metric: Callable[[str], Values]) -> Values:
        """Return whether a document exceeds the symbol, duplicate-line or uppercase threshold."""
        return (
            (
                100 * get_metric("n_symbols")
                > self.max_symbols_per_100_words * get_metric("n_words")
            )
            | (
                100 * get_metric("dup_line_words")
                > self.max_dup_line_percent * get_metric("n_words")
            )
            | (
                100 * get_metric("n_capitals")
                > self.max_capital_percent * get_metric("word_chars")
            )
        )

    def failed(self, get_metric: Callable[[str], Values]) -> Values:
        """Return whether a document fails any rule. ``get_metric`` looks up a metric by name."""
        return self.base_failed(get_metric) | self.style_failed(get_metric)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), origin: str = "source"
) -> DataFrame:
    """Return each row's quality metrics, rule failures, host status and ``kept`` flag.

    A document is kept if it passes all rules and its host is not rejected. A host is rejected if its failure rate is
    too high even after shrinkage towards the mean across hosts, so a few bad pages do not exclude a small site.
    The ``origin`` column holds a URL or host name; if it is null or blank, only document rules apply. A null or empty
    text has no words and fails. For other edge cases, see ``martflow.llm.documents``.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters in
    ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    covered by any 8-gram that occurs more than once in the text.
    """
    metrics = _compute_document_metrics(docs, origin)
    hosts = _evaluate_hosts(metrics, rules)
    is_host_rejected = F.coalesce("host_rejected", F.lit(False))
    return hosts.beside(metrics, ["doc_id"], "left").select(
        "doc_id",
        *_REPORTED_METRICS,
        rules.base_failed(F.col).alias("base_failed"),
        (~rules.failed(F.col) & ~is_host_rejected).alias("kept"),
        rules.style_failed(F.col).alias("style_failed"),
        "host",
        "host_failure_rate",
        is_host_rejected.alias("host_rejected"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), origin: str = "source"
) -> DataFrame:
    """Return the input rows that ``evaluate_quality`` marks as ``kept``, unchanged.

    Metrics are computed twice, once to evaluate hosts and again to filter documents, which is cheaper than shuffling
    the texts to join them with the results.
    """
    hosts = _evaluate_hosts(_compute_document_metrics(docs, origin), rules)
    passing_docs = filter_batches(
        docs,
        text_or_empty(),
        lambda texts: ~rules.failed(_compute_text_metrics(texts).get),
    )
    rows = passing_docs.select(
        F.struct("*").alias("row"), host_of(column(origin)).alias("host")
    )
    rejected_hosts = settle(hosts.table.filter("host_rejected").select("host"))
    return salted_join(
        rows, rejected_hosts, ["host"], ["row.doc_id"], "left_anti", hosts.hot
    ).select("row.*")


def host_of(origin: Column) -> Column:
    """Extract the lowercase host, without ``www.``, from a URL or bare host name. Return null if there is none."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(origin.cast("string"))), pattern, 1), F.lit("")
    )


def fit_beta_prior(hosts: DataFrame, max_documents: float) -> tuple[float, float]:
    """Fit a beta prior to the hosts' true failure rates by the method of moments and return ``(alpha, beta)``.

    Hosts are weighted equally, so one that holds a third of the corpus does not dominate the prior. Sampling variance
    is subtracted from the variance of the observed rates first.
    """
    rate = F.col("host_failures") / F.col("host_documents")
    mean, variance, mean_inverse_size = hosts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("host_documents"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    bernoulli_var = mean * (1 - mean)
    between_host_var = variance - bernoulli_var * mean_inverse_size
    weight = (
        bernoulli_var * (1 - mean_inverse_size) / between_host_var - 1
        if between_host_var > 0 and mean_inverse_size < 1
        else max_documents
    )
    weight = min(max(weight, 2.0), max_documents)
    return mean * weight, (1 - mean) * weight


def _compute_document_metrics(docs: DataFrame, origin: str) -> DataFrame:
    def compute_metrics(batch: pa.RecordBatch) -> Columns:
        return passthrough_columns(batch, ["doc_id", "host"]) | _compute_text_metrics(
            batch["text"]
        )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        host_of(column(origin)).alias("host"),
        text_or_empty(),
    )
    schema = "doc_id long, host string, " + ", ".join(
        f"{name} long" for name in _METRICS
    )
    return settle(map_batches(repartition_if_small(texts), compute_metrics, schema))


def _evaluate_hosts(metrics: DataFrame, rules: QualityRules) -> MaterializedTotals:
    """Compute ``(host, host_failure_rate, host_rejected)`` for every host."""
    aggregations = F.count(F.lit(1)).alias("host_documents"), F.count_if(
        rules.failed(F.col)
    ).alias("host_failures")
    hosts = materialize_totals(
        metrics.groupBy("host").agg(*aggregations), ["host"], "host_documents"
    )
    non_null_hosts = hosts.table.filter(F.col("host").isNotNull())
    alpha, beta = fit_beta_prior(non_null_hosts, rules.max_prior_documents)
    smoothed_rate = F.round(
        (F.col("host_failures") + alpha) / (F.col("host_documents") + alpha + beta), 9
    )
    threshold = max(
        rules.max_host_failure_rate, alpha / (alpha + beta) + rules.min_host_excess
    )
    results = non_null_hosts.select(
        "host",
        smoothed_rate.alias("host_failure_rate"),
        (smoothed_rate > threshold).alias("host_rejected"),
    )
    return replace(hosts, table=results)


def _compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    in_word = is_not_space(data)
    words = split_words(data, offsets, in_word)
    is_continuation_byte = (data & 0xC0) == 0x80
    n_dup_lines, dup_line_words = _count_duplicate_lines(data, offsets, words)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(offsets)
        - count_by_row(~in_word | is_continuation_byte, offsets),
        "n_symbols": count_by_row(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS]), offsets
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words),
        "dup_line_words": dup_line_words,
        "n_capitals": count_by_row((data >= ord("A")) & (data <= ord("Z")), offsets),
    }


def _count_duplicate_lines(
    data: np.ndarray, offsets: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the non-blank lines that duplicate an earlier line, and the words in those lines."""
    starts, stops = split_lines(data, offsets)
    n_words = np.searchsorted(words.starts, stops) - np.searchsorted(
        words.starts, starts
    )
    starts = starts[n_words > 0]
    stops = stops[n_words > 0]
    n_words = n_words[n_words > 0]
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_duplicate = np.ones(len(rows), bool)
    is_duplicate[
        np.unique(hash_slices(data, starts, stops) ^ mix64(rows), return_index=True)[1]
    ] = False
    n_texts = len(offsets) - 1
    dup_line_words = np.bincount(
        rows[is_duplicate], n_words[is_duplicate], n_texts
    ).astype(np.int64)
    return np.bincount(rows[is_duplicate], minlength=n_texts), dup_line_words


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, offsets = window_starts(words.bounds, REPEAT_WORDS)
    ngram_hashes = (
        window_hashes(words.hashes, REPEAT_WORDS)[starts]
        ^ mix64(np.arange(len(offsets)))[offsets_to_row_indices(offsets)]
    )
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(~change_mask(ngram_hashes[order]))
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    ]
    return count_by_row(
        ranges_to_mask(repeat_starts, repeat_starts + REPEAT_WORDS, len(words.hashes)),
        words.bounds,
    )
