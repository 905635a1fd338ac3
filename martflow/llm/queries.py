"""Queries that take ``(spark, source_dir)`` and run the corpus operators on full tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.decontamination import contamination_report
from martflow.llm.html.extraction import extract_main_text
from martflow.llm.jaccard import find_similarity_groups
from martflow.llm.packing import pack_documents
from martflow.llm.pseudonyms import pseudonym_report
from martflow.llm.quality import evaluate_quality
from martflow.llm.settings import (
    CONTEXT_TOKENS,
    END_ID,
    get_count_cache_folder,
    load_default_tokenizer,
    get_pseudonym_secret,
)
from martflow.llm.substring_dedup import remove_repeated_text
from martflow.llm.suffix_dedup import remove_repeats
from martflow.llm.token_counts import CountCache, count_tokens
from martflow.sources import ParquetFolder


def suffix_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a digest of the remaining text."""
    deduplicated = remove_repeats(_read_documents(spark, source_dir))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def pii_pseudonyms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and report what was replaced."""
    return pseudonym_report(
        _read_documents(spark, source_dir), get_pseudonym_secret(spark)
    )


def host_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality metrics, host status and ``kept`` flag."""
    return evaluate_quality(_read_documents(spark, source_dir))


def main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each web page, with its length in characters."""
    extracted = extract_main_text(ParquetFolder(spark, source_dir).read("pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``CONTEXT_TOKENS``."""
    cache = CountCache(spark, get_count_cache_folder(spark))
    counts = count_tokens(
        _read_documents(spark, source_dir), load_default_tokenizer(spark), cache
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def jaccard_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return find_similarity_groups(_read_documents(spark, source_dir))


def sequence_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    chunks = pack_documents(
        _read_documents(spark, source_dir), load_default_tokenizer(spark), END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def paragraph_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and long passages from each document and report the bytes removed."""
    return remove_repeated_text(_read_documents(spark, source_dir))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the benchmark items that each document contains, verbatim or edited."""
    return contamination_report(
        _read_documents(spark, source_dir),
        ParquetFolder(spark, source_dir).read("benchmark"),
    )


def _read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return ParquetFolder(spark, source_dir).read("documents")
