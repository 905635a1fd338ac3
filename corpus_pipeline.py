"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory, and processes the full
output of the previous stage. All stages but the last preserve the ``documents`` columns. Edge cases are handled as
described in ``martflow.llm.documents`` and in each operator: the first stage drops null and empty texts, and the second
drops duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.decontamination import drop_contaminated
from martflow.llm.jaccard import drop_near_duplicates
from martflow.llm.packing import pack_documents
from martflow.llm.pseudonyms import pseudonymize_documents
from martflow.llm.quality import drop_low_quality
from martflow.llm.settings import END_ID, load_default_tokenizer, get_pseudonym_secret
from martflow.scratch import releasing_shuffles, settle
from martflow.sources import ParquetFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, ParquetFolder(spark, sf_dir).read("benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars``, since month names may change in length."""
    pseudonymized_df = pseudonymize_documents(docs, get_pseudonym_secret(spark))
    if "n_chars" not in docs.columns:
        return pseudonymized_df
    return pseudonymized_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into full sequences, returning each segment with its token IDs and their checksum."""
    return pack_documents(docs, load_default_tokenizer(spark), END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = ParquetFolder(spark, sf_dir).read("documents")
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = settle(stage(spark, docs, sf_dir))
    return docs
