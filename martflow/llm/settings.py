"""Settings for the built-in queries and the corpus pipeline, read from the Spark config and the environment."""

from __future__ import annotations

import logging
import os

from pyspark.sql import SparkSession

from martflow.llm.tokenizer import TokenizerFile
from martflow.scratch import new_scratch_path

TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 1
CONTEXT_TOKENS = 512

SECRET_SETTING = "spark.martflow.pseudonyms.secret"
COUNT_CACHE_SETTING = "spark.martflow.countCache.dir"

# This value is public and provides no security. It only makes pseudonyms reproducible in trial runs.
_FALLBACK_SECRET = "trial run"


def load_default_tokenizer(
    spark: SparkSession, folder: str | None = None
) -> TokenizerFile:
    """Load ``TOKENIZER_NAME`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}"
        )
    return TokenizerFile.load(spark, f"{folder}/{TOKENIZER_NAME}")


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's ``SECRET_SETTING``. If unset, log a warning and return the public fallback secret."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        logging.getLogger(__name__).warning(
            "%s is unset, so anyone can reverse these pseudonyms", SECRET_SETTING
        )
    return secret or _FALLBACK_SECRET


def get_count_cache_folder(spark: SparkSession) -> str:
    """Return the session's ``COUNT_CACHE_SETTING``. If unset, return a new scratch path for an empty cache."""
    return spark.conf.get(COUNT_CACHE_SETTING, None) or new_scratch_path(
        spark, "counts"
    )
