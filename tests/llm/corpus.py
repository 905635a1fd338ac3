"""Small synthetic corpora and brute-force reference implementations of shared operator logic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "place",
    "variant",
    "row",
    "node",
    "spans",
    "digest",
    "kept",
    "host",
    "part",
    "n_words",
    "a.b",
    "c`d",
]

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "Ünï\u00a0cödé 😀 \x00 日本語のテキスト\u3000。\n\nend\u2028 "),
    (9005, "the same row twice"),
    (9005, "the same row twice"),
    (9006, "one id"),
    (9006, "with two texts"),
    (None, "a row without an id"),
    (None, None),
]


def generate_text(seed: object, n_words: int) -> str:
    """Generate a deterministic sequence of random words specific to the seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], seed: object = 0) -> str:
    """Replace the words at the given positions with generated words."""
    words = text.split(" ")
    for position in positions:
        words[position] = generate_text((seed, position), 1) + "x"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators handle name collisions and quoting."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows and add the conflicting columns."""
    return with_conflicting_columns(make_df(spark, "doc_id long, text string", *rows))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, width: int = 5) -> frozenset[tuple[str, ...]]:
    """Return distinct, ASCII-lowercased word shingles. Text with 1 to ``width`` words yields a single shingle."""
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    )


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
