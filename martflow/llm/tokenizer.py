"""Load tokenizer files, broadcast them to executors, and encode batches of texts."""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache
from importlib import metadata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from martflow import files
from martflow.llm.batches import to_binary_column, flatten_bytes, lengths_to_offsets
from martflow.llm.documents import text_or_empty

# Token ids are serialised as binary values of packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
Encoder = Callable[[pa.Array], pa.Array]

MAX_FILE_BYTES = 128 * 2**20
_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 200
# Lookup table for the last UTF-8 byte of every whitespace character. U+3000 is the highest such code point.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def encodable_text() -> Column:
    """Normalise the text column for encoding: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


@dataclass(frozen=True)
class TokenizerFile:
    """A Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    ``version`` is a digest of the file and the library version, so it changes whenever the token ids might.
    ``token_bytes`` holds each token's byte length if words can be encoded independently, and is None otherwise.
    """

    library: str
    version: str
    content: Broadcast
    token_bytes: np.ndarray | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TokenizerFile:
        """Read the file once and broadcast it, so executors need no local copy. Paths without a scheme are local."""
        library = _LIBRARIES.get(os.path.splitext(path)[1])
        if library is None:
            raise ValueError(
                f"a tokenizer file ends in {' or '.join(_LIBRARIES)}: {path}"
            )
        uri = path if ":/" in path else f"file://{os.path.abspath(path)}"
        if files.get_size_bytes(spark, uri) > MAX_FILE_BYTES:
            raise ValueError(
                f"a tokenizer file has at most {MAX_FILE_BYTES} bytes: {path}"
            )
        content = files.read_bytes(spark, uri)
        version = hashlib.sha256(
            f"{library} {metadata.version(library)}\n".encode() + content
        ).hexdigest()
        token_bytes = (
            _token_bytes(json.loads(content)) if library == "tokenizers" else None
        )
        return cls(library, version, spark.sparkContext.broadcast(content), token_bytes)

    def encoder(self) -> Encoder:
        """Create a per-task encoder from texts to token ids, without added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.content.value
            )
            return lambda texts: _to_id_column(
                processor.encode(texts.to_pylist(), num_threads=1)
            )

        tokenizer = _get_cached_tokenizer(self.content.value)
        if self.token_bytes is not None:
            return _CachingWordEncoder(tokenizer, self.token_bytes)
        return lambda texts: _to_id_column(_encode(tokenizer, texts.to_pylist()))


@lru_cache(maxsize=2)
def _get_cached_tokenizer(content: bytes) -> tokenizers.Tokenizer:
    """Return a tokenizer shared by all tasks on a worker, since the library never frees an instance's word cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: tokenizers.Tokenizer, texts: Iterable[str]) -> list[list[int]]:
    return [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]


def _to_id_column(id_lists: list[list[int]]) -> pa.Array:
    ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
    return to_binary_column(
        ids.view(np.uint8),
        lengths_to_offsets(np.array([len(row) for row in id_lists])) * ID_TYPE.itemsize,
    )


def _is_word_start(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _respects_word_boundaries(config: dict) -> bool:
    """Return True if no token extends from a word into a following space, period or comma, as in plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            byte in model["vocab"]
            for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
            for token in config.get("added_tokens", [])
        )
    )


def _token_bytes(config: dict) -> np.ndarray | None:
    if not _respects_word_boundaries(config):
        return None
    byte_lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    byte_lengths |= {
        token["id"]: len(token["content"].encode())
        for token in config.get("added_tokens", [])
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)],
        np.int32,
    )


class _CachingWordEncoder:
    """Encoder with a per-task word cache. Produces the same ids as the underlying tokenizer, several times faster.

    A word includes its leading whitespace, and a trailing period or comma starts the next word, so concatenating the
    words reproduces the original text.
    """

    def __init__(
        self, tokenizer: tokenizers.Tokenizer, token_bytes: np.ndarray
    ) -> None:
        self._tokenizer = tokenizer
        self._token_bytes = token_bytes
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(_is_word_start(data))
        is_boundary[spaces[~_IS_WHITESPACE_LAST_BYTE[data[spaces - 1]]]] = True
        punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_boundary[punctuation[_IS_LETTER[data[punctuation - 1]]]] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(to_binary_column(data, boundaries))
        ids, word_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return to_binary_column(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        data, offsets = flatten_bytes(words)
        word_bytes = words.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, word_bytes), object, len(word_bytes))
        misses = np.flatnonzero(np.equal(ids, None))
        can_concat = (
            _is_word_start(data[offsets[misses]])
            & ~_IS_WHITESPACE_LAST_BYTE[data[offsets[misses + 1] - 1]]
        )
        for rows, batch_size in (
            (misses[can_concat], _WORDS_PER_CALL),
            (misses[~can_concat], 1),
        ):
            ids[rows] = self._encode_words(word_bytes[rows].tolist(), batch_size)
        cacheable = misses[np.diff(offsets)[misses] <= _MAX_CACHED_WORD_BYTES]
        self._known.update(zip(word_bytes[cacheable], ids[cacheable]))
        return pa.array(ids, pa.large_binary())

    def _encode_words(self, words: list[bytes], batch_size: int) -> np.ndarray:
        """Encode ``batch_size`` concatenated words at a time, then split the ids by word using token byte lengths."""
        texts = (
            b"".join(words[start : start + batch_size]).decode()
            for start in range(0, len(words), batch_size)
        )
        ids = np.fromiter(chain.from_iterable(_encode(self._tokenizer, texts)), ID_TYPE)
        word_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return to_binary_column(
            ids.view(np.uint8), id_offsets * ID_TYPE.itemsize
        ).to_numpy(zero_copy_only=False)
