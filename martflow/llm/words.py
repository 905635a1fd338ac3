"""Compute 64-bit hashes of words, word n-grams and shingle sets for a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash

from martflow.llm.batches import (
    change_mask,
    count_by_row,
    lengths_to_offsets,
    concat_ranges,
)

SHINGLE_WORDS = 5

_HASH_BASE = 0x9E3779B97F4A7C15
_LEADING_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch: their hashes, their byte ranges, and the word offsets of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return data | ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) * np.uint8(
        0x20
    )


def split_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray | None = None
) -> Words:
    """Split each text into runs of bytes marked by ``word_mask``. Splits on whitespace by default."""
    word_mask = is_not_space(data) if word_mask is None else word_mask
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    stops = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return Words(
        hash_slices(data, starts, stops),
        starts,
        stops,
        np.searchsorted(starts, offsets),
    )


def split_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop byte offsets of each text's lines, excluding line feeds."""
    newlines = np.flatnonzero(data == ord("\n"))
    return np.sort(np.concatenate([offsets[:-1], newlines + 1])), np.sort(
        np.concatenate([newlines, offsets[1:]])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each integer with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def hash_slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each byte range. A vectorised fast path reads ranges of up to 16 bytes (nearly all words) as two integers."""
    lengths = stops - starts
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    uint64_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    hashes = mix64(
        (uint64_view[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_BASE
    )
    over_8_bytes = np.flatnonzero(lengths > 8)
    tails = (
        uint64_view[starts[over_8_bytes] + 8]
        & _LEADING_BYTE_MASKS[np.minimum(lengths[over_8_bytes] - 8, 8)]
    )
    hashes[over_8_bytes] = mix64(hashes[over_8_bytes] ^ tails)
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    byte_view = memoryview(padded)
    ranges = zip(starts[over_16_bytes].tolist(), stops[over_16_bytes].tolist())
    hashes[over_16_bytes] = np.array(
        [xxhash.xxh3_64_intdigest(byte_view[start:stop]) for start, stop in ranges],
        np.uint64,
    )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every sliding window of ``width`` values by repeatedly doubling the window."""
    if len(hashes) < width:
        return hashes[:0]
    windows, current_width = hashes, 1
    for bit in bin(width)[3:]:
        windows = (
            windows[:-current_width] * np.uint64(pow(_HASH_BASE, current_width, 2**64))
            + windows[current_width:]
        )
        current_width *= 2
        if bit == "1":
            windows = windows[:-1] * np.uint64(_HASH_BASE) + hashes[current_width:]
            current_width += 1
    return windows


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of windows that fit within a single text, and per-text offsets into those indices."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], bounds[:-1] + counts), lengths_to_offsets(counts)


def compute_shingles(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ``width``-word shingle hashes in order, with offsets.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    n_words = np.diff(bounds)
    short_rows = np.flatnonzero((n_words > 0) & (n_words < width))
    short_hashes = np.zeros(len(short_rows), np.uint64)
    for position in range(width - 1):
        has_word = n_words[short_rows] > position
        short_hashes[has_word] = (
            short_hashes[has_word] * np.uint64(_HASH_BASE)
            + hashes[bounds[short_rows[has_word]] + position]
        )
    starts, offsets = window_starts(bounds, width)
    shingles = np.insert(
        window_hashes(hashes, width)[starts], offsets[short_rows], short_hashes
    )
    return mix64(shingles).view(np.int64), offsets + np.searchsorted(
        short_rows, np.arange(len(offsets))
    )


def compute_shingle_sets(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with offsets. Ignores ASCII case."""
    words = split_words(ascii_lower(data), offsets)
    shingles, bounds = compute_shingles(words.hashes, words.bounds, width)
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    is_distinct = change_mask(shingles)
    is_distinct[bounds[bounds < len(shingles)]] = True
    return shingles[is_distinct], lengths_to_offsets(count_by_row(is_distinct, bounds))


def compute_digests(values: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Return a 128-bit digest of each row's values as two integer columns, ``digest_high`` and ``digest_low``."""
    digest_bytes = b"".join(
        xxhash.xxh3_128_digest(values[start:stop])
        for start, stop in pairwise(offsets.tolist())
    )
    halves = np.frombuffer(digest_bytes, np.int64)
    return {"digest_high": halves[::2], "digest_low": halves[1::2]}
