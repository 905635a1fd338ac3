"""Depth-limited suffix arrays for a batch of strings, built by two-stage sorting (Itoh and Tanaka, 1999)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from martflow.llm.batches import (
    ranges_to_mask,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

# Appended to each string. Its first byte is smaller than its second, which terminates every chain of induced suffixes.
_SENTINEL = np.array([0, 1], np.uint8)
_COMPARISON_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class SuffixArray:
    """Suffixes in ascending order: row index, start offset, and longest common prefix (LCP) length with the previous one."""

    rows: np.ndarray
    starts: np.ndarray
    common_prefixes: np.ndarray


def sort_suffixes(data: np.ndarray, offsets: np.ndarray, depth: int) -> SuffixArray:
    """Sort all suffixes of ``depth`` or more bytes by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successors, about half) are sorted by comparison. The order of the
    remaining L-type suffixes is induced from them in a single scan over the first-byte buckets.
    """
    lengths = np.diff(offsets)
    bounds = lengths_to_offsets(lengths + len(_SENTINEL))
    terminated = np.insert(
        data, np.repeat(offsets[1:], len(_SENTINEL)), np.tile(_SENTINEL, len(lengths))
    )
    text = np.concatenate([terminated, np.zeros(depth, np.uint8)])
    prefixes = sliding_window_view(text, depth)

    is_s_type = _smaller_than_successor(text)
    first_starts = bounds[:-1][lengths >= depth]
    last_starts = (bounds[:-1] + lengths - depth)[lengths >= depth]
    # A string's last full-depth suffix may have to be induced from a few shorter ones, which are dropped afterwards.
    s_type_positions = np.flatnonzero(is_s_type)
    is_required = ranges_to_mask(
        first_starts,
        s_type_positions[np.searchsorted(s_type_positions, last_starts)] + 1,
        len(text),
    )

    s_suffixes = np.flatnonzero(is_required & is_s_type)
    s_suffixes = s_suffixes[np.argsort(prefixes[s_suffixes].view(f"S{depth}").ravel())]
    order = _induced_sort(text, s_suffixes, is_required & ~is_s_type)
    order = order[ranges_to_mask(first_starts, last_starts + 1, len(text))[order]]

    rows = np.repeat(np.arange(len(lengths), dtype=np.int32), np.diff(bounds))[order]
    return SuffixArray(
        rows, order - bounds[rows], _common_prefix_lengths(prefixes, order)
    )


def _smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. In a run of equal bytes, the byte after the run determines the type."""
    is_s_type = np.append(text[:-1] < text[1:], False)
    starts, stops = find_runs(text[:-1] == text[1:])
    is_s_type[concat_ranges(starts, stops)] = np.repeat(
        is_s_type[stops], stops - starts
    )
    return is_s_type


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, is_l_type: np.ndarray
) -> np.ndarray:
    """Merge the suffixes marked by ``is_l_type`` into the sorted ``s_suffixes``.

    Within a bucket, L-type suffixes precede S-type suffixes and follow the order of their successors. Those successors
    are smaller, so a left-to-right scan visits them first and can fill each bucket from its head.
    """
    l_counts, s_counts = (
        np.bincount(text[suffixes], minlength=256)
        for suffixes in (is_l_type, s_suffixes)
    )
    bucket_offsets = lengths_to_offsets(l_counts + s_counts)
    order = np.empty(bucket_offsets[-1], np.int64)
    order[concat_ranges(bucket_offsets[:-1] + l_counts, bucket_offsets[1:])] = (
        s_suffixes
    )
    heads = bucket_offsets[:-1].copy()

    def induce_predecessors(start: int, stop: int) -> int:
        predecessors = order[start:stop] - 1
        predecessors = predecessors[is_l_type[predecessors]]
        first_bytes = text[predecessors]
        new_heads = heads + np.bincount(first_bytes, minlength=256)
        order[concat_ranges(heads, new_heads)] = predecessors[
            np.argsort(first_bytes, kind="stable")
        ]
        heads[:] = new_heads
        return stop

    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < heads[byte]:
            cursor = induce_predecessors(cursor, heads[byte])
        induce_predecessors(cursor, bucket_offsets[byte + 1])
    return order


def _common_prefix_lengths(prefixes: np.ndarray, order: np.ndarray) -> np.ndarray:
    lcp = np.zeros(len(order), np.int64)
    for start in range(1, len(order), _COMPARISON_BATCH_SIZE):
        neighbours = prefixes[order[start - 1 : start + _COMPARISON_BATCH_SIZE]]
        is_mismatch = neighbours[1:] != neighbours[:-1]
        first_mismatch = is_mismatch.argmax(axis=1)
        lcp[start : start + _COMPARISON_BATCH_SIZE] = np.where(
            (first_mismatch > 0) | is_mismatch[:, 0], first_mismatch, prefixes.shape[1]
        )
    return lcp
