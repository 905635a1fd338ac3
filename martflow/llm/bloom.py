"""A Bloom filter for dropping most non-matching rows before a shuffle join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A filter uses 1 to 32 MB. Exceeding its capacity only raises the false positive rate.
MIN_BITS, MAX_BITS = 2**23, 2**28
_BITS_PER_HASH = 32
_NUM_PROBES = 6


@dataclass(frozen=True)
class BloomFilter:
    """A size-bounded Bloom filter of 64-bit hashes, broadcast to executors. Lookups may return false positives."""

    words: Broadcast

    @classmethod
    def of(cls, df: DataFrame, hash_col: Column, n_rows: int) -> BloomFilter:
        """Build a filter from the values of ``hash_col``, sized for about ``n_rows`` rows."""
        n_bits = min(
            max(2 ** (n_rows * _BITS_PER_HASH).bit_length(), MIN_BITS), MAX_BITS
        )
        low = hash_col.bitwiseAND(2**32 - 1)
        high = F.shiftright(hash_col, 32)
        probes = df.select(
            F.explode(
                F.array(*(F.pmod(low + n * high, n_bits) for n in range(_NUM_PROBES)))
            ).alias("bit")
        )
        nonzero_words = (
            probes.groupBy(F.shiftright("bit", 6))
            .agg(F.expr("bit_or(1L << int(bit % 64))"))
            .toArrow()
        )
        words = np.zeros(n_bits // 64, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(words))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        words = self.words.value
        indices = np.arange(len(hashes))
        for probe in range(_NUM_PROBES):
            bits = (hashes + probe * (hashes >> 32)) & (64 * len(words) - 1)
            hits = np.flatnonzero((words[bits >> 6] >> (bits & 63)) & 1)
            indices, hashes = indices[hits], hashes[hits]
        return indices
