"""A wavelet matrix (Claude and Navarro, 2012) with vectorized rank and select queries.

Each level stores one bit per symbol, and symbols are stably partitioned by that bit, zeros first,
for the next level. Counting a symbol in any range then takes two lookups per level.
"""

from collections.abc import Sequence

import numpy as np


class _Level:
    """A bit vector packed into 64-bit words, with the cumulative popcount before each word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        self.words.view(np.uint8)[: len(packed)] = packed
        popcounts = np.bitwise_count(self.words).astype(np.int64)
        self.ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def descend(self, positions: np.ndarray, bit: int) -> np.ndarray:
        """Map ``positions`` to the next level, for symbols that have ``bit`` at this level."""
        word_index = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        n_ones = self.ones_before[word_index] + np.bitwise_count(
            self.words[word_index] & mask
        )
        return self.zeros + n_ones if bit else positions - n_ones


class WaveletMatrix:
    """An index over a sequence of symbols in ``[0, alphabet_size)``. Query ranges are half-open."""

    def __init__(self, sequence: np.ndarray, alphabet_size: int) -> None:
        self.levels: dict[int, _Level] = {}
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            bits = (sequence >> shift & 1).astype(bool)
            self.levels[shift] = _Level(bits)
            if shift:
                sequence = np.concatenate([sequence[~bits], sequence[bits]])

    def rank(
        self, symbols: Sequence[int], starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count the total occurrences of ``symbols``, which must be distinct, in each range."""
        total = np.zeros(len(starts), np.int64)
        for symbol in symbols:
            bounds = np.stack([starts, ends])
            for shift, level in self.levels.items():
                bounds = level.descend(bounds, symbol >> shift & 1)
            total += bounds[1] - bounds[0]
        return total

    def select(
        self,
        symbols: Sequence[int],
        starts: np.ndarray,
        ends: np.ndarray,
        ranks: np.ndarray,
    ) -> np.ndarray:
        """Locate occurrence ``ranks`` (0-based) of ``symbols`` in each range, or return the range's end."""
        low, high = starts, ends
        while (is_active := low < high).any():
            middle = (low + high) // 2
            search_right = is_active & (
                self.rank(symbols, starts, middle + is_active) <= ranks
            )
            low = np.where(search_right, middle + 1, low)
            high = np.where(search_right, high, middle)
        return low
