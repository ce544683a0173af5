"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015): a wavelet tree with one bit vector per level.

Queries are vectorized: each takes arrays of ranges and answers them all in one top-down traversal.
"""

import numpy as np

from sensorlake.llm.texts import lengths_to_offsets

NO_SUCCESSOR = np.iinfo(np.int64).max


class _Level:
    """A bit vector with one bit per symbol. The next level orders symbols with a 0 bit before those with a 1."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self._zeros = len(bits) - self._ones_before[-1]

    def split(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each range to the next level, returning the ranges of its 0 bits and of its 1 bits."""
        word_index = ranges >> 6
        prefix_mask = (np.uint64(1) << (ranges & 63).astype(np.uint64)) - np.uint64(1)
        ones_rank = self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & prefix_mask
        )
        return ranges - ones_rank, self._zeros + ones_rank


class WaveletMatrix:
    """A sequence of non-negative integers below ``2 ** num_bits``. Ranges are half-open: ``[start, end)``."""

    def __init__(self, symbols: np.ndarray, num_bits: int):
        self._levels = {}
        for shift in reversed(range(num_bits)):
            is_set = (symbols & (1 << shift)) != 0
            self._levels[shift] = _Level(is_set)
            if shift:
                symbols = np.concatenate(
                    [symbols.compress(~is_set), symbols.compress(is_set)]
                )

    def rank(self, symbol: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbol`` in each range."""
        ranges = np.array([starts, ends], np.int64)
        for shift, level in self._levels.items():
            ranges = level.split(ranges)[symbol >> shift & 1]
        return ranges[1] - ranges[0]

    def count_below(
        self, thresholds: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count the symbols in each range that are less than its threshold, which must be non-negative."""
        ranges = np.array([starts, ends], np.int64)
        counts = np.zeros(len(starts), np.int64)
        for shift, level in self._levels.items():
            zero_ranges, one_ranges = level.split(ranges)
            bit = thresholds >> shift & 1
            counts += bit * (zero_ranges[1] - zero_ranges[0])
            ranges = np.where(bit, one_ranges, zero_ranges)
        return np.where(thresholds >> len(self._levels), ends - starts, counts)

    def quantile(
        self, ranks: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the k-th smallest symbol in each range, where ``ranks`` holds each zero-based k."""
        ranges = np.array([starts, ends], np.int64)
        symbols = np.zeros(len(starts), np.int64)
        for level in self._levels.values():
            zero_ranges, one_ranges = level.split(ranges)
            bit = ranks >= zero_ranges[1] - zero_ranges[0]
            ranks = ranks - bit * (zero_ranges[1] - zero_ranges[0])
            symbols = 2 * symbols + bit
            ranges = np.where(bit, one_ranges, zero_ranges)
        return symbols

    def successor(
        self, thresholds: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the smallest symbol in each range that is at least its threshold, or ``NO_SUCCESSOR``."""
        num_below = self.count_below(thresholds, starts, ends)
        has_successor = num_below < ends - starts
        symbols = np.full(len(starts), NO_SUCCESSOR)
        symbols[has_successor] = self.quantile(
            num_below[has_successor], starts[has_successor], ends[has_successor]
        )
        return symbols
