"""A suffix array built by prefix doubling (Manber and Myers, 1993).

Each doubling step sorts only the suffixes that are still tied, so prose takes about two full sorts.
The rank array from every step is retained, at four bytes per symbol. These ranks identify all
substrings of power-of-two length, which supports suffix range lookups and longest common prefix
(LCP) and suffix queries.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array with the rank array of each doubling level.

    ``names[k][i]`` is the index of the first entry in ``suffixes`` that starts with the ``2 ** k``
    symbols at position ``i``.
    """

    suffixes: np.ndarray
    names: list[np.ndarray]

    @classmethod
    def of(cls, symbols: np.ndarray) -> "SuffixArray":
        """Build the suffix array of integer ``symbols``, which must end with a unique sentinel."""
        suffixes = np.arange(len(symbols), dtype=np.int32)
        unsorted_idx = suffixes.copy()
        keys = symbols
        ranks = suffixes
        ranks_by_level = []
        while len(unsorted_idx):
            order = np.argsort(keys)
            suffixes[unsorted_idx] = starts = suffixes[unsorted_idx[order]]
            is_group_start = np.append(True, np.diff(keys[order]) != 0)
            ranks = ranks.copy()
            ranks[starts] = np.maximum.accumulate(unsorted_idx * is_group_start)
            tied = np.flatnonzero(
                ~(is_group_start & np.append(is_group_start[1:], True))
            )
            unsorted_idx = unsorted_idx[tied]
            starts = starts[tied]
            keys = (
                ranks[starts].astype(np.int64) << 32
                | ranks[starts + (1 << len(ranks_by_level))]
            )
            ranks_by_level.append(ranks)
        return cls(suffixes, ranks_by_level)

    def ranges(self, level: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each start, the half-open range of ``suffixes`` sharing its first ``2 ** level`` symbols."""
        range_starts = self.names[level][starts]
        return range_starts, range_starts + np.bincount(self.names[level])[range_starts]

    def match_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of the suffixes at positions ``left < right``."""
        length = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self.names))):
            length += (ranks[left + length] == ranks[right + length]) * (1 << level)
        return length

    def match_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length of the prefixes ending just before ``left < right``."""
        length = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self.names))):
            next_length = length + (1 << level)
            is_match = ranks.take(left - next_length, mode="clip") == ranks.take(
                right - next_length, mode="clip"
            )
            length = np.where(is_match & (next_length <= left), next_length, length)
        return length
