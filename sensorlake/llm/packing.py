"""Compact binary encoding of integer arrays for storage and shuffles.

Each integer is split into 7-bit varint groups, and groups of equal significance are compressed together
as a byte plane. Small counts and deltas between sorted hashes then compress to near their entropy.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import zstandard

from sensorlake.llm.texts import lengths_to_offsets

_CONTINUATION_BIT = 0x80
# Byte sequences in a plane repeat only by chance, and encoding such matches costs more than it saves.
_FAST_ZSTD_PARAMS = {"strategy": zstandard.STRATEGY_FAST, "min_match": 7, "hash_log": 6}
_LARGE_COUNT = 3


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize non-empty arrays of non-negative integers to compressed bytes."""
    compressor = zstandard.ZstdCompressor(
        compression_params=zstandard.ZstdCompressionParameters(**_FAST_ZSTD_PARAMS)
    )
    planes = []
    for values in arrays:
        values = values.astype(np.min_scalar_type(int(values.max())))
        while len(values):
            has_more = values >= _CONTINUATION_BIT
            planes.append(
                compressor.compress(
                    values.astype(np.uint8) | has_more.view(np.uint8) << 7
                )
            )
            values = (values if has_more.all() else values.compress(has_more)) >> 7
    return np.array([len(planes), *map(len, planes)], "<u4").tobytes() + b"".join(
        planes
    )


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of :func:`pack` into int64 arrays."""
    decompressor = zstandard.ZstdDecompressor()
    arrays = []
    planes = []
    plane_sizes = np.frombuffer(packed, "<u4", int.from_bytes(packed[:4], "little"), 4)
    payload = memoryview(packed)[4 + plane_sizes.nbytes :]
    for start, end in pairwise(lengths_to_offsets(plane_sizes)):
        planes.append(
            np.frombuffer(decompressor.decompress(payload[start:end]), np.uint8)
        )
        if planes[-1].max() < _CONTINUATION_BIT:
            arrays.append(_merge_byte_planes(planes))
            planes = []
    return arrays


def encode_counters(counters: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Dictionary-encode equal-length count arrays so they compress better.

    Most counts are small, and counts at the same index are correlated. Each index therefore gets one code
    for all of its counts, ranked by frequency, and only large counts are stored separately.
    """
    patterns = np.zeros(len(counters[0]), np.uint16)
    for counter in reversed(counters):
        patterns = patterns << 2 | np.minimum(counter, _LARGE_COUNT).astype(np.uint16)
    frequencies = np.bincount(patterns)
    by_frequency = np.argsort(-frequencies)
    large_counts = (
        np.append(0, counter.compress(counter >= _LARGE_COUNT)) for counter in counters
    )
    return [
        by_frequency[: np.count_nonzero(frequencies)],
        np.argsort(by_frequency)[patterns],
        *large_counts,
    ]


def decode_counters(encoded: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Restore the count arrays encoded by :func:`encode_counters`."""
    patterns, codes, *large_counts = encoded
    counters = [
        (patterns >> 2 * i & _LARGE_COUNT)[codes] for i in range(len(large_counts))
    ]
    for counter, values in zip(counters, large_counts):
        counter[np.flatnonzero(counter == _LARGE_COUNT)] = values[1:]
    return counters


def _merge_byte_planes(planes: list[np.ndarray]) -> np.ndarray:
    values = planes[-1].astype(np.int64)
    for plane in planes[-2::-1]:
        high_bits = values << 7
        values = (plane & _CONTINUATION_BIT - 1).astype(np.int64)
        values[
            (
                ...
                if len(high_bits) == len(plane)
                else np.flatnonzero(plane >= _CONTINUATION_BIT)
            )
        ] |= high_bits
    return values
