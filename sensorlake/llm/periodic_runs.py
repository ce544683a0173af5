"""Find and collapse periodic runs (maximal repetitions) of words or characters in a text.

Runs are found by internal pattern matching (Kociumaka, Radoszewski, Rytter and Waleń, 2015). The
words are split into blocks of 2, 4, 8 and so on. A run always contains a whole block about as long as its
period, and that block occurs again one period later. Each block is therefore looked up in the window
that follows it, using wavelet matrix successor queries over the block's suffix array range.
Occurrences this close together form an arithmetic progression, which yields at most four candidate
periods regardless of its length. Each candidate is then extended in both directions.

Excluding sorting, this takes O(n log n) time for a text of n words, even if all words are identical.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.suffix_array import SuffixArray
from sensorlake.llm.texts import (
    SLICE_BYTES,
    Words,
    from_utf8,
    lengths_to_offsets,
    to_utf8,
    make_arrow_udf,
    sanitize_text,
    with_struct_fields,
)
from sensorlake.llm.wavelet import WaveletMatrix

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
# Sized so that a character-level slice has no more tokens than a full word-level slice.
_CHARACTER_SLICE_BYTES = SLICE_BYTES // 8


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: it must span at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError("blocks find only runs of three or more repeats")

    def shortest(self, periods: np.ndarray) -> np.ndarray:
        """Return the minimum run length for each period."""
        return np.maximum(self.min_words, self.min_repeats * periods)

    def first_period(self, level: int) -> int:
        """Return the period from which every run contains a block of ``2 ** level`` words and its next copy."""
        required_length = 2 * (1 << level) - 1
        period = -(-required_length // (self.min_repeats - 1))
        return 1 if required_length + period - 1 <= self.min_words else period


def find_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add a ``runs`` column, sorted by start and then period, and a ``collapsed`` text column.

    Words are split on ASCII whitespace and indexed from 0. A run has a ``start``, a ``length`` and its
    smallest ``period``, and is maximal: no adjacent word extends it. All runs are reported, including
    overlapping and nested ones. Collapsing drops every word that lies after the first period of any
    run, and joins the remaining words with single spaces.

    A null, empty or blank text has no runs and collapses to an empty string. Long texts are searched in
    full, using a few hundred bytes per word. Every row gets a result, regardless of its id or duplicates.
    Empty input gives empty output, and existing columns with these names are overwritten.
    """
    search_udf = make_arrow_udf(
        lambda texts: _search_runs(Words.of(texts), len(texts), " ", rule),
        _RESULT_SCHEMA,
    )
    return with_struct_fields(docs, search_udf(sanitize_text()))


def find_character_runs(docs: DataFrame, rule: RunRule = RunRule(20)) -> DataFrame:
    """Find runs like :func:`find_runs`, treating every code point, including whitespace, as a word.

    This detects repetition in scripts written without spaces and inside very long words. ``collapsed`` is
    the original text minus the dropped characters. Nulls, duplicate rows and column name conflicts are
    handled as in :func:`find_runs`.
    """
    return with_struct_fields(
        docs,
        make_arrow_udf(
            lambda texts: _search_character_runs(texts, rule), _RESULT_SCHEMA
        )(sanitize_text()),
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repeats, compared exactly, or null if there is none. Ties go to the first."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def _search_character_runs(texts: pa.Array, rule: RunRule) -> list[pa.Array]:
    chunk_ids = to_utf8(texts)[1][:-1] // _CHARACTER_SLICE_BYTES
    chunks = (
        texts[start:end]
        for start, end in pairwise(
            np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
        )
    )
    return list(
        map(
            pa.concat_arrays,
            zip(
                *(
                    _search_runs(_tokenize_characters(chunk), len(chunk), "", rule)
                    for chunk in chunks
                )
            ),
        )
    )


def _tokenize_characters(texts: pa.Array) -> Words:
    data, offsets = to_utf8(texts)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    encoded = from_utf8(data, np.append(starts, len(data))).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(offsets, starts, "right") - 1,
    )


def _search_runs(
    words: Words, n_texts: int, separator: str, rule: RunRule
) -> list[pa.Array]:
    """Find and collapse runs in a batch of texts. Each text gets a disjoint alphabet and a unique end sentinel."""
    word_offsets = lengths_to_offsets(np.bincount(words.text_index, minlength=n_texts))
    symbol_offsets = word_offsets + np.arange(len(word_offsets))
    word_positions = np.arange(len(words.codes)) + words.text_index
    symbols = -1 - np.arange(symbol_offsets[-1])
    symbols[word_positions] = words.text_index * len(words.vocabulary) + words.codes

    starts, lengths, periods = _compute_runs(symbols, rule)
    relative_starts = (
        starts - symbol_offsets[np.searchsorted(symbol_offsets, starts, "right") - 1]
    )
    runs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], ["start", "length", "period"]
    )

    start_counts, end_counts = (
        np.bincount(starts + offset, minlength=len(symbols))
        for offset in (periods, lengths)
    )
    retained_indices = np.flatnonzero(
        np.cumsum(start_counts - end_counts)[word_positions] == 0
    )
    retained_words = _to_list_array(
        np.searchsorted(retained_indices, word_offsets),
        words.vocabulary.take(words.codes[retained_indices]),
    )
    collapsed = pc.binary_join(
        retained_words, pa.scalar(separator, words.vocabulary.type)
    )
    return [_to_list_array(np.searchsorted(starts, symbol_offsets), runs), collapsed]


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _compute_runs(symbols: np.ndarray, rule: RunRule) -> np.ndarray:
    """Return the starts, lengths and periods of all runs, sorted by start and period."""
    suffix_array = SuffixArray.of(symbols)
    wavelet = WaveletMatrix(suffix_array.suffixes, len(symbols).bit_length())
    run_batches = [np.zeros((3, 0), np.int64)]
    for level in range(len(suffix_array.names)):
        period_range = range(rule.first_period(level), rule.first_period(level + 1))
        for window_start in range(0, len(period_range), 1 << level):
            for blocks, periods in _iter_candidates(
                suffix_array,
                wavelet,
                level,
                period_range[window_start : window_start + (1 << level)],
            ):
                left_extension = suffix_array.match_before(blocks, blocks + periods)
                lengths = (
                    left_extension
                    + periods
                    + suffix_array.match_after(blocks, blocks + periods)
                )
                run_batches.append(
                    np.array([blocks - left_extension, lengths, periods])[
                        :, lengths >= rule.shortest(periods)
                    ]
                )
    # Deduplicate by start and length: multiples of a run's period give the same span and sort after it.
    runs = np.concatenate(run_batches, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _iter_candidates(
    suffix_array: SuffixArray, wavelet: WaveletMatrix, level: int, shifts: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield starts of ``2 ** level``-symbol blocks and their candidate periods among up to ``2 ** level`` ``shifts``."""
    blocks = np.arange(0, len(suffix_array.suffixes), 1 << level)
    lo, hi = suffix_array.ranges(level, blocks)
    blocks, lo, hi = (values[hi - lo > 1] for values in (blocks, lo, hi))
    occurrence = blocks + shifts.start - 1
    for i in range(3):
        next_occurrence = wavelet.successor(occurrence + 1, lo, hi)
        in_window = next_occurrence < blocks + shifts.stop
        if not in_window.any():
            return
        blocks, lo, hi = blocks[in_window], lo[in_window], hi[in_window]
        occurrence, step = (
            next_occurrence[in_window],
            next_occurrence[in_window] - occurrence[in_window],
        )
        if i < 2:
            yield blocks, occurrence - blocks

    # With three occurrences, the block itself has period `step`. A run with a longer period must align
    # the position where this shorter periodicity breaks with the next such position.
    for match_length, direction in (
        (suffix_array.match_after, 1),
        (suffix_array.match_before, -1),
    ):
        length_diff = match_length(occurrence, occurrence + step) - match_length(
            blocks, blocks + step
        )
        periods = occurrence - blocks + direction * length_diff
        in_bounds = (
            (periods >= shifts.start)
            & (periods < shifts.stop)
            & (blocks + periods < len(suffix_array.suffixes))
        )
        yield blocks[in_bounds], periods[in_bounds]
