"""Compute exact token counts for every prefix of a text using dynamic programming.

Dropping the last token of a valid BPE encoding leaves the valid encoding of a shorter prefix. Each
prefix therefore ends in the unique token that can follow the encoding of the text before it, and
its count is that shorter prefix's count plus one. The resulting table gives the token count at any
truncation point and the longest prefix within any budget, without ever encoding the text.
"""

from array import array
from bisect import bisect_right
from itertools import accumulate, pairwise
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.automaton import START_STATE, Automaton
from sensorlake.llm.texts import (
    lengths_to_offsets,
    broadcast_model,
    to_utf8,
    make_arrow_udf,
    sanitize_text,
    with_struct_fields,
)
from sensorlake.llm.tokenizer import BpeTokenizer, ChunkMapper, load_tokenizer


def count_tokens(docs: DataFrame, tokenizer_path: str, budget: int = 512) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, ``over_limit``, ``fit_chars`` and ``fit_tokens``.

    The last two describe the longest prefix that has at most ``budget`` tokens when encoded on its
    own. A special token's string inside a text counts as one token. A null or empty text yields
    all zeros. Each row is counted independently and in full, so duplicate rows and null IDs need
    no special handling. Input columns with the same names as the output columns are replaced.
    """
    if budget < 0:
        raise ValueError("the budget must not be negative")
    counter_broadcast = _broadcast_token_counter(docs.sparkSession, tokenizer_path)

    def compute_counts(texts: pa.Array) -> list:
        tables = _build_prefix_tables(counter_broadcast.value, texts)
        totals = np.array([table[-1] for table in tables])
        # Counts are not monotonic: adding a character can lower them, so look past the first overflow.
        fit_chars = [np.flatnonzero(table <= budget)[-1] for table in tables]
        fit_tokens = [table[length] for table, length in zip(tables, fit_chars)]
        return [pc.binary_length(texts), totals, totals > budget, fit_chars, fit_tokens]

    schema_ddl = "n_bytes long, n_tokens long, over_limit boolean, fit_chars long, fit_tokens long"
    return with_struct_fields(
        docs, make_arrow_udf(compute_counts, schema_ddl)(sanitize_text())
    )


def prefix_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``prefix_tokens``, where element ``n`` is the token count of the first ``n`` characters.

    Persist it to query later with :func:`longest_prefix_within_budget`. A null or empty text yields ``[0]``.
    """
    counter_broadcast = _broadcast_token_counter(docs.sparkSession, tokenizer_path)
    prefix_udf = make_arrow_udf(
        lambda texts: [_build_prefix_tables(counter_broadcast.value, texts)],
        "prefix_tokens array<int>",
    )
    return with_struct_fields(docs, prefix_udf(sanitize_text()))


def longest_prefix_within_budget(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within ``budget``, using precomputed counts."""
    return F.array_max(
        F.transform(
            prefix_tokens, lambda count, length: F.when(count <= budget, length)
        )
    )


def _broadcast_token_counter(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    tokenizer = load_tokenizer(tokenizer_path)
    if tokenizer.normalizer or tokenizer.word_end or not tokenizer.decodes_bytes:
        raise ValueError(
            "prefix counts need a tokenizer that encodes every byte as it stands"
        )
    return broadcast_model(
        spark, ChunkMapper(tokenizer, _word_increments, _chunk_increments, np.int16)
    )


def _build_prefix_tables(
    increment_mapper: ChunkMapper, texts: pa.Array
) -> list[np.ndarray]:
    increments, offsets = increment_mapper(texts)
    prefix_sums = np.zeros(len(increments) + 1, np.int32)
    np.cumsum(increments, out=prefix_sums[1:])
    return [
        prefix_sums[start : end + 1] - prefix_sums[start]
        for start, end in pairwise(offsets)
    ]


def _word_increments(
    tokenizer: BpeTokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-character token count deltas for a batch of words, and the word lengths."""
    data, offsets = to_utf8(words)
    is_char_end = np.append(data[1:] & 0xC0 != 0x80, True)
    counts = tokenizer.paths.arcs(data, offsets).counts[is_char_end]
    lengths = pc.utf8_length(words).to_numpy()
    increments = np.diff(counts, prepend=0)
    word_starts = lengths_to_offsets(lengths)[:-1]
    increments[word_starts] = counts[word_starts]
    return increments, lengths


def _count_word_prefix_tokens(automaton: Automaton, word: str | int) -> list[int]:
    """Return the token count of every prefix of a word, indexed by length in bytes."""
    if isinstance(word, int):
        return [0, 1]
    lookup_token = automaton.inner_tokens.get
    gaps = automaton.gaps
    columns = automaton.columns
    targets = automaton.targets
    counts, prefix_gaps = [0], [gaps[START_STATE]]
    for end in range(1, len(word) + 1):
        start = end - 1
        token = lookup_token(word[start])
        while token is None or bisect_right(prefix_gaps[start], columns[token]) & 1:
            start -= 1
            token = lookup_token(word[start:end])
        counts.append(counts[start] + 1)
        prefix_gaps.append(gaps[targets[token]])
    return counts


def _chunk_increments(tokenizer: BpeTokenizer, chunk: str) -> bytes:
    """Return the change in prefix token count at each character of ``chunk``, as packed int16."""
    table, total = [0], 0
    prev_source, total_before_prev = "", 0
    for word, source in tokenizer.words(chunk):
        counts = _count_word_prefix_tokens(tokenizer.automaton, word)
        if isinstance(word, int):
            prefix_counts = [1] * len(source)
        elif source.isascii():
            prefix_counts = counts[1:]
        else:
            prefix_counts = [
                counts[n_bytes]
                for n_bytes in accumulate(len(c.encode()) for c in source)
            ]
        if total:
            prefix_counts = [total + count for count in prefix_counts]
        for split_pos in _find_unstable_splits(word, source, prev_source):
            tail_words = tokenizer.words(prev_source + source[:split_pos])
            prefix_counts[split_pos - 1] = total_before_prev + sum(
                _count_word_prefix_tokens(tokenizer.automaton, tail_word)[-1]
                for tail_word, _ in tail_words
            )
        table += prefix_counts
        prev_source, total_before_prev, total = source, total, total + counts[-1]
    return array("h", map(sub, table[1:], table)).tobytes()


def _find_unstable_splits(word: str | int, source: str, prev_source: str) -> range:
    """Return the positions where truncating a word changes how it and the previous word are split.

    A partial special token or contraction is ordinary text, and a whitespace run keeps its last
    character when no word follows.
    """
    if isinstance(word, int) or (source[0] == "'" and len(source) == 3):
        return range(1, len(source))
    return (
        range(1, 2) if source[0].isspace() and prev_source[-1:].isspace() else range(0)
    )
