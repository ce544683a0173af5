"""Encode texts as chunks of token hashes that a language model can scan in multiple passes.

A token is a run of letters and digits, or any other single character except ASCII whitespace. In
scripts without spaces, every character is a token. Case is preserved and the vocabulary is open.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.llm.hash_arrays import DistinctValues, distinct_keys
from sensorlake.llm.packing import pack, unpack
from sensorlake.llm.texts import (
    UNSPACED_SCRIPTS,
    lengths_to_offsets,
    iter_slices,
    to_utf8,
    sanitize_text,
)

# Soft limit: a chunk is flushed after the slice of texts that takes it past this many tokens.
CHUNK_TOKENS = 1_750_000

_CHUNK_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "lang": pa.string(),
        "size": pa.int64(),
        "tokens": pa.binary(),
        "rows": pa.binary(),
    }
)
_TOKEN_MASK = (1 << 48) - 1
# The standard SplitMix64 multipliers.
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_SINGLE_CHAR_TOKEN_PATTERN = UNSPACED_SCRIPTS + r"|[^\x00-\x7f\pL\pM\pN]"
_BLANK, _SYMBOL, _IN_WORD = range(3)
_BYTE_KINDS = bytes(
    (
        _IN_WORD
        if byte > 0x7F or bytes([byte]).isalnum()
        else _BLANK if bytes([byte]).isspace() else _SYMBOL
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class TextCounts:
    """Per-text integer metrics computed during chunking. ``compute`` returns one column per name."""

    names: Sequence[str] = ()
    compute: Callable[[pa.Array], Sequence] = lambda texts: ()


@dataclass(frozen=True)
class Chunk:
    """Concatenated texts of one language. Each begins with a zero token at its offset in ``starts``."""

    number: int
    language: str
    vocabulary: np.ndarray
    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Chunk":
        deltas, codes, lengths = unpack(table["tokens"][0].as_py())
        vocabulary = (np.cumsum(deltas) & _TOKEN_MASK).view(np.uint64)
        starts = lengths_to_offsets(lengths)[:-1]
        return cls(
            table["chunk"][0].as_py(),
            table["lang"][0].as_py(),
            vocabulary,
            codes.astype(np.int32),
            starts,
        )

    @cached_property
    def tokens(self) -> np.ndarray:
        return self.vocabulary[self.codes]

    @property
    def is_word(self) -> np.ndarray:
        """Mask of the tokens that are neither a start-of-text marker nor an ASCII symbol."""
        return self.tokens > 0x7F

    def means(self, values: np.ndarray, mask: np.ndarray) -> pa.Array:
        """Return each text's mean of ``values`` where ``mask`` is true, or null if nothing is selected."""
        sums, counts = (
            np.add.reduceat(arr, self.starts, dtype=float)
            for arr in (np.where(mask, values, 0), mask)
        )
        return pa.array(sums / np.maximum(counts, 1), mask=counts == 0)

    def ngrams(self, order: int, shards: int) -> DistinctValues:
        """Return the keys of the n-grams ending at each position. N-grams never cross text boundaries."""
        hashes = unigram_hashes = _mix64(self.vocabulary.copy())[self.codes]
        for _ in range(1, order):
            hashes = np.roll(hashes, 1)
            hashes *= _SPLITMIX_MULTIPLIERS[0]
            hashes += unigram_hashes
            hashes[self.starts] = 0
        return distinct_keys(hashes, shards)

    def keyed(self, order: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted n-gram keys and the index of the key that ends at each position."""
        if order == 1:
            unigrams = distinct_keys(_mix64(self.vocabulary.copy()), shards)
            return unigrams.values(), unigrams.places()[self.codes]
        ngrams = self.ngrams(order, shards)
        return ngrams.values(), ngrams.places()


def build_chunks(docs: DataFrame, counts: TextCounts) -> DataFrame:
    """Group ``text`` into chunks by ``lang``, with their ``size`` in tokens, without a shuffle.

    Each chunk stores all columns except ``text``, plus the ``counts``, for :func:`read_chunk_rows`.
    """
    sanitized_df = docs.withColumns(
        {"lang": sanitize_text("lang"), "text": sanitize_text()}
    )
    return sanitized_df.mapInArrow(
        partial(_iter_chunks, counts, CHUNK_TOKENS), from_arrow_schema(_CHUNK_SCHEMA)
    )


def read_chunk_rows(table: pa.Table) -> pa.Table:
    """Deserialize the rows stored in a chunk, one per text."""
    return pa.ipc.open_stream(table["rows"][0].as_py()).read_all()


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text as a zero followed by its 48-bit token hashes.

    Returns the concatenated sequences and their lengths. An ASCII symbol hashes to its byte value.
    """
    data, offsets = to_utf8(
        pc.replace_substring_regex(texts, _SINGLE_CHAR_TOKEN_PATTERN, r" \0 ")
    )
    byte_kinds = np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_kinds[1:] + byte_kinds[:-1] != 2 * _IN_WORD
    is_boundary[offsets] = True
    starts, ends = (
        np.flatnonzero(mask & (byte_kinds != _BLANK))
        for mask in (is_boundary[:-1], is_boundary[1:])
    )
    token_offsets = np.searchsorted(starts, offsets)
    hashes = (
        hash_byte_ranges(data, starts, ends + 1 - starts).view(np.int64) & _TOKEN_MASK
    )
    hashes = np.where(byte_kinds[starts] == _SYMBOL, data[starts], hashes)
    return np.insert(hashes, token_offsets[:-1], 0), np.diff(token_offsets) + 1


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash ranges of ``data`` in 8-byte blocks, mixing each block with the remaining byte count."""
    uint64_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    n_blocks = (lengths + 7) >> 3
    block_offsets = lengths_to_offsets(n_blocks)
    range_index = np.repeat(np.arange(len(starts)), n_blocks)
    consumed = 8 * (np.arange(len(range_index)) - block_offsets[range_index])
    remaining = (lengths[range_index] - consumed).view(np.uint64)
    blocks = uint64_windows[starts[range_index] + consumed] << 8 * (
        8 - np.minimum(remaining, 8)
    )
    prefix_sums = np.cumsum(_mix64(_mix64(blocks) + remaining))
    return np.diff(prefix_sums[block_offsets[1:] - 1], prepend=np.uint64(0))


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def _iter_chunks(
    counts: TextCounts, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_ids = count(TaskContext.get().partitionId() << 32)
    buffers = defaultdict(list)
    sizes = defaultdict(int)

    def flush_largest_buffer() -> pa.RecordBatch:
        language = max(sizes, key=sizes.get)
        del sizes[language]
        return _pack_chunk(next(chunk_ids), language, *zip(*buffers.pop(language)))

    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            for language in batch["lang"][row_slice].unique().to_pylist():
                rows = batch[row_slice].filter(
                    pc.equal(batch["lang"][row_slice], language)
                )
                tokens, lengths = hash_tokens(rows["text"])
                for name, column in zip(counts.names, counts.compute(rows["text"])):
                    rows = rows.append_column(name, pa.array(column, pa.int64()))
                buffers[language].append((tokens, lengths, rows.drop_columns("text")))
                sizes[language] += len(tokens)
            while sizes and (
                max(sizes.values()) > limit or sum(sizes.values()) > 3 * limit
            ):
                yield flush_largest_buffer()
    while sizes:
        yield flush_largest_buffer()


def _pack_chunk(
    number: int, language: str, tokens: Sequence, lengths: Sequence, rows: Sequence
) -> pa.RecordBatch:
    encoded = pa.array(np.concatenate(tokens)).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    # Sort by descending frequency bucket, then by hash, so both codes and vocabulary deltas compress well.
    order = np.argsort(
        vocabulary - (np.frexp(np.bincount(codes))[1].astype(np.int64) << 48)
    )
    code_mapping = np.empty(len(order), np.int32)
    code_mapping[order] = np.arange(len(order))
    packed = pack(
        np.diff(vocabulary[order], prepend=0) & _TOKEN_MASK,
        code_mapping[codes],
        np.concatenate(lengths),
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows[0].schema) as writer:
        writer.write_table(pa.Table.from_batches(rows).combine_chunks())
    return pa.record_batch(
        [[number], [language], [len(codes)], [packed], [sink.getvalue().to_pybytes()]],
        _CHUNK_SCHEMA,
    )
