"""Utilities for vectorized text processing over size-bounded Arrow slices."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

# A slice ends at whichever limit is reached first. A text larger than SLICE_BYTES gets its own slice.
SLICE_BYTES = 2 << 20
SLICE_ROWS = 1024

# Arrow regex character class for scripts that do not separate words with spaces.
UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(column: str = "text") -> Column:
    """Convert nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def make_arrow_udf(
    compute: Callable[..., Sequence], schema_ddl: str
) -> Callable[..., Column]:
    """Wrap ``compute`` in an Arrow UDF that returns a struct with the schema ``schema_ddl``.

    ``compute`` receives one Arrow array per argument, sliced according to the value sizes of the
    first, and returns one array or list per struct field.
    """
    schema = StructType.fromDDL(schema_ddl)
    struct_type = to_arrow_type(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0]):
                results = compute(*(column[row_slice] for column in columns))
                arrays = [
                    _as_arrow(values, field.type)
                    for values, field in zip(results, struct_type)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=list(struct_type))

    return F.arrow_udf(process_batches, schema)


def _as_arrow(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive ``struct`` expression into columns, replacing any with the same names."""
    field_names = df.select(struct).schema[0].dataType.names
    replaced_names = {name.lower() for name in field_names}
    passthrough_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in replaced_names
    ]
    # The generator blocks predicate pushdown, which would otherwise evaluate the struct twice.
    return df.select(*passthrough_cols, F.inline(F.array(struct)))


def quoted_col(name: str) -> Column:
    """Return the column named exactly ``name``, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive, size-bounded row slices that cover a string or list array."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    end_offsets = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        limit = SLICE_BYTES + (end_offsets[start - 1] if start else 0)
        stop = min(
            max(int(np.searchsorted(end_offsets, limit, "right")), start + 1),
            start + SLICE_ROWS,
        )
        yield slice(start, stop)
        start = stop


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a size-bounded model together with its code. Each worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickledModel(cloudpickle.dumps(model)))


@dataclass(frozen=True)
class _PickledModel:
    pickled: bytes

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    _, offsets, data = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets, offset_dtype)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of :func:`to_utf8`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to UTF-8 ``bytes``, whose ``split`` and ``lower`` methods are ASCII-only."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert the lengths of consecutive segments to boundary offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts, split on ASCII whitespace."""

    vocabulary: pa.Array
    codes: np.ndarray
    text_index: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_non_empty = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(is_non_empty).dictionary_encode()
        text_index = pc.list_parent_indices(word_lists).filter(is_non_empty)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_index.to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word."""
        vocabulary_hashes = map(xxh3_64_intdigest, as_bytes(self.vocabulary))
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[
            self.codes
        ]


def combine_hashes(seed: np.ndarray | int, *hashes: np.ndarray) -> np.ndarray:
    """Combine equal-length arrays of 64-bit hashes element-wise. The result is order-sensitive."""
    combined = np.zeros(len(hashes[0]), np.uint64) + np.asarray(seed, np.uint64)
    for hash_array in hashes:
        combined *= _ODD_MULTIPLIER
        combined += hash_array
    return combined
