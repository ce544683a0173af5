"""BPE encoding and decoding using the tokenization automaton.

Both are narrow transformations (no shuffle) and match the ``tokenizers`` library when it is
configured to neither add nor skip special tokens.
"""

from array import array
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.texts import (
    broadcast_model,
    to_utf8,
    make_arrow_udf,
    sanitize_text,
    with_struct_fields,
)
from sensorlake.llm.tokenizer import (
    SYMBOL_TO_BYTE,
    BpeTokenizer,
    ChunkMapper,
    load_tokenizer,
)


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, and optionally the text ``decoded`` from those ids.

    Special token strings in a text are encoded as those tokens. A null or empty text has no tokens.
    Rows are encoded independently and without truncation, so duplicate rows and null ids need no
    special handling. Input columns with the same names as the output columns are overwritten.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    encoder = ChunkMapper(tokenizer, _encode_words, _encode_chunk, np.int32)
    codec_bc = broadcast_model(docs.sparkSession, (encoder, _build_decoder(tokenizer)))

    def encode_batch(texts: pa.Array) -> list:
        to_ids, to_text = codec_bc.value
        ids, offsets = to_ids(texts)
        id_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        return [
            id_lists,
            np.diff(offsets),
            *([to_text(id_lists)] if with_decoded else []),
        ]

    output_schema = "token_ids array<int>, n_tokens long" + (
        ", decoded string" if with_decoded else ""
    )
    return with_struct_fields(
        docs, make_arrow_udf(encode_batch, output_schema)(sanitize_text())
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add the text ``decoded`` from ``token_ids``. Null lists count as empty; null or unknown ids are skipped."""
    decoder_bc = broadcast_model(
        df.sparkSession, _build_decoder(load_tokenizer(tokenizer_path))
    )
    ids = F.coalesce(F.col("token_ids").cast("array<long>"), F.array())
    return with_struct_fields(
        df,
        make_arrow_udf(lambda lists: [decoder_bc.value(lists)], "decoded string")(ids),
    )


def _encode_words(
    tokenizer: BpeTokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_utf8(words)
    return tokenizer.paths.arcs(data, offsets).encodings(offsets)


def _encode_chunk(tokenizer: BpeTokenizer, chunk: str) -> bytes:
    ids = array("i")
    for word, _ in tokenizer.words(chunk):
        ids.extend(
            [word] if isinstance(word, int) else tokenizer.automaton.encode(word)
        )
    return ids.tobytes()


def _build_decoder(tokenizer: BpeTokenizer) -> Callable[[pa.Array], pa.Array]:
    """Build a batch decoder. If the tokenizer file defines none, join labels with spaces, like ``tokenizers``."""
    if not tokenizer.decodes_bytes:
        return partial(_decode_labels, tokenizer.labels, " ")

    def label_to_bytes(label: str) -> bytes:
        is_byte_level = set(label) <= SYMBOL_TO_BYTE.keys()
        return (
            bytes(map(SYMBOL_TO_BYTE.get, label)) if is_byte_level else label.encode()
        )

    labels = [label and label_to_bytes(label) for label in tokenizer.labels.to_pylist()]
    return partial(_decode_bytes, pa.array(labels, pa.binary()))


def _decode_labels(
    labels: pa.Array, separator: str | bytes, lists: pa.Array
) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    tokens = labels.take(pa.array(ids, mask=(ids < 0) | (ids >= len(labels))))
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    if tokens.null_count:
        offsets = np.searchsorted(np.flatnonzero(tokens.is_valid()), offsets)
    token_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens.drop_null())
    return pc.binary_join(token_lists, pa.scalar(separator, labels.type))


def _decode_bytes(labels: pa.Array, lists: pa.Array) -> pa.Array:
    byte_strings = _decode_labels(labels, b"", lists).to_pylist()
    return pa.array(
        [data.decode(errors="replace") for data in byte_strings], pa.string()
    )
