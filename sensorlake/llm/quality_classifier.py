"""Document quality scoring with k-nearest neighbours in a latent semantic (LSA) space.

Each text is represented as a bag of hashed terms: words, word shapes and repetition features. The
space is a truncated SVD of the labelled texts' TF-IDF matrix (Deerwester et al., 1990). The labelled
vectors are broadcast, and documents are compared with all of them by brute force, in blocks.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.texts import (
    Words,
    combine_hashes,
    broadcast_model,
    to_utf8,
    make_arrow_udf,
    sanitize_text,
    with_struct_fields,
)

_WORD_TERMS, _SHAPE_TERMS = 640, 382
_SAME_AS_PREVIOUS = _WORD_TERMS + _SHAPE_TERMS
_SEEN_TRIGRAM = _WORD_TERMS + _SHAPE_TERMS + 1
N_TERMS = _SEEN_TRIGRAM + 1

_BLOCK_ROWS = 128
# Similarities within this tolerance are ties, so floating-point summation order does not matter.
_TIE_TOLERANCE = 1e-9
_BYTE_SHAPES = np.frombuffer(
    bytes.maketrans(
        (ascii_lowercase + ascii_uppercase + digits).encode()
        + bytes(range(0x80, 0x100)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 0x80,
    ),
    np.uint8,
)


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model: labelled unit ``vectors`` and the ``projection`` from term weights to LSA space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest neighbours."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        queries = _l2_normalize(compute_term_weights(texts) @ self.projection)
        block_starts = range(0, len(queries), _BLOCK_ROWS)
        return np.concatenate(
            [self._vote(queries[start : start + _BLOCK_ROWS]) for start in block_starts]
        )

    def _vote(self, queries: np.ndarray) -> np.ndarray:
        similarities = queries @ self.vectors.T
        kth = max(len(self.labels) - self.neighbours, 0)
        cutoffs = np.maximum(
            np.partition(similarities, kth)[:, kth] - _TIE_TOLERANCE, _TIE_TOLERANCE
        )
        query_idx, neighbour_idx = np.nonzero(similarities >= cutoffs[:, None])
        weights = np.bincount(
            query_idx, similarities[query_idx, neighbour_idx], len(queries)
        )
        votes = np.bincount(
            query_idx,
            similarities[query_idx, neighbour_idx] * self.labels[neighbour_idx],
            len(queries),
        )
        base_rate = np.full(len(queries), self.labels.mean())
        return np.divide(votes, weights, out=base_rate, where=weights > 0).round(9)


def fit_neighbours(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4096,
    dimensions: int = 64,
    neighbours: int = 5,
) -> NeighbourModel:
    """Fit a model on at most ``max_examples`` of the ``docs`` that have a 0 or 1 ``label`` in ``labels``.

    Examples are sampled deterministically by lowest ``doc_id`` hash. The sample size bounds the cost
    of fitting (4 KB per example) and the broadcast size. Null ids, null labels and labels with no
    matching document are ignored. Multiple labels for one document are averaged, and duplicate rows
    count once.
    """
    sampled_labels = (
        labels.filter(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .sort(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    terms_udf = make_arrow_udf(
        lambda texts: [[row.tobytes() for row in compute_term_weights(texts)]],
        "terms binary",
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", terms_udf(sanitize_text()).terms.alias("terms"))
        .distinct()
        .sort(F.xxhash64("doc_id"), "doc_id", "terms")
        .limit(max_examples)
        .toArrow()
    )
    weights = np.frombuffer(
        b"".join(examples["terms"].to_pylist()), np.float32
    ).reshape(-1, N_TERMS)
    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    tfidf = _l2_normalize(weights * idf)
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    eigenvectors = eigenvectors[:, eigenvalues > _TIE_TOLERANCE][:, -dimensions:]
    projection = idf[:, None] * eigenvectors
    return NeighbourModel(
        projection,
        _l2_normalize(weights @ projection),
        examples["label"].to_numpy(),
        neighbours,
    )


def score_quality(
    docs: DataFrame, model: NeighbourModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    The score depends only on the text. All neighbours tied with the k-th nearest get a vote. A text
    that is not similar to any example, such as a null or blank one, gets the mean training label, or
    0.5 if there were no examples. Duplicate rows are all scored. Existing ``score`` and ``predicted``
    columns are overwritten.
    """
    scored = with_struct_fields(docs, _score_column(docs, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: NeighbourModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows for which :func:`score_quality` predicts 1, preserving all columns."""
    return docs.filter(_score_column(docs, model).score >= threshold)


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix of ``sqrt(term count / word count)``, with one row per text."""
    words = Words.of(texts)
    hashes = words.hashes()
    text_idx = words.text_index
    same_text = text_idx[1:] == text_idx[:-1]
    repeated_word_rows = text_idx[1:][same_text & (hashes[1:] == hashes[:-1])]
    is_valid_trigram = same_text[1:] & same_text[:-1]
    trigrams = combine_hashes(0, hashes[:-2], hashes[1:-1], hashes[2:])[
        is_valid_trigram
    ]
    # Pack the text index into the high bits so that one sort groups each text's duplicate trigrams.
    keys = np.sort(
        text_idx[2:][is_valid_trigram] << 48
        | (trigrams >> np.uint64(16)).astype(np.int64)
    )
    repeated_trigram_rows = keys[1:][keys[1:] == keys[:-1]] >> 48

    flat_indices = [
        text_idx * N_TERMS + (hashes % np.uint64(_WORD_TERMS)).astype(np.int64),
        text_idx * N_TERMS + _compute_shape_terms(words.vocabulary)[words.codes],
        repeated_word_rows * N_TERMS + _SAME_AS_PREVIOUS,
        repeated_trigram_rows * N_TERMS + _SEEN_TRIGRAM,
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * N_TERMS
    ).reshape(-1, N_TERMS)
    n_words = np.maximum(np.bincount(text_idx, minlength=len(texts)), 1)
    return np.sqrt(counts / n_words[:, None]).astype(np.float32)


def _compute_shape_terms(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's shape: the character classes of its first and last two bytes, e.g. ``Aa.`` or ``A!!``."""
    data, offsets = to_utf8(vocabulary)
    first, last = offsets[:-1], offsets[1:] - 1
    char_classes = (
        _BYTE_SHAPES[data[pos]].astype(np.uint64)
        for pos in (first, np.maximum(last - 1, first), last)
    )
    return _WORD_TERMS + (
        combine_hashes(1, *char_classes) % np.uint64(_SHAPE_TERMS)
    ).astype(np.int64)


def _score_column(docs: DataFrame, model: NeighbourModel) -> Column:
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return make_arrow_udf(
        lambda texts: [model_broadcast.value.scores(texts)], "score double"
    )(sanitize_text())


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > _TIE_TOLERANCE, norms, np.inf)
