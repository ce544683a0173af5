"""Detect and redact personal data (PII).

Strict patterns find the certain matches. High-recall generators then produce candidate spans, which may
overlap. Boosted trees score each candidate on its format and context, and candidates whose calibrated
probability reaches the threshold for their kind are also redacted, highest probability first.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.boosting import BoostedTrees, fit_calibration, fit_trees, sigmoid
from sensorlake.llm.personal_spans import (
    KINDS,
    N_FEATURES,
    TRIGGER_PATTERN,
    Span,
    features,
    find_spans,
)
from sensorlake.llm.texts import (
    broadcast_model,
    make_arrow_udf,
    sanitize_text,
    with_struct_fields,
)

_FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>"
# Ordered so that ties in cost resolve to the conservative choice, a threshold near the middle.
_THRESHOLDS = np.array([0.4, 0.5, 0.3, 0.6, 0.2, 0.7, 0.8, 0.9])


@dataclass(frozen=True)
class SpanClassifier:
    """Boosted trees with a linear calibration of their log odds and one decision threshold per kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        slope, intercept = self.calibration
        return sigmoid(slope * self.trees.log_odds(feature_matrix) + intercept)


def fit_span_classifier(
    examples: DataFrame, max_candidates: int = 30_000, false_negative_cost: float = 2.0
) -> SpanClassifier:
    """Train on texts labelled with ground-truth ``spans``, an array of ``kind``, ``start`` and ``end``.

    At most ``max_candidates`` candidates are sampled, by lowest hash. A quarter of the texts is held
    out to calibrate the probabilities and tune the thresholds, with a false negative costing
    ``false_negative_cost`` times as much as a false positive. Null spans are treated as no spans. If
    there are no candidates to train on, the classifier rejects every candidate.
    """
    label_udf = make_arrow_udf(
        _label_candidates, "candidates array<struct<features: binary, label: boolean>>"
    )
    sample = (
        examples.select(
            F.xxhash64(sanitize_text()).alias("text_hash"),
            F.posexplode(label_udf(sanitize_text(), F.col("spans")).candidates),
        )
        .sort(F.xxhash64("text_hash", "pos"), "col")
        .limit(max_candidates)
        .select("col.*", (F.pmod("text_hash", F.lit(4)) == 0).alias("held_out"))
        .toArrow()
    )
    feature_matrix = _to_feature_matrix(sample["features"].to_pylist())
    labels, held_out = (
        sample[name].to_numpy().astype(bool) for name in ("label", "held_out")
    )
    trees = fit_trees(feature_matrix[~held_out], labels[~held_out])
    feature_matrix = feature_matrix[held_out]
    labels = labels[held_out]
    thresholds = np.full(len(KINDS), np.inf)
    model = SpanClassifier(
        trees, fit_calibration(trees.log_odds(feature_matrix), labels), thresholds
    )
    predictions = model.probabilities(feature_matrix)[:, None] >= _THRESHOLDS
    costs = np.where(labels[:, None], false_negative_cost * ~predictions, predictions)
    for kind in np.unique(feature_matrix[labels, 0]):
        thresholds[kind] = _THRESHOLDS[
            costs[feature_matrix[:, 0] == kind].sum(axis=0).argmin()
        ]
    return model


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add a ``findings`` column, sorted by start and then ``KINDS`` order, and a ``redacted`` text column.

    A finding has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``certain`` flag and a
    ``probability``. Certain findings of different kinds may overlap. Any other finding overlaps only
    certain findings that it fully contains. Redaction replaces each group of overlapping findings with
    a placeholder such as ``[EMAIL]``. Ties between overlapping candidates go to the earliest one.

    Null and empty texts have no findings and are unchanged. Each row is scanned independently and in
    full, so duplicate rows and null ids need no special handling. Existing columns with these names
    are overwritten.
    """
    classifier_broadcast = broadcast_model(docs.sparkSession, classifier)
    scan_udf = make_arrow_udf(
        lambda texts: _scan_texts(classifier_broadcast.value, texts),
        f"findings {_FINDINGS_SCHEMA}, redacted string",
    )
    scanned = with_struct_fields(docs, scan_udf(sanitize_text()))
    return scanned.withColumn("redacted", F.coalesce("redacted", "text"))


def _scan_texts(classifier: SpanClassifier, texts: pa.Array) -> list:
    matched_rows = np.flatnonzero(pc.match_substring_regex(texts, TRIGGER_PATTERN))
    matched_texts = dict(zip(matched_rows, texts.take(matched_rows).to_pylist()))
    lines = [
        (row, *line_spans)
        for row, text in matched_texts.items()
        for line_spans in find_spans(text)
    ]
    feature_vectors = [
        bytes(features(matched_texts[row], span))
        for row, _, spans in lines
        for span in spans
    ]
    probabilities = iter(
        classifier.probabilities(_to_feature_matrix(feature_vectors)).tolist()
    )

    findings = [[] for _ in range(len(texts))]
    redacted = [None] * len(texts)
    for row, certain_spans, candidates in lines:
        scored = [(span, next(probabilities)) for span in candidates]
        accepted = [
            (span, p) for span, p in scored if p >= classifier.thresholds[span.kind]
        ]
        findings[row] += _select_spans(certain_spans, accepted)
    for row, text in matched_texts.items():
        redacted[row] = _redact(text, findings[row]) if findings[row] else None
    return [findings, redacted]


def _select_spans(
    certain_spans: list[Span], accepted: list[tuple[Span, float]]
) -> list[tuple]:
    """Return a line's certain spans plus non-conflicting accepted candidates, chosen greedily by probability."""
    selected = [(span, True, 1.0) for span in certain_spans]
    certain_interior = (
        {pos for span in certain_spans for pos in range(span.start + 1, span.end)}
        if accepted
        else set()
    )
    certain_bounds = {(span.start, span.end) for span in certain_spans}
    covered = set()
    for span, probability in sorted(accepted, key=lambda item: (-item[1], item[0])):
        positions = range(span.start, span.end)
        splits_certain_span = (
            span.start in certain_interior or span.end in certain_interior
        )
        if (
            not splits_certain_span
            and (span.start, span.end) not in certain_bounds
            and covered.isdisjoint(positions)
        ):
            covered.update(positions)
            selected.append((span, False, probability))
    return [
        (KINDS[span.kind], span.start, span.end, *rest)
        for span, *rest in sorted(selected)
    ]


def _redact(text: str, findings: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _label_candidates(texts: pa.Array, truths: pa.Array) -> list:
    labelled = []
    for text, ground_truth in zip(texts.to_pylist(), truths.to_pylist()):
        true_spans = {
            (span["start"], span["kind"], span["end"])
            for span in ground_truth or ()
            if span
        }
        candidate_spans = (
            span for _, candidates in find_spans(text) for span in candidates
        )
        labelled.append(
            [
                (
                    bytes(features(text, s)),
                    (s.start, KINDS[s.kind], s.end) in true_spans,
                )
                for s in candidate_spans
            ]
        )
    return [labelled]


def _to_feature_matrix(feature_vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(feature_vectors), np.uint8).reshape(-1, N_FEATURES)
