"""Document quality filtering by count-based heuristics and per-language perplexity outliers.

Gibberish and text in the wrong language have much higher perplexity than typical prose. Padding,
keyword lists and all-caps text have much lower perplexity, so both an upper and a lower bound apply.
The trigram model captures rare words, word order and punctuation, and uses characters for scripts
written without spaces.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.joins import join_lookup
from sensorlake.llm.kneser_ney import count_ngrams
from sensorlake.llm.texts import as_bytes, combine_hashes, to_utf8, sanitize_text
from sensorlake.llm.token_chunks import TextCounts, hash_byte_ranges
from sensorlake.sources.scratch import materialize, temporary_workspace

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE_AND_CONTINUATIONS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 5
_MAD_TO_SIGMA = 1.4826
_ENTROPY_COLUMNS = ("entropy", "fresh_entropy", "fresh_word_entropy")


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds, and band widths in robust standard deviations of per-language log perplexity.

    Perplexity is noisier for short texts, so the bands widen below about ``steady_chars``
    characters. ``min_deviation`` stops the bands from collapsing for languages with few texts.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    deviations_below: float = 3.0
    deviations_above: float = 3.0
    steady_chars: int = 3000
    min_deviation: float = 0.01


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``kept``, and perplexities with their bounds.

    Duplicates of a text lower its ``perplexity``, so it has only an upper bound. ``fresh_perplexity``
    treats each of the text's trigrams as new to the corpus and has both bounds. Many near-duplicates
    lower it too, so its lower bound is 1 for a text that is mostly repeated in other texts. Predictable
    symbols can mask unlikely words in a per-token mean, so ``word_perplexity``, the fresh perplexity
    of the words alone, also has an upper bound. A text with only symbols fails. Bounds are inclusive.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in five-word windows that occur more than once.
    One model per ``lang`` is trained on all of ``docs``. The bands are computed from the distinct
    texts that pass the base rules, so heavily duplicated texts do not skew them.

    Null, empty and blank texts have zero counts and null perplexities, and fail. Long texts are not
    truncated. A null ``lang`` is treated as a separate language. Duplicate rows and null ids are
    preserved, and empty input gives empty output. Other columns are ignored.
    """
    texts = docs.select(
        "doc_id", sanitize_text("lang").alias("lang"), F.col("text").cast("string")
    )
    batch_metrics = [
        _compute_metrics(texts.filter(F.col("lang").isin(batch)))
        for batch in _batch_languages(texts)
    ]
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    metrics = reduce(DataFrame.union, batch_metrics).withColumn(
        "base_failed", base_failed
    )

    def compute_bound(column: str, deviations: float) -> Column:
        return F.col(f"{column}_centre") + deviations * F.col(
            f"{column}_deviation"
        ) * _short_text_factor(rules)

    entropy, fresh_entropy, word_entropy = map(F.col, _ENTROPY_COLUMNS)
    max_entropy, max_fresh, max_word = (
        compute_bound(name, rules.deviations_above) for name in _ENTROPY_COLUMNS
    )
    min_fresh = F.when(2 * entropy < fresh_entropy, 0).otherwise(
        compute_bound("fresh_entropy", -rules.deviations_below)
    )
    in_bounds = (
        (entropy <= max_entropy)
        & fresh_entropy.between(min_fresh, max_fresh)
        & (word_entropy <= max_word)
    )
    log_perplexities = {
        "perplexity": entropy,
        "max_perplexity": max_entropy,
        "fresh_perplexity": fresh_entropy,
        "min_fresh_perplexity": min_fresh,
        "max_fresh_perplexity": max_fresh,
        "word_perplexity": word_entropy,
        "max_word_perplexity": max_word,
    }
    return join_lookup(
        metrics, _compute_entropy_bands(metrics, rules), ["lang"], "left"
    ).select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        F.coalesce(in_bounds & ~F.col("base_failed"), F.lit(False)).alias("kept"),
        *(F.exp(value).alias(name) for name, value in log_perplexities.items()),
    )


def compute_base_counts(texts: pa.Array) -> list[Sequence[int]]:
    """Return one column of per-text counts for each entry in ``BASE_COUNTS``."""
    data, offsets = to_utf8(texts)
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    starts, last_offsets = (
        np.flatnonzero(edges & is_word_byte)
        for edges in (is_boundary[:-1], is_boundary[1:])
    )
    n_words = np.diff(np.searchsorted(starts, offsets))
    n_repeat_words = _count_repeated_words(
        hash_byte_ranges(data, starts, last_offsets + 1 - starts), n_words
    )
    return [
        n_words,
        *zip(*map(_count_characters_and_lines, as_bytes(texts))),
        n_repeat_words,
    ]


def _count_characters_and_lines(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(text.translate(None, _WHITE_SPACE_AND_CONTINUATIONS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def _count_repeated_words(word_hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Count the words covered by a window that repeats within each text. Windows are compared by 64-bit hash."""
    text_idx = np.repeat(np.arange(len(n_words)), n_words)
    n_windows = max(len(word_hashes) - _REPEAT_WINDOW + 1, 0)
    windows = combine_hashes(
        text_idx[:n_windows],
        *(word_hashes[i : i + n_windows] for i in range(_REPEAT_WINDOW)),
    )
    starts = np.flatnonzero(text_idx[:n_windows] == text_idx[_REPEAT_WINDOW - 1 :])
    sorted_windows = np.sort(windows[starts])
    duplicates = pa.array(
        sorted_windows[1:].compress(sorted_windows[1:] == sorted_windows[:-1])
    )
    starts = starts.compress(
        pc.is_in(windows[starts], duplicates).to_numpy(zero_copy_only=False)
    )
    covered = np.zeros(len(word_hashes), bool)
    covered[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return np.bincount(text_idx.compress(covered), minlength=len(n_words))


def _batch_languages(texts: DataFrame) -> list[list[str]]:
    """Group languages into at most three batches, each a single language or at most half of the corpus.

    N-gram counts are independent across languages, so one batch's model can be deleted from disk
    before the next is built.
    """
    sizes = Counter(
        dict(
            texts.groupBy("lang").agg(F.sum(F.octet_length("text"))).fillna(0).collect()
        )
    )
    max_batch_bytes = sizes.total() / 2
    batches = [[]]
    batch_bytes = 0
    for language, size in sizes.most_common():
        if batches[-1] and batch_bytes + size > max_batch_bytes:
            batches.append([])
            batch_bytes = 0
        batches[-1].append(language)
        batch_bytes += size
    return batches


def _compute_metrics(texts: DataFrame) -> DataFrame:
    """Compute each row's counts and entropies in a single scan of ``texts``."""
    keyed_texts = texts.withColumns(
        {"text_key": F.xxhash64("lang", "text"), "n_chars": F.length("text")}
    )
    counts = TextCounts(BASE_COUNTS, compute_base_counts)
    with temporary_workspace(texts.sparkSession, "language-model") as workspace:
        return materialize(
            count_ngrams(keyed_texts, workspace, counts).held_out_entropies(),
            "measures",
        )


def _short_text_factor(rules: QualityRules) -> Column:
    return F.sqrt(1 + F.try_divide(F.lit(rules.steady_chars), F.col("n_chars")))


def _compute_entropy_bands(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the median and scaled median absolute deviation (MAD) of each entropy, per language.

    Rounding leaves a few thousand distinct values, so the exact medians only merge small histograms.
    """
    passing = metrics.filter(~F.col("base_failed")).select(
        "lang", "text_key", "n_chars", *_ENTROPY_COLUMNS
    )
    passing = materialize(
        passing.dropDuplicates(["lang", "text_key"]), "distinct-texts"
    )
    medians, deviations = [], []
    for column in _ENTROPY_COLUMNS:
        medians.append(F.median(F.round(column, 3)).alias(f"{column}_centre"))
        abs_deviation = F.abs(
            F.col(column) - F.col(f"{column}_centre")
        ) / _short_text_factor(rules)
        deviation = F.greatest(
            _MAD_TO_SIGMA * F.median(F.round(abs_deviation, 4)),
            F.lit(rules.min_deviation),
        )
        deviations.append(deviation.alias(f"{column}_deviation"))
    medians = passing.groupBy("lang").agg(*medians)
    return (
        join_lookup(passing, medians, ["lang"])
        .groupBy(*medians.columns)
        .agg(*deviations)
    )
