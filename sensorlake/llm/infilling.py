"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) and its inverse.

Each text is split at two points and the middle segment is moved to the end, so that a left-to-right
model learns to infill. Split points fall on character, word, sentence or line boundaries.

Each task indexes the character classes of its texts in a wavelet matrix. Summing rank queries over
the classes that terminate a unit gives the number of boundaries in any range, and a binary search on
that count finds the byte offset of each split point. Texts are never decoded or tokenized.
"""

from dataclasses import dataclass
from enum import Enum, IntEnum
from itertools import product
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.joins import temp_column_name
from sensorlake.llm.texts import (
    from_utf8,
    to_utf8,
    make_arrow_udf,
    sanitize_text,
    with_struct_fields,
)
from sensorlake.llm.wavelet import WaveletMatrix


class CharClass(IntEnum):
    """Character class, assigned to a character's last UTF-8 byte. Its other bytes are ``UNFINISHED``."""

    UNFINISHED, NON_ASCII, LETTER, DIGIT, SYMBOL, FULL_STOP, BLANK, NEWLINE = range(8)


class SplitUnit(Enum):
    """Split granularity, defined by the classes that terminate a unit. The end of the text also terminates one."""

    CHARACTER = tuple(CharClass)[1:]
    WORD = (CharClass.BLANK, CharClass.NEWLINE)
    SENTENCE = (CharClass.FULL_STOP, CharClass.NEWLINE)
    LINE = (CharClass.NEWLINE,)


_ASCII_CLASSES = {
    CharClass.LETTER: ascii_letters,
    CharClass.DIGIT: digits,
    CharClass.FULL_STOP: ".!?",
    CharClass.BLANK: " \t\v\f\r",
    CharClass.NEWLINE: "\n",
}
_SEGMENT_SCHEMA = "n long, prefix string, middle string, suffix string, prefix_chars long, middle_chars long"


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: split unit, percentage of texts transformed, suffix-first share of those, and sentinels.

    Change ``seed`` to sample different split points and formats, e.g. for another training epoch.
    """

    unit: SplitUnit = SplitUnit.CHARACTER
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        for (index, mark), (other_index, other) in product(
            enumerate(self.marks), repeat=2
        ):
            overlaps = any(
                other.startswith(mark[start:]) for start in range(1, len(mark))
            )
            if overlaps or (index != other_index and mark in other):
                raise ValueError(
                    f"the marks {mark!r} and {other!r} overlap, so no text could be restored"
                )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM, adding ``output``, ``form``, the unit count ``n``, ``prefix_chars`` and ``middle_chars``.

    The ``psm`` form is prefix, suffix and middle, each preceded by its sentinel, and ``spm`` swaps the
    first two. A ``plain`` output is the unchanged text, with null lengths. Null texts, empty texts and
    texts containing a sentinel are always ``plain``. If the split points coincide, the middle is empty.

    Sampling depends only on the seed and ``doc_id``, so duplicate rows and retried tasks produce the
    same output. A null id is hashed as an empty string. Long texts are not truncated, empty input gives
    empty output, and input columns with the same names as the output columns are overwritten.
    """
    text = sanitize_text()
    temp_col = temp_column_name()
    first_split_draw, second_split_draw, apply_draw, form_draw = _random_draws(
        config.seed
    )
    split_udf = make_arrow_udf(
        lambda texts, *draws: _split_texts(texts, np.array(draws), config.unit),
        _SEGMENT_SCHEMA,
    )
    docs = with_struct_fields(
        docs,
        F.struct(split_udf(text, first_split_draw, second_split_draw).alias(temp_col)),
    )

    segments = F.col(temp_col)
    prefix, suffix, middle = (
        F.concat(F.lit(mark), segments[name])
        for mark, name in zip(config.marks, ("prefix", "suffix", "middle"))
    )
    is_plain = (segments["n"] == 0) | (apply_draw % 100 >= config.percent)
    for mark in config.marks:
        is_plain |= text.contains(mark)
    form = (
        F.when(is_plain, "plain")
        .when(form_draw % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    output = (
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(text)
    )
    lengths = {
        name: F.when(F.col("form") != "plain", segments[name])
        for name in ("prefix_chars", "middle_chars")
    }
    return (
        docs.withColumns({"n": segments["n"], "form": form})
        .withColumns({**lengths, "output": output})
        .drop(temp_col)
    )


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from a FIM ``output`` and its ``form``."""

    def extract_between(start_mark: str, end_mark: str) -> Column:
        return F.substring_index(F.substring_index(output, end_mark, 1), start_mark, -1)

    prefix_mark, suffix_mark, middle_mark = config.marks
    middle = F.substring_index(output, middle_mark, -1)
    return (
        F.when(
            form == "psm",
            F.concat(
                extract_between(prefix_mark, suffix_mark),
                middle,
                extract_between(suffix_mark, middle_mark),
            ),
        )
        .when(
            form == "spm",
            F.concat(
                extract_between(prefix_mark, middle_mark),
                middle,
                extract_between(suffix_mark, prefix_mark),
            ),
        )
        .otherwise(output)
    )


def _random_draws(seed: int) -> list[Column]:
    """Derive four deterministic 32-bit pseudorandom values per document from ``seed`` and ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), sanitize_text("doc_id")), 256)
    return [
        F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]


def _split_texts(texts: pa.Array, draws: np.ndarray, unit: SplitUnit) -> list:
    """Split each text into the ``_SEGMENT_SCHEMA`` fields, using two rows of ``draws`` to pick the split points."""
    data, offsets = to_utf8(texts)
    index = WaveletMatrix(_classify_bytes(data), max(CharClass).bit_length())
    starts, ends = offsets[:-1], offsets[1:]
    n_units = _count_boundaries(index, unit, starts, np.maximum(starts, ends - 1)) + (
        ends > starts
    )
    middle_starts, suffix_starts = (
        _find_unit_offsets(index, unit, starts, ends, counts)
        for counts in np.sort(draws % (n_units + 1), axis=0)
    )
    segments = from_utf8(
        data,
        np.append(np.column_stack([starts, middle_starts, suffix_starts]), len(data)),
    )
    return [
        n_units,
        *(segments.take(np.arange(i, len(segments), 3)) for i in range(3)),
        _count_boundaries(index, SplitUnit.CHARACTER, starts, middle_starts),
        _count_boundaries(index, SplitUnit.CHARACTER, middle_starts, suffix_starts),
    ]


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    lookup_table = np.repeat([CharClass.SYMBOL, CharClass.NON_ASCII], 128).astype(
        np.uint8
    )
    for char_class, characters in _ASCII_CLASSES.items():
        lookup_table[list(characters.encode())] = char_class
    classes = lookup_table[data]
    classes[:-1][(data[1:] & 0xC0) == 0x80] = CharClass.UNFINISHED
    return classes


def _count_boundaries(
    index: WaveletMatrix, unit: SplitUnit, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return sum(index.rank(char_class, starts, ends) for char_class in unit.value)


def _find_unit_offsets(
    index: WaveletMatrix,
    unit: SplitUnit,
    starts: np.ndarray,
    ends: np.ndarray,
    target_counts: np.ndarray,
) -> np.ndarray:
    """Binary search each text for the first byte offset after ``target_counts`` boundaries, or else its end."""
    low, high = starts, ends
    while (low < high).any():
        mid = (low + high) // 2
        reached_target = _count_boundaries(index, unit, starts, mid) >= target_counts
        low = np.where(reached_target, low, np.minimum(mid + 1, high))
        high = np.where(reached_target, mid, high)
    return low
