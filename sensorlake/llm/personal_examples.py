"""Synthetic training data for the span classifier, for use when no real labelled data is available.

All values are randomly generated. Each text mixes personal data in common formats with hard negatives
such as dates, versions and order numbers, with or without a preceding cue word.
"""

from collections.abc import Iterator
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlake.llm.personal_spans import (
    NON_PERSONAL_CUES,
    PERSONAL_CUES,
    iban_remainder,
    passes_luhn,
)

# Placeholders: # is any digit, N a digit from 2 to 9, h a hexadecimal digit and w a word.
_PERSONAL_FORMATS = {
    "email": (
        "w@w.com",
        "w.w##@w.org",
        "wé@w.de",
        "w @ w.net",
        "w [at] w [dot] com",
        "w(at)w.fr",
        "w at w dot org",
    ),
    "ip": (
        "1##.1#.#.1##",
        "N#.1##.N#.N",
        "2hhh:hhh:hhhh::hhhh",
        "2hhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "+1 (###) N##-####",
        "+N# ## #### ####",
        "+N###########",
        "0N ## ## ## ##",
        "0N## #######",
        "0N# #### ####",
        "(0N#) #######",
    ),
    "national_id": ("1##-##-####", "4##-##-####", "5## ## ####"),
    "iban": (
        "CC00##################",
        "CC00 #### #### #### #### ##",
        "CC00 CCCC #### #### #### ##",
    ),
}
# These formats are labelled as personal data only when preceded by a personal cue word.
_AMBIGUOUS_FORMATS = {
    "phone": ("N##N######", "N##-####", "N## ### ###"),
    "national_id": ("3########",),
}
_NON_PERSONAL_FORMATS = (
    "20##-0N-1#",
    "1#.0N.19##",
    "0N/1#/20##",
    "20##-0N-1# 1#:N#:N#",
    "1#:N#:N#",
    "19##-20##",
    "N ### ###",
    "N.###.###.###",
    "N.#######",
    "$N######",
    "978-#-##-######-#",
    "17########",
    "17###########",
    "N.#.#.N####",
    "N## N## N## N##",
    "N# N# N# N# N# N#",
    "19## 19## 20## 20##",
    "w@N.#.#",
    "w @ w",
    "hhhhhhhh########hhhh",
    "w################w",
    "w_N#########",
    "w/N#######/w",
    "0000000000000000",
    "N##.N##.N##.N##",
    "#######",
    "####################",
)
_SEPARATORS = (" ",) * 8 + (
    ", ",
    ". ",
    ": ",
    "\n",
    " | ",
    "!! ",
    "*** ",
    "### ",
    "$$$ ",
    "%%% ",
    "; ",
)


def generate_labelled_examples(spark: SparkSession, count: int = 3000) -> DataFrame:
    """Generate ``count`` rows of ``text`` with ground-truth ``spans``. Deterministic for a given count."""
    schema = StructType.fromDDL(
        "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_generate_example(Random(seed)) for seed in batch["id"].to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return spark.range(count).mapInArrow(generate_batches, schema)


def _generate_example(rng: Random) -> dict:
    text, spans = "", []
    for _ in range(rng.randint(1, 4)):
        cue, kind, value = _generate_mention(rng)
        words = [_fill_template(rng, "w") for _ in range(rng.choice((0, 1, 4, 7)))]
        words += [cue, *["is"] * rng.randint(0, 1)] if cue else []
        text += "".join(word + rng.choice(_SEPARATORS) for word in words)
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + rng.choice(_SEPARATORS)
    return {"text": text.rstrip() if rng.random() < 0.5 else text, "spans": spans}


def _generate_mention(rng: Random) -> tuple[str | None, str | None, str]:
    """Return a random ``(cue, kind, value)``. The cue is optional, and the kind is None for non-personal values."""
    personal_cue = rng.choice(PERSONAL_CUES)
    non_personal_cue = rng.choice(NON_PERSONAL_CUES)
    draw = rng.random()
    if draw < 0.5:
        kind = rng.choice(tuple(_PERSONAL_FORMATS))
        value = _apply_checksum(
            rng, kind, _fill_template(rng, rng.choice(_PERSONAL_FORMATS[kind]))
        )
        return rng.choice((personal_cue, None, None)), kind, value
    if draw < 0.65:
        kind = rng.choice(tuple(_AMBIGUOUS_FORMATS))
        cue = rng.choice((personal_cue, non_personal_cue, None))
        return (
            cue,
            kind if cue == personal_cue else None,
            _fill_template(rng, rng.choice(_AMBIGUOUS_FORMATS[kind])),
        )
    if draw < 0.75:
        formats = _PERSONAL_FORMATS[rng.choice(("card", "national_id"))] + (
            "N##-N##-####",
        )
        return non_personal_cue, None, _fill_template(rng, rng.choice(formats))
    return (
        rng.choice((non_personal_cue, None)),
        None,
        _fill_template(rng, rng.choice(_NON_PERSONAL_FORMATS)),
    )


def _fill_template(rng: Random, template: str) -> str:
    alphabets = {
        "#": "0123456789",
        "N": "23456789",
        "h": "0123456789abcdef",
        "C": ascii_uppercase,
    }

    def fill_placeholder(placeholder: str) -> str:
        if placeholder == "w":
            return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8)))
        return rng.choice(alphabets.get(placeholder, placeholder))

    return "".join(map(fill_placeholder, template))


def _apply_checksum(rng: Random, kind: str, value: str) -> str:
    """Set valid check digits on all IBANs but only half of the cards, as a mistyped card still identifies its holder."""
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    if kind == "card" and rng.random() < 0.5:
        payload = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + next(
            check_digit
            for check_digit in "0123456789"
            if passes_luhn(payload + check_digit)
        )
    return value
