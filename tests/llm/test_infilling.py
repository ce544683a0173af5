"""Tests for the fill-in-the-middle transformation and the wavelet matrix it uses to find split points."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import queries
from sensorlake.llm.infilling import (
    InfillingConfig,
    SplitUnit,
    fill_in_middle,
    restore_text,
)
from sensorlake.llm.wavelet import NO_SUCCESSOR, WaveletMatrix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)

UNIT_PATTERNS = {
    SplitUnit.CHARACTER: r"(?s).",
    SplitUnit.WORD: r"[^ \t-\r]*[ \t-\r]|[^ \t-\r]+",
    SplitUnit.SENTENCE: r"[^.!?\n]*[.!?\n]|[^.!?\n]+",
    SplitUnit.LINE: r"[^\n]*\n|[^\n]+",
}


def reference_infilling(
    doc_id: int | None, text: str | None, unit: SplitUnit = SplitUnit.CHARACTER
) -> tuple:
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    middle_start, middle_end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    if draws[3] % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 500])
def test_wavelet_queries_match_linear_scans(size):
    rng = np.random.default_rng(size)
    symbols = rng.integers(0, 32, size)
    starts, ends = np.sort(rng.integers(0, size + 1, (2, 300)), axis=0)
    limits = rng.integers(0, 40, 300)
    index = WaveletMatrix(symbols, 5)
    segments = [symbols[start:end] for start, end in zip(starts, ends)]
    assert index.rank(7, starts, ends).tolist() == [
        (segment == 7).sum() for segment in segments
    ]
    assert index.count_below(limits, starts, ends).tolist() == [
        (segment < limit).sum() for segment, limit in zip(segments, limits)
    ]
    successors = [
        min(segment[segment >= limit], default=NO_SUCCESSOR)
        for segment, limit in zip(segments, limits)
    ]
    assert index.successor(limits, starts, ends).tolist() == successors


@pytest.mark.parametrize("unit", SplitUnit)
def test_infilling_matches_reference_and_round_trips(spark, unit):
    fragments = [
        "a",
        "7",
        "é",
        "中",
        "😀",
        "é",
        " ",
        "\n",
        "\r",
        ".",
        "\0",
        "<",
        "<S",
        "M>",
        "P",
    ]
    rows = [
        (n - 5, "".join(Random(n).choices(fragments, k=n % 40))) for n in range(400)
    ]
    rows += [(500, "has <M> inside"), (2**62, "x"), *EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "form", "output", "prefix", "n"
    )
    result_df = fill_in_middle(docs_df, InfillingConfig(unit)).withColumn(
        "back", restore_text(F.col("output"), F.col("form"))
    )
    expected = [
        (*row, *reference_infilling(*row, unit), row[1] or "", "mine") for row in rows
    ]
    columns = (
        "doc_id",
        "text",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output",
        "back",
        "prefix",
    )
    assert sorted(map(tuple, result_df.select(*columns).collect()), key=str) == sorted(
        expected, key=str
    )
    assert {row[3] for row in expected} == {"plain", "psm", "spm"} and any(
        row[5] == 0 for row in expected
    )


def test_supports_custom_sentinels_and_rates(spark):
    config = InfillingConfig(SplitUnit.LINE, 100, 100, 7, "[pre]", "[suf]", "[mid]")
    result_df = fill_in_middle(
        create_documents_df(spark, [(n, "one\n<P>\nthree") for n in range(20)]), config
    )
    rows = result_df.withColumn(
        "back", restore_text(F.col("output"), F.col("form"), config)
    ).collect()
    assert all(row.output.startswith("[suf]") and row.back == row.text for row in rows)
    assert {row.prefix_chars for row in rows} <= {0, 4, 8, 13}


@pytest.mark.parametrize("mark", ["", "<S>", "##", "S", "x<"])
def test_rejects_ambiguous_sentinels(mark):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(prefix_mark=mark)


def test_digests_match_reference_on_exported_documents(spark, exported):
    expected = []
    for doc in queries.read_table(spark, exported, "documents").collect():
        *metadata, output = reference_infilling(doc.doc_id, doc.text)
        expected.append(
            (
                doc.doc_id,
                *metadata,
                *(sha256(t.encode()).hexdigest() for t in (output, doc.text or "")),
            )
        )
    assert sorted(
        map(tuple, queries.infilling_digests(spark, exported).collect())
    ) == sorted(expected)
