"""Tests for the suffix array and periodic run detection against brute-force references."""

from fractions import Fraction
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from sensorlake.llm.periodic_runs import RunRule, find_character_runs, find_runs
from sensorlake.llm.queries import periodic_run_digests
from sensorlake.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def reference_periodic_runs(
    words: list, rule: RunRule = RunRule()
) -> list[tuple[int, int, int]]:
    token_ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                token_ids[period:] == token_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        meets_min_length = lengths >= max(rule.min_words, rule.min_repeats * period)
        for span in zip(
            starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(words: list[str], runs: list[tuple]) -> str:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def reference_digests(words: list[str]) -> tuple:
    runs = reference_periodic_runs(words)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    texts = "".join("%d,%d,%d\n" % run for run in runs), reference_collapse_runs(
        words, runs
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def generate_nested_repeats(seed: int) -> list[str]:
    """Generate randomly truncated nested repeats over a three-word vocabulary."""
    rng, words = Random(seed), []
    for _ in range(rng.randint(1, 4)):
        words = (words[:150] + rng.choices("abc", k=rng.randint(1, 3))) * rng.randint(
            2, 14
        )
        max_trim = min(len(words) // 3, 80)
        words = words[rng.randint(0, max_trim) : len(words) - rng.randint(0, max_trim)]
    return (
        rng.choices("abc", k=rng.randint(0, 5))
        + words[:800]
        + rng.choices("abc", k=rng.randint(0, 5))
    )


@pytest.mark.parametrize("seed", range(5))
def test_suffixes_are_sorted(seed):
    symbols = [*map(ord, generate_nested_repeats(seed)), 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert SuffixArray.of(np.array(symbols)).suffixes.tolist() == expected


@pytest.mark.parametrize(
    "rule", [RunRule(), RunRule(1, 3), RunRule(50, 3), RunRule(10, 7)], ids=str
)
def test_word_runs_match_brute_force(spark, rule):
    texts = [generate_nested_repeats(n) for n in range(600)] + [
        Random(n).choices("ab", k=n) for n in range(300)
    ]
    # Boundary cases per period: minimum-length runs and runs one word too short, with and without a nested repeat.
    for period in range(1, 70):
        for pattern in (
            [f"w{i}" for i in range(period)],
            ["b" if i == period // 3 else "a" for i in range(period)],
        ):
            texts += [(pattern * 50)[: rule.shortest(period) - trim] for trim in (0, 1)]
    actual = collect_by_doc_id(
        find_runs(
            create_documents_df(spark, list(enumerate(map(" ".join, texts)))), rule
        )
    )
    for n, words in enumerate(texts):
        runs = reference_periodic_runs(words, rule)
        assert (list(map(tuple, actual[n].runs)), actual[n].collapsed) == (
            runs,
            reference_collapse_runs(words, runs),
        )


def test_handles_edge_case_rows_and_very_long_runs(spark):
    passage = generate_text(5, 20_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "é\t" * 200_000),
        (2, f"start {' '.join([passage] * 5)}"),
        (3, "a a a"),
        (4, "a a a"),
    ]
    actual = find_runs(
        with_conflicting_columns(create_documents_df(spark, rows), "runs", "collapsed")
    ).collect()
    assert sorted(((row.doc_id, row.text) for row in actual), key=str) == sorted(
        rows, key=str
    )
    runs = {row.doc_id: list(map(tuple, row.runs)) for row in actual if row.runs}
    assert runs == {1: [(0, 200_000, 1)], 2: [(1, 100_000, 20_000)]}
    collapsed = {row.doc_id: row.collapsed for row in actual}
    assert [collapsed[n] for n in (1, 2, 901, 902, 903, 905)] == [
        "é",
        f"start {passage}",
        "",
        "",
        "",
        LONG_TEXT,
    ]
    assert find_runs(create_documents_df(spark, [(1, None)])).first()[2:] == ([], "")
    assert periodic_run_digests(create_documents_df(spark, [])).collect() == []


def test_most_repeated_run_and_digests_match_reference(spark):
    texts = [
        list("abababab" "x" "cdecdecdecde"),
        list("abcabcabcabca" "x" "dededededx"),
        [],
        *map(generate_nested_repeats, range(40)),
    ]
    actual = collect_by_doc_id(
        periodic_run_digests(
            create_documents_df(spark, list(enumerate(map(" ".join, texts))))
        )
    )
    assert [tuple(actual[n])[1:6] for n in range(3)] == [
        (2, 0, 8, 2, 4000),
        (2, 14, 9, 2, 4500),
        (0, *[None] * 4),
    ]
    assert [tuple(actual[n])[1:] for n in range(len(texts))] == list(
        map(reference_digests, texts)
    )


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="three or more"):
        RunRule(min_repeats=2)


def test_character_runs_match_brute_force(spark):
    rule = RunRule(8, 3)
    alphabets = ("abc", "哈😀é", " \n\0")
    texts = [
        "".join(generate_nested_repeats(n)).translate(
            str.maketrans("abc", alphabets[n % 3])
        )
        for n in range(300)
    ]
    actual = collect_by_doc_id(
        find_character_runs(create_documents_df(spark, list(enumerate(texts))), rule)
    )
    for n, text in enumerate(texts):
        runs = reference_periodic_runs(list(map(ord, text)), rule)
        assert (list(map(tuple, actual[n].runs)), actual[n].collapsed) == (
            runs,
            reference_collapse_runs(list(text), runs)[::2],
        )


def test_detects_run_without_whitespace_among_edge_case_rows(spark):
    rows = [
        (1, "开始\n" + "点击这里。" * 30_000),
        *EDGE_CASE_ROWS,
        (2, "1000000  stays"),
    ]
    actual = find_character_runs(
        with_conflicting_columns(
            create_documents_df(spark, rows).coalesce(1), "runs", "collapsed"
        )
    ).collect()
    assert [(row.doc_id, row.text) for row in actual] == rows
    assert (list(map(tuple, actual[0].runs)), actual[0].collapsed) == (
        [(3, 150_000, 5)],
        "开始\n点击这里。",
    )
    assert all(
        row.runs == [] and row.collapsed == (row.text or "") for row in actual[1:]
    )
    assert find_character_runs(create_documents_df(spark, [(1, None)])).first()[2:] == (
        [],
        "",
    )
    assert find_character_runs(create_documents_df(spark, [])).collect() == []
