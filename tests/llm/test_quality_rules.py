"""Tests for the quality rules and the Kneser-Ney language model they use."""

import re
from collections import Counter
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from sensorlake.llm import hash_arrays, kneser_ney, queries, token_chunks
from sensorlake.llm.packing import encode_counters, pack, decode_counters, unpack
from sensorlake.llm.quality_rules import (
    BASE_COUNTS,
    QualityRules,
    compute_base_counts,
    evaluate_quality,
)
from sensorlake.sources.scratch import temporary_workspace
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

_TOKEN_PATTERN = regex.compile(r"(?V1)[[\pL\pM\pN]--[\p{Han}\p{Thai}]]+|[^ \t-\r]")


def reference_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def extract_trigrams(text: str) -> list[tuple]:
    tokens = ["", "", *_TOKEN_PATTERN.findall(text)]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams_by_order(trigrams: Counter) -> list[Counter]:
    bigrams = Counter(gram[1:] for gram in trigrams)
    return [Counter(gram[1:] for gram in bigrams), bigrams, trigrams]


@cache
def reference_neg_log_prob(texts: tuple[str, ...], gram: tuple, left_out: int) -> float:
    trigram_counts = Counter(
        trigram for text in texts for trigram in extract_trigrams(text)
    )
    probability = 1 / len(count_ngrams_by_order(trigram_counts)[0])
    for order, (full_counts, counts) in enumerate(
        zip(
            count_ngrams_by_order(trigram_counts),
            count_ngrams_by_order(trigram_counts - Counter({gram: left_out})),
        ),
        1,
    ):
        n, discounts = Counter(full_counts.values()), [0.5, 1.0, 1.5]
        if all(n[count] for count in (1, 2, 3, 4)):
            estimates = [
                c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                for c in (1, 2, 3)
            ]
            discounts = estimates if min(estimates) > 0 else discounts
        if context_counts := {
            g: count for g, count in counts.items() if g[:-1] == gram[-order:-1]
        }:
            applied_discounts = {
                g: discounts[min(count, 3) - 1] for g, count in context_counts.items()
            }
            discounted_count = context_counts.get(
                gram[-order:], 0
            ) - applied_discounts.get(gram[-order:], 0)
            probability = (
                discounted_count + sum(applied_discounts.values()) * probability
            ) / sum(context_counts.values())
    return -np.log(probability)


def reference_entropies(
    texts: list[str], text: str, left_out: int
) -> list[float | None]:
    grams = extract_trigrams(text)
    word_grams = [
        gram for gram in grams if gram[-1].isalnum() or not gram[-1].isascii()
    ]
    return [
        (
            np.mean([reference_neg_log_prob(tuple(texts), g, left_out) for g in subset])
            if subset
            else None
        )
        for subset in (grams, word_grams)
    ]


def generate_zipf_texts(seeds: range) -> list[str]:
    vocabulary = [",", *sorted(set(generate_text(0, 60).split()))]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return [" ".join(Random(seed).choices(vocabulary, weights, k=25)) for seed in seeds]


def test_base_counts_match_hand_computed_values():
    texts = [
        "",
        "é😀 #a|\n\n \n \né😀 #a|\né😀  #a|",
        "a b c d e x y a b c d e z",
        "a b c d x a b c d",
    ]
    counts = list(zip(*compute_base_counts(pa.array(texts))))
    assert counts[:2] == [(0, 0, 0, 0, 0), (6, 15, 6, 1, 0)]
    assert [row[4] for row in counts[2:]] == [10, 0]


def test_base_counts_match_reference_on_random_texts():
    fragments = [
        "a",
        "b ",
        "é|",
        "\x08",
        "\x0e",
        "\x1f",
        "\u00a0",
        " ",
        "\n",
        "\t",
        "\r",
        *["a "] * 20,
    ]
    texts = ["".join(Random(n).choices(fragments, k=n % 60)) for n in range(2000)]
    assert list(zip(*compute_base_counts(pa.array(texts)))) == list(
        map(reference_counts, texts)
    )
    assert all(
        list(zip(*compute_base_counts(pa.array([text])))) == [reference_counts(text)]
        for text in texts[:60]
    )


def test_pack_unpack_round_trip():
    arrays = [
        np.array([0]),
        np.array([127, 128, 2**63 - 1, 0, 2**14]),
        np.arange(70_000),
        np.array([True, False]),
    ]
    assert [array.tolist() for array in unpack(pack(*arrays))] == [
        array.tolist() for array in arrays
    ]
    counters = [*np.random.default_rng(0).zipf(1.5, (5, 2000)) - 1, np.zeros(2000, int)]
    assert np.array_equal(
        decode_counters(unpack(pack(*encode_counters(counters)))), counters
    )


@pytest.mark.parametrize("lowest", [0, 1 << 50, 1 << 62])
def test_distinct_values_match_numpy_for_any_key_width(lowest):
    keys = np.random.default_rng(0).integers(0, 3000, 5000) + lowest
    actual = hash_arrays.DistinctValues(keys)
    expected = np.unique(keys, return_index=True, return_inverse=True)
    assert all(
        map(
            np.array_equal,
            (actual.values(), actual.firsts(), actual.places()),
            expected,
        )
    )


def test_token_hashes_are_consistent_and_collision_free():
    fragments = [
        "a",
        "b",
        "abcdefgh",
        "A",
        "7",
        "é",
        "中",
        "文",
        "ก",
        "。",
        "😀",
        "|",
        "\x01",
        " ",
        " ",
        "\n",
        " ",
    ]
    texts = ["".join(Random(n).choices(fragments, k=n % 30)) for n in range(500)]
    hashes, lengths = token_chunks.hash_tokens(pa.array(texts))
    tokens = [["", *_TOKEN_PATTERN.findall(text)] for text in texts]
    assert lengths.tolist() == list(map(len, tokens))
    pairs = set(zip(sum(tokens, []), hashes.tolist()))
    assert len(pairs) == len(set(hashes.tolist())) == len({token for token, _ in pairs})


@pytest.mark.parametrize("shard_keys, chunk_tokens", [(1 << 20, 1 << 20), (8, 1)])
def test_model_matches_reference_regardless_of_sharding(
    spark, monkeypatch, tmp_path, shard_keys, chunk_tokens
):
    monkeypatch.setattr(hash_arrays, "SHARD_KEYS", shard_keys)
    monkeypatch.setattr(token_chunks, "CHUNK_TOKENS", chunk_tokens)
    texts = [*generate_zipf_texts(range(10)), "é中文。", "é中文。"]
    corpora = {
        "one": [*texts, texts[0], " ", "?!"],
        "": ["other words", "other"],
        "lone": ["word"],
        "none": [""],
    }
    rows = [
        (0, text or None, lang or None)
        for lang, corpus in corpora.items()
        for text in corpus
    ]
    docs = create_documents_df(spark, rows, "lang string").withColumn(
        "copy", F.coalesce("text", F.lit(""))
    )
    with temporary_workspace(spark, "test") as workspace:
        ngram_counts = kneser_ney.count_ngrams(docs, workspace)
        actual = ngram_counts.held_out_entropies().collect()
        ngram_counts.model.write.parquet(f"{tmp_path}/model")
    assert len(actual) == len(rows) and not Path(workspace.folder).exists()
    for row in actual:
        expected = [
            value
            for left_out in (1, 999)
            for value in reference_entropies(corpora[row.lang], row.copy, left_out)
        ]
        assert list(row[-4:]) == pytest.approx(expected, abs=1e-9)

    eval_texts = [*generate_zipf_texts(range(9, 14)), "never seen, 中", ""]
    rows = [(n, text, "one") for n, text in enumerate(eval_texts)] + [
        (99, "some words", "unknown")
    ]
    with temporary_workspace(spark, "test") as workspace:
        saved_model = spark.read.parquet(f"{tmp_path}/model")
        scored = collect_by_doc_id(
            kneser_ney.compute_cross_entropies(
                saved_model, create_documents_df(spark, rows, "lang string"), workspace
            )
        )
    assert scored[99].entropy is None
    for n, text in enumerate(eval_texts):
        assert list(scored[n][-2:]) == pytest.approx(
            reference_entropies(corpora["one"], text, 0), abs=1e-9
        )


def test_hot_word_does_not_skew_shards(spark, monkeypatch):
    monkeypatch.setattr(hash_arrays, "SHARD_KEYS", 10_000)
    texts = [
        " ".join(
            Random(n).sample([*generate_text(n, 200).split(), *["hot"] * 100], 300)
        )
        for n in range(250)
    ]
    original_add_up = hash_arrays.add_up
    shard_sizes = []

    def record_shard_sizes(requests, shards):
        shard_sizes.append(
            [
                row[1]
                for row in requests.groupBy("shard")
                .agg(F.sum(F.length("request")))
                .collect()
            ]
        )
        return original_add_up(requests, shards)

    monkeypatch.setattr(hash_arrays, "add_up", record_shard_sizes)
    with temporary_workspace(spark, "test") as workspace:
        model = kneser_ney.count_ngrams(
            create_documents_df(
                spark, [(0, text, "one") for text in texts], "lang string"
            ),
            workspace,
        ).model
        distinct_counts = [
            sum(
                sum(row.histogram[1:6])
                for row in model.where(model.order == n).collect()
            )
            for n in (1, 2, 3)
        ]
    assert all(
        len(sizes) == 8 and max(sizes) < 1.1 * np.mean(sizes) for sizes in shard_sizes
    )
    assert distinct_counts == list(
        map(
            len,
            count_ngrams_by_order(
                Counter(gram for text in texts for gram in extract_trigrams(text))
            ),
        )
    )


def test_rejects_outliers_per_language(spark):
    # The gibberish, padded and reversed texts are synthetic.
    gibberish = " ".join(
        "".join(Random(n).choices("qxjzkvwyhc", k=6)) for n in range(150)
    )
    padded = generate_text(300, 150).replace(" ", " .......... ")
    rows = [(n, generate_text(n, 150), "forth") for n in range(100)]
    rows += [(n, generate_text(n, 150)[::-1], "back") for n in range(100, 200)]
    rows += [
        (200, gibberish, "forth"),
        (201, padded, "forth"),
        (202, generate_text(301, 150)[::-1], "forth"),
    ]
    rows += [
        (203, generate_text(302, 9), "forth"),
        (204, " ".join([generate_text(303, 30)] * 2), "forth"),
        (205, "", "none"),
    ]
    rows += [(206, None, "only null"), *((*row, None) for row in EDGE_CASE_ROWS)]
    results = evaluate_quality(
        with_conflicting_columns(
            create_documents_df(spark, rows, "lang string"), "kept", "entropy"
        )
    ).collect()
    by_doc_id = {row.doc_id: row for row in results}
    assert len(results) == len(rows)
    assert sum(by_doc_id[n].kept for n in range(200)) >= 195
    assert all(
        by_doc_id[n].perplexity > by_doc_id[n].max_perplexity for n in (200, 202)
    )
    assert by_doc_id[201].fresh_perplexity < by_doc_id[201].min_fresh_perplexity
    assert not any(
        by_doc_id[n].kept or by_doc_id[n].base_failed for n in (200, 201, 202)
    )
    assert all(
        by_doc_id[n].base_failed and by_doc_id[n].kept is False
        for n in (203, 204, 205, 206, 901, 902, 903)
    )
    assert (by_doc_id[901].perplexity, by_doc_id[905].n_words) == (None, 100_000)


@pytest.mark.parametrize("joint", [" ", ""], ids=["with blanks", "without blanks"])
def test_rejects_shuffled_words_and_keeps_duplicate_prose(spark, joint):
    # Each word is followed by one of a few others. The shuffled text is synthetic.
    words = (
        sorted(set(generate_text(0, 80).split()))
        if joint
        else [chr(0x4E00 + 64 * n) for n in range(64)]
    )

    def generate_ordered_words(seed: int) -> list[str]:
        steps = Random(seed).choices(range(1, 9), k=150)
        return [words[index % len(words)] for index in np.cumsum(steps) + seed]

    rows = [(n, joint.join(generate_ordered_words(n))) for n in range(150)] + [
        (150, joint.join(generate_ordered_words(0)))
    ] * 5
    rows += [(200, joint.join(Random(0).sample(generate_ordered_words(200), 150)))]
    docs = create_documents_df(spark, [(*row, "one") for row in rows], "lang string")
    by_doc_id = collect_by_doc_id(evaluate_quality(docs, QualityRules(min_words=1)))
    assert not by_doc_id[200].base_failed and not by_doc_id[200].kept
    assert by_doc_id[200].perplexity > by_doc_id[200].max_perplexity
    assert by_doc_id[150].kept and sum(by_doc_id[n].kept for n in range(150)) >= 145


def test_counts_thresholds_and_verdicts_on_exported_documents(spark, exported):
    docs, labels = (
        queries.read_table(spark, exported, name).toPandas()
        for name in ("documents", "labels")
    )
    results = (
        queries.quality_rule_verdicts(spark, exported)
        .toPandas()
        .merge(docs, on="doc_id")
    )
    assert list(map(tuple, results[list(BASE_COUNTS)].values)) == list(
        map(reference_counts, results.text)
    )
    assert (
        results.base_failed
        == ((results.n_words < 10) | (results.n_repeat_words * 5 > results.n_words))
    ).all()

    expected_kept = ~results.base_failed & (
        results.fresh_perplexity >= results.min_fresh_perplexity
    )
    for name in ("perplexity", "fresh_perplexity", "word_perplexity"):
        expected_kept &= results[name] <= results[f"max_{name}"]
        for _, lang_docs in (
            results[~results.base_failed]
            .drop_duplicates(["lang", "text"])
            .groupby("lang")
        ):
            entropy = np.log(lang_docs[name])
            length_factor = np.sqrt(1 + 3000 / lang_docs.text.str.len())
            robust_std = (
                1.4826 * ((entropy - entropy.median()).abs() / length_factor).median()
            )
            assert np.allclose(
                np.log(lang_docs[f"max_{name}"]),
                entropy.median() + 3 * robust_std * length_factor,
                atol=0.01,
            )
    assert (results.kept == expected_kept).all()
    keep_rate = (
        results[~results.base_failed]
        .merge(labels, on="doc_id")
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rate[0] < 0.2 and keep_rate[1] > 0.97
