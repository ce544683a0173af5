"""Tests for token counting, encoding and decoding against the tokenizers library."""

import json
from hashlib import sha256
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlake.llm import bpe, queries
from sensorlake.llm.automaton import START_STATE, compile_merges
from sensorlake.llm.texts import lengths_to_offsets
from sensorlake.llm.token_counts import (
    count_tokens,
    longest_prefix_within_budget,
    prefix_token_counts,
)
from sensorlake.llm.tokenizer import (
    BYTE_SYMBOLS,
    load_tokenizer,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)

TOKENIZER_FILES = (queries.COUNTING_TOKENIZER, queries.ENCODING_TOKENIZER)
TEXT_FRAGMENTS = [
    *(
        "a",
        "aa",
        "the",
        "ing",
        "v",
        "l",
        "r",
        "1",
        "23",
        "-",
        "---",
        "!",
        "'",
        "'re",
        "'ll",
        "'s",
    ),
    *(" ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u2003", "\x1c", "\x85", "\x00"),
    *("é", "e\u0301", "İ", "Σ", "中", "😀", "<|", "<|endoftext|>", "<|startoftext|>"),
]
EDGE_CASE_TEXTS = [
    "".join(Random(seed).choices(TEXT_FRAGMENTS, k=seed % 13)) for seed in range(1500)
]
SYLLABLES = [
    "a",
    "aa",
    "the",
    "ing",
    "ou",
    "É",
    "é",
    "ß",
    "ÿ",
    "T",
    "×",
    " ",
    " ",
    " ",
    *".,!?;:'",
]
SYLLABLE_TEXTS = [
    " " + "".join(Random(seed).choices(SYLLABLES, k=12)) for seed in range(300)
]
SYLLABLE_TEXTS += [" " + ("Ouéthe" * 9)[:size] + "." for size in range(44, 52)]
ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, *SYLLABLE_TEXTS, "a" * 5001, "-" * 777, " " * 300 + "x"],
        1000,
    ),
    *EDGE_CASE_ROWS,
]


def reference_bpe_merge(word: str, merges: list) -> list[str]:
    tokens = list(word)
    for left, right in merges:
        i = 0
        while i < len(tokens) - 1:
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [left + right]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_accepts_only_reference_bpe_encodings(seed):
    rng = Random(seed)
    vocabulary = ["a", "b"]
    merges = []
    while len(merges) < 10:
        pair = rng.choice(vocabulary[:7]), rng.choice(vocabulary[:7])
        if "".join(pair) not in vocabulary:
            merges.append(pair)
            vocabulary.append("".join(pair))
    automaton = compile_merges(
        {token: token_id for token_id, token in enumerate(vocabulary)}, merges
    )
    for word in (
        "".join(letters) for size in range(9) for letters in product("ab", repeat=size)
    ):
        assert [vocabulary[t] for t in automaton.encode(word)] == reference_bpe_merge(
            word, merges
        )
    for first, second in product(automaton.inner_tokens.values(), repeat=2):
        pair = [vocabulary[first], vocabulary[second]]
        accepted = (
            automaton.step(automaton.step(START_STATE, first), second) is not None
        )
        assert accepted == (reference_bpe_merge("".join(pair), merges) == pair)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_batch_encoding_matches_per_word_encoding(name):
    tokenizer = load_tokenizer(resolve_tokenizer_path(name))
    rng = Random(0)
    words = [
        bytes(rng.choices(b"aeinst \xc3\xa9\x00", k=1 + n % 20)) for n in range(2000)
    ]
    offsets = lengths_to_offsets(list(map(len, words)))
    arcs = tokenizer.paths.arcs(np.frombuffer(b"".join(words), np.uint8), offsets)
    tokens, counts = arcs.encodings(offsets)
    expected = [
        tokenizer.automaton.encode(w.decode("latin-1").translate(BYTE_SYMBOLS))
        for w in words
    ]
    assert counts.tolist() == list(map(len, expected))
    assert tokens.tolist() == [token for encoding in expected for token in encoding]


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    with pytest.raises(ValueError, match="earlier ones"):
        compile_merges({"a": 0, "aaa": 1, "aa": 2}, [("aa", "a"), ("a", "a")])
    config = json.loads(Path(resolve_tokenizer_path(TOKENIZER_FILES[0])).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="model option"):
        load_tokenizer(str(tmp_path / "dropout.json"))
    with pytest.raises(ValueError, match="every byte"):
        count_tokens(
            create_documents_df(spark, []), resolve_tokenizer_path(TOKENIZER_FILES[1])
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoding_and_decoding_match_tokenizers_library(spark, name):
    path = resolve_tokenizer_path(name)
    reference_tokenizer = Tokenizer.from_file(path)
    docs = with_conflicting_columns(create_documents_df(spark, ROWS), "TOKEN_IDS")
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert [(row.doc_id, row.text) for row in rows] == ROWS
    for row in rows:
        ids = reference_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens, row["odd.name"]) == (ids, len(ids), "mine")
        assert row.decoded == reference_tokenizer.decode(ids, skip_special_tokens=False)
        assert name != TOKENIZER_FILES[0] or row.decoded == (row.text or "")


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(None,), ([],), ([64, None, 99_999, -1, 65],), ([127],)]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "token_ids array<int>"),
        resolve_tokenizer_path(TOKENIZER_FILES[0]),
    )
    assert [row.decoded for row in decoded_df.collect()] == ["", "", "ab", "\ufffd"]


def test_prefix_token_counts_match_tokenizers_library(spark):
    path = resolve_tokenizer_path(TOKENIZER_FILES[0])
    reference_tokenizer = Tokenizer.from_file(path)
    prefix_counts = prefix_token_counts(
        create_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS), (None, None)]), path
    )
    results = count_tokens(
        prefix_counts.withColumn(
            "fit", longest_prefix_within_budget(F.col("prefix_tokens"), 4)
        ),
        path,
        4,
    )
    for row in results.collect():
        text = row.text or ""
        counts = [
            len(reference_tokenizer.encode(text[:end]).ids)
            for end in range(len(text) + 1)
        ]
        max_prefix_length = max(end for end, count in enumerate(counts) if count <= 4)
        assert row.prefix_tokens == counts
        assert (row.fit, row.fit_chars, row.fit_tokens) == (
            max_prefix_length,
            max_prefix_length,
            counts[max_prefix_length],
        )


def test_count_and_digest_queries_do_not_truncate_texts(spark, tmp_path):
    boundary_rows = [(1, "a" + " a" * 511), (2, "a" + " a" * 512)]
    rows = [*EDGE_CASE_ROWS, *boundary_rows]
    with_conflicting_columns(
        create_documents_df(spark, rows), "n_tokens"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    counting_tokenizer, encoding_tokenizer = (
        Tokenizer.from_file(resolve_tokenizer_path(name)) for name in TOKENIZER_FILES
    )
    counts, digests = [], []
    for doc_id, text in ((doc_id, text or "") for doc_id, text in rows):
        count = len(counting_tokenizer.encode(text).ids)
        ids = encoding_tokenizer.encode(text).ids
        counts.append((doc_id, len(text.encode()), count, count > 512))
        digest_inputs = " ".join(map(str, ids)), encoding_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests.append(
            (doc_id, len(ids), *(sha256(s.encode()).hexdigest() for s in digest_inputs))
        )
    for query, expected in (
        (queries.token_counts, counts),
        (queries.bpe_digests, digests),
    ):
        actual = [tuple(row)[:4] for row in query(spark, str(tmp_path)).collect()]
        assert sorted(actual, key=str) == sorted(expected, key=str)
