"""Tests for PII detection and secret scanning. All addresses, numbers and credentials are synthetic."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from sensorlake.llm import personal_data, queries
from sensorlake.llm.boosting import fit_calibration, fit_trees, sigmoid
from sensorlake.llm.personal_data import find_personal_data, fit_span_classifier
from sensorlake.llm.personal_examples import generate_labelled_examples
from sensorlake.llm.personal_spans import Span
from sensorlake.llm.secret_scan import scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_documents_df,
    with_conflicting_columns,
)


def is_luhn_valid(value: str) -> bool:
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    checksum = sum(
        sum(map(int, str(digit * (1 + i % 2)))) for i, digit in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: is_luhn_valid(m[0])),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda m: 9 <= sum(map(str.isdigit, m[0])) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
PII_FRAGMENTS = [
    *(
        "a@b.c",
        "_d@e.f",
        "@",
        ".",
        "1.2.3.4",
        "256",
        "0001",
        "4111 1111 1111 1111",
        "+44 20 7946 0958",
    ),
    *(" ", "-", "+", "(", ")", "7", "\n", "😀", "é", "x"),
]
SECRET_FRAGMENTS = [
    *(
        "token",
        "API_KEY",
        "Password'",
        " = ",
        ":",
        '"',
        "abc",
        "hunter2222",
        "AKIA",
        "ABCDEFGH12345678",
    ),
    *("0123456789ab", "cdef01234567", " ", "\n", "😀", "\u212a"),
]


def reference_span_digests(text: str, rules: dict) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text)
        if is_valid(match)
    )
    counts = [
        sum(span[1] == rule_index for span in spans) for rule_index in range(len(rules))
    ]
    return *counts, sha256(",".join(span[2] for span in spans).encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "kinds", "parts"),
    [
        (queries.personal_data_spans, PII_RULES, PII_FRAGMENTS),
        (queries.secret_spans, SECRET_RULES, SECRET_FRAGMENTS),
    ],
)
def test_rule_based_spans_match_regex_reference(spark, tmp_path, query, kinds, parts):
    texts = ["".join(Random(seed).choices(parts, k=seed % 17)) for seed in range(1500)]
    rows = [
        *enumerate(texts, 1000),
        *EDGE_CASE_ROWS,
        (1, " ".join(texts)),
        (1, " ".join(texts)),
    ]
    docs_df = create_documents_df(
        spark, [(*row, None) for row in rows], "source string"
    )
    with_conflicting_columns(docs_df, "findings", "holder").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = [
        tuple(row)[: len(kinds) + 2] for row in query(spark, str(tmp_path)).collect()
    ]
    expected = [
        (doc_id, *reference_span_digests(text or "", kinds)) for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(generate_labelled_examples(spark))


def test_classifier_detects_pii_missed_by_rules_and_ignores_lookalikes(
    spark, classifier
):
    expected = {
        "Call me on (212) 555-0143 tomorrow": "Call me on [PHONE] tomorrow",
        "write to jo [at] example [dot] org please": "write to [EMAIL] please",
        "pay to DE89 3704 0044 0532 0130 00 today": "pay to [IBAN] today",
        "😀 mistyped 4111111111111112 here": "😀 mistyped [CARD] here",
        "+1 (706) 555-0138 4644348398010899": "[PHONE] [CARD]",
        "mail jo@example.org from 10.0.0.1": "mail [EMAIL] from [IP]",
    }
    clean_texts = [
        "tracking 4111111111111112 shipped",
        "from 2024-03-11 on",
        "in 1990-2010, version 4.0.",
    ]
    adversarial_texts = ["9" * 200_000, "a" * 200_000 + "@", "1." * 5000, None]
    expected |= {text: text for text in clean_texts}
    docs_df = with_conflicting_columns(
        create_documents_df(spark, list(enumerate([*expected, *adversarial_texts]))),
        "redacted",
    )
    actual = {
        row.text: row.redacted
        for row in find_personal_data(docs_df, classifier).collect()
    }
    assert {text: actual[text] for text in expected} == expected
    assert actual[None] is None


def test_precision_and_recall_on_held_out_spans(spark, classifier):
    held_out_df = generate_labelled_examples(spark, 4000).offset(3000)
    true_positives = model_true_positives = model_predictions = 0
    for row in find_personal_data(held_out_df, classifier).collect():
        true_spans = {tuple(span) for span in row.spans}
        true_positives += len(
            true_spans & {tuple(finding)[:3] for finding in row.findings}
        )
        model_findings = [finding for finding in row.findings if not finding.certain]
        model_true_positives += sum(
            tuple(finding)[:3] in true_spans for finding in model_findings
        )
        model_predictions += len(model_findings)
    assert true_positives / sum(len(row.spans) for row in held_out_df.collect()) > 0.9
    assert model_true_positives / model_predictions > 0.9


# Handwritten independently of the generator: documentation example values, tested with and without context cues.
HANDWRITTEN_EXAMPLES = {
    "email": [
        "anna [at] example [dot] org",
        "j.silva(at)example.com",
        "kim at example dot net",
        "rené@example.fr",
    ],
    "ip": [
        "2001:db8::8a2e:370:7334",
        "2001:0db8:85a3:0000:0000:8a2e:0370:7334",
        "fe80::1ff:fe23:4567:890a",
        "192.0.2.7",
    ],
    "card": [
        "4242 4242 4242 4242",
        "5555-5555-5555-4444",
        "3782 822463 10005",
        "6011111111111117",
    ],
    "phone": ["(415) 555-0132", "202.555.0188", "020 7946 0321", "01 99 00 12 34"],
    "national_id": ["078-05-1120", "219-09-9999", "123 45 6789", "987-65-4321"],
    "iban": [
        "GB82 WEST 1234 5698 7654 32",
        "NL91ABNA0417164300",
        "FR14 2004 1010 0505 0001 3M02 606",
        "BE68539007547034",
    ],
}
SENTENCE_TEMPLATES = [
    "She left {} on a note by the door.",
    "Hers is {}, if you need it",
    "{}",
    "Details ({}) were leaked.",
    "{kind}: {}",
]


@pytest.mark.parametrize("kind", HANDWRITTEN_EXAMPLES)
def test_recall_on_handwritten_examples(spark, classifier, kind):
    cases = [
        (value, template.format(value, kind=kind))
        for value in HANDWRITTEN_EXAMPLES[kind]
        for template in SENTENCE_TEMPLATES
    ]
    actual = collect_by_doc_id(
        find_personal_data(
            create_documents_df(
                spark, [(n, text) for n, (_, text) in enumerate(cases)]
            ),
            classifier,
        )
    )
    recall = np.mean(
        [
            any(value in text[f.start : f.end] for f in actual[n].findings)
            for n, (value, text) in enumerate(cases)
        ]
    )
    assert recall >= 0.9


def test_empty_training_set_yields_only_rule_based_redactions(spark):
    untrained_classifier = fit_span_classifier(generate_labelled_examples(spark, 0))
    row = find_personal_data(
        create_documents_df(spark, [(1, "(212) 555-0143 jo@example.org")]),
        untrained_classifier,
    ).first()
    assert row.redacted == "(212) 555-0143 [EMAIL]"


def test_trees_learn_xor_and_calibration_reflects_label_noise():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 64, (6000, 3), np.uint8)
    true_labels = (features[:, 0] > 20) ^ (features[:, 1] > 40)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.1)
    log_odds = fit_trees(
        features[:4000], noisy_labels[:4000], trees=20, depth=3
    ).log_odds(features[4000:])
    slope, intercept = fit_calibration(log_odds, noisy_labels[4000:])
    assert ((log_odds > 0) == true_labels[4000:]).mean() > 0.98
    assert sigmoid(slope * log_odds + intercept)[
        true_labels[4000:]
    ].mean() == pytest.approx(0.9, abs=0.03)


def test_ownership_separates_examples_from_live_credentials(spark, without_broadcasts):
    shared_token = "ghp_" + "Zq8Kw3Lm" * 4
    private_token = "ghp_" + "Rt5Yx7Pn" * 4
    rows = [
        (n, f"use {shared_token} or token=Qw7zPx9v", f"owner{n % 3}") for n in range(6)
    ]
    rows += [(n, f"é {private_token}", "one owner") for n in range(10, 20)]
    rows += [
        (20, "db://me:changeme1@host password=xxxxxxxx", None),
        (21, "db://me:k3Jq9wZt@host", None),
    ]
    actual = collect_by_doc_id(
        scan_secrets(create_documents_df(spark, rows, "source string"))
    )

    def summarize_findings(doc_id: int) -> list:
        return [
            (f.kind, f.start, f.verdict, f.n_repositories, f.n_owners)
            for f in actual[doc_id].findings
        ]

    assert summarize_findings(0) == [("assign", 44, "example", 6, 3)]
    assert summarize_findings(10) == [("vendor_token", 2, "live", 10, 1)]
    assert summarize_findings(20) == [("assign", 23, "placeholder", 1, 1)]
    assert summarize_findings(21) == [("url_password", 2, "live", 1, 1)]


def test_ownership_counts_match_set_based_reference(spark):
    rng = Random(0)
    secrets = [f"Qw7zPx{n}" for n in range(30)]
    records = [
        (
            rng.choice([None, *range(12)]),
            rng.choice([None, *"abc"]),
            rng.choices(secrets, range(30), k=2),
        )
        for _ in range(90)
    ]
    rows = [
        (n, " ".join(f"token={secret}" for secret in doc_secrets), *repo_key)
        for n, (*repo_key, doc_secrets) in enumerate(records)
    ]
    actual = collect_by_doc_id(
        scan_secrets(
            create_documents_df(spark, rows + rows[:9], "project long, source string"),
            "project",
        )
    )
    expected = {}
    for secret in secrets:
        repo_keys = {
            (project, owner)
            for project, owner, doc_secrets in records
            if secret in doc_secrets
        }
        owners = {owner for _, owner in repo_keys}
        expected[secret] = (
            len(repo_keys),
            len(owners),
            "example" if len(repo_keys) >= 5 and len(owners) >= 3 else "live",
        )
    for n, (*_, doc_secrets) in enumerate(records):
        assert [tuple(finding)[-3:] for finding in actual[n].findings] == [
            expected[secret] for secret in doc_secrets
        ]


def test_span_selection_breaks_ties_by_earliest_start():
    candidates = [(Span(start, 3, start + 12), 0.75) for start in (4, 0, 12)]
    assert [finding[1] for finding in personal_data._select_spans([], candidates)] == [
        0,
        12,
    ]
