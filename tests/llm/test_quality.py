"""Tests for the quality classifier and the URL filter."""

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import queries
from sensorlake.llm.quality_classifier import (
    drop_low_quality,
    fit_neighbours,
    score_quality,
    compute_term_weights,
)
from sensorlake.llm.url_reputation import UrlRule, filter_urls
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def test_classifier_is_accurate_on_held_out_labels(spark, exported):
    labels_df = queries.read_table(spark, exported, "labels")
    rows = (
        queries.quality_scores(spark, exported)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    for quality in (0, 1):
        is_correct = [
            row.predicted == quality for row in rows if row.quality == quality
        ]
        assert sum(is_correct) / len(is_correct) >= 0.85


def test_scores_match_exact_weighted_knn(spark):
    texts = [
        generate_text(n) if n % 2 else generate_text(n).upper().replace(" ", "!! ")
        for n in range(60)
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), "score"
    )
    labels = [(n, n % 2) for n in range(40)] + [(1, 1), (None, 1), (41, None), (777, 0)]
    model = fit_neighbours(
        docs_df,
        spark.createDataFrame(labels, "doc_id long, label int"),
        30,
        neighbours=20,
    )
    assert len(model.labels) == 30
    actual = collect_by_doc_id(score_quality(docs_df, model))
    for n, vector in enumerate(
        compute_term_weights(pa.array(texts)) @ model.projection
    ):
        similarities = model.vectors @ vector / np.linalg.norm(vector)
        nearest_indices = np.argsort(-similarities)[:20]
        assert actual[n].score == pytest.approx(
            np.average(
                model.labels[nearest_indices],
                weights=similarities[nearest_indices].clip(0),
            )
        )
        assert actual[n].predicted == n % 2
    assert actual[901].score == actual[903].score == pytest.approx(model.labels.mean())
    retained_rows = drop_low_quality(docs_df, model).collect()
    assert len(retained_rows) == 30 + len(EDGE_CASE_ROWS) and {
        row.score for row in retained_rows
    } == {"mine"}


def run_url_filter(spark, urls: list, outcomes: list, rules=()) -> list:
    pages_df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), "host"
    )
    labelled_df = spark.createDataFrame(outcomes, "url string, bad boolean")
    return (
        filter_urls(pages_df.union(pages_df), labelled_df, rules)
        .sort("page_id")
        .collect()[::2]
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.COM/en/x?y": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/#/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/fr/\n://b": ("net", "/fr/\n://b", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = run_url_filter(spark, list(cases), [], queries.URL_RULES)
    assert [tuple(row)[1:5] for row in rows] == list(cases.values())


def test_reputation_is_shared_within_a_registered_domain(spark, without_broadcasts):
    outcomes = [(f"http://h{n % 5}.spam.co.uk/", n % 23 > 0) for n in range(200)]
    outcomes += [
        (f"http://h{n % 5}.site{n % 7}.co.uk/", n % 11 == 0) for n in range(700)
    ]
    outcomes += [
        ("http://unlucky.site1.co.uk/", True),
        ("http://h1.site1.co.uk/", None),
        (None, True),
    ]
    hosts = ["h1.spam", "me@new.spam", "h1.site1", "unlucky.site1", "unknown"]
    rows = run_url_filter(
        spark, [f"http://{host}.co.uk:8080/" for host in hosts], outcomes
    )
    assert [row.verdict for row in rows] == [
        "block",
        "block",
        "allow",
        "allow",
        "allow",
    ]
    assert [row.bad_rate for row in rows[:4]] == pytest.approx(
        [0.95, 0.95, 0.09, 0.09], abs=0.04
    )
    assert all(0 <= row.bad_rate_lower < row.bad_rate for row in rows)


def reference_prior_strength(outcomes: list[tuple[tuple, bool]], depth: int) -> float:
    """Estimate prior strength as the ratio of within-group to between-group variance of sibling nodes (ANOVA)."""
    groups_by_parent = defaultdict(lambda: defaultdict(list))
    for host_parts, is_bad in outcomes:
        groups_by_parent[host_parts[: depth - 1]][host_parts[:depth]].append(is_bad)
    ss_between = ss_within = effective_size = n_groups = 0
    for siblings in groups_by_parent.values():
        pooled = sum(siblings.values(), [])
        ss_between += sum(
            len(group) * (np.mean(group) - np.mean(pooled)) ** 2
            for group in siblings.values()
        )
        ss_within += sum(len(group) * np.var(group) for group in siblings.values())
        effective_size += len(pooled) - sum(
            len(group) ** 2 for group in siblings.values()
        ) / len(pooled)
        n_groups += len(siblings)
    within_variance = ss_within / (len(outcomes) - n_groups)
    between_variance = (
        ss_between - within_variance * (n_groups - len(groups_by_parent))
    ) / effective_size
    return (
        np.clip(within_variance / between_variance, 2, 1000)
        if between_variance > 0
        else 1000
    )


def test_hierarchical_posteriors_match_reference(spark):
    rng = Random(0)
    hosts = [
        (suffix, f"d{domain}", f"h{host}")
        for suffix in ("aa", "bb", "cc")
        for domain in range(6)
        for host in range(4)
    ]
    effects = defaultdict(lambda: rng.uniform(0, 0.33))
    observed_hosts = rng.choices(hosts[:-5], k=1500)
    outcomes = [
        (host, rng.random() < sum(effects[host[:depth]] for depth in (1, 2, 3)))
        for host in observed_hosts
    ]
    prior_strengths = [reference_prior_strength(outcomes, depth) for depth in (1, 2, 3)]
    urls = {host: f"http://{'.'.join(reversed(host))}/" for host in hosts}
    rows = run_url_filter(
        spark, list(urls.values()), [(urls[host], is_bad) for host, is_bad in outcomes]
    )
    for host, row in zip(hosts, rows):
        mean = (sum(is_bad for _, is_bad in outcomes) + 1) / (len(outcomes) + 2)
        for depth, strength in enumerate(prior_strengths, 1):
            level_outcomes = [
                is_bad
                for other_host, is_bad in outcomes
                if sum(other_host[:n] == host[:n] for n in (1, 2, 3)) == depth
            ]
            mean = (sum(level_outcomes) + strength * mean) / (
                len(level_outcomes) + strength
            )
        lower_bound = max(
            mean
            - 1.644853627
            * np.sqrt(mean * (1 - mean) / (len(level_outcomes) + strength + 1)),
            0,
        )
        assert (row.bad_rate, row.bad_rate_lower) == pytest.approx((mean, lower_bound))
        assert row.verdict == ("block" if lower_bound > 0.5 else "allow")
    assert {row.verdict for row in rows} == {"allow", "block"}


def test_handles_null_ids_very_long_urls_and_tied_rules(spark):
    path = "/ab" + "c" * 1_000_000
    pages_df = spark.createDataFrame(
        [(None, f"http://x.org{path}")], "page_id long, url string"
    )
    rules = [UrlRule("block", "org", "/ab"), UrlRule("allow", "x.org")]
    for ordered_rules in (rules, rules[::-1]):
        (row,) = filter_urls(
            pages_df, pages_df.selectExpr("url", "false AS bad"), ordered_rules
        ).collect()
        assert (row.page_id, row.path, row.verdict) == (
            None,
            path,
            ordered_rules[0].verdict,
        )


def test_knn_includes_all_neighbours_tied_at_rank_k(spark):
    docs_df = create_documents_df(
        spark, [(n, generate_text(0 if n < 4 else n)) for n in range(8)]
    )
    labels_df = spark.createDataFrame(
        [(n, int(n == 0)) for n in range(8)], "doc_id long, label int"
    )
    assert collect_by_doc_id(
        score_quality(docs_df, fit_neighbours(docs_df, labels_df, neighbours=2))
    )[0].score == pytest.approx(1 / 4)


def test_held_out_labels_are_excluded_from_training(spark):
    docs_df = create_documents_df(spark, [(n, generate_text(n)) for n in range(40)])
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels_df = docs_df.select("doc_id", (~is_held_out).cast("int").alias("quality"))
    assert (
        labels_df.filter("quality = 0").count()
        and queries.fit_quality_model(docs_df, labels_df).labels.all()
    )
