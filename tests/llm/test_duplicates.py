"""Tests for near-duplicate detection, boilerplate removal and benchmark decontamination."""

import re
from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

import pytest
from xxhash import xxh64_intdigest

from sensorlake.llm import decontamination
from sensorlake.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from sensorlake.llm.line_templates import drop_template_lines
from sensorlake.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def replace_words(text: str, positions: tuple[int, ...]) -> str:
    return " ".join(
        "changed" if i in positions else word for i, word in enumerate(text.split())
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [
        (n, replace_words(generate_text(n % 3, 400), (n, 2 * n))) for n in range(90)
    ]
    rows += [
        (100, "Two WORDS"),
        (101, "two\x0bwords"),
        (102, "É é\u00a0a b c d"),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    expected = [
        (
            doc_id,
            f"{bits:016x}",
            min({rows[i][0] for i in group} - {None}, default=None),
        )
        for (doc_id, _), bits, group in zip(rows, fingerprints, groups)
    ]
    assert len({row[2] for row in expected}) < len(set(fingerprints)) - 10
    result_df = find_near_duplicate_groups(
        with_conflicting_columns(
            create_documents_df(spark, rows), "fingerprint", "document"
        )
    )
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("distance", [2, 3])
def test_oversized_buckets_yield_each_pair_exactly_once(spark, distance):
    rng = Random(distance)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n % 4))
        for n in range(500)
    }
    signed = sorted(bits - (bits >> 63 << 64) for bits in fingerprints)
    expected = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in signed], "fingerprint long"
    )
    assert (
        sorted(
            map(
                tuple,
                find_close_pairs(fingerprints_df, distance, bucket_limit=8).collect(),
            )
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark, without_broadcasts):
    rows = [
        (None, generate_text(1)),
        (7, generate_text(1)),
        (8, generate_text(1).upper()),
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "document", "count"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        7,
        901,
        904,
        904,
        905,
        None,
    ]


def test_removes_only_recurring_template_lines(spark):
    names = "ann bob cy dee eve fay".split()
    boilerplate = [
        [
            "All rights reserved.",
            f"Page {n} of 12{n} pages",
            f"Posted by {name} in the general forum",
        ]
        for n, name in enumerate(names)
    ]
    content_lines = [
        [
            generate_text(n),
            "",
            f"{n} {n + 1} {n + 2}",
            f"Written by {generate_text(n + 50, 4)}",
        ]
        for n in range(6)
    ]
    rows = [
        (n, "\n".join([header, *content_lines[n], *footer]))
        for n, (header, *footer) in enumerate(boilerplate)
    ]
    expected = [(n, "\n".join(content_lines[n]), 3) for n in range(6)]
    unchanged_rows = [(n, generate_text(99)) for n in range(10, 20)] + [
        (20, "again\n" * 9),
        *EDGE_CASE_ROWS,
    ]
    rows += [*unchanged_rows, (None, " All  rights reserved.\r")]
    expected += [*((*row, 0) for row in unchanged_rows), (None, "", 1)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "line", "document", "form"
    )
    cleaned_df = drop_template_lines(docs_df, count_column="dropped")
    assert cleaned_df.columns == [*docs_df.columns, "dropped"]
    actual = cleaned_df.select("doc_id", "text", "dropped").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_keeps_lines_below_min_document_frequency(spark, without_broadcasts):
    rows = [
        (n, f"{generate_text(n)}\nin five texts" + "\nin four texts" * (n > 0))
        for n in range(5)
    ]
    cleaned = collect_by_doc_id(drop_template_lines(create_documents_df(spark, rows)))
    assert [cleaned[n].text for n in (0, 1)] == [
        generate_text(0),
        f"{generate_text(1)}\nin four texts",
    ]


def test_keeps_infrequent_long_line_only_in_first_document(spark):
    line = generate_text(70, 12)
    passage = generate_text(71, 55)
    rows = [
        (103, f"{generate_text(1)}\n{line}"),
        (216, f"{line}\n{generate_text(2)}"),
        (None, f"{generate_text(3)}\n{line} "),
    ]
    rows += [
        (400, rows[0][1]),
        (5, f"{passage}\nshort and shared"),
        (6, f"{passage}\nshort and shared\nmore"),
    ]
    rows += [
        (7, f"{generate_text(72, 12)} 1990"),
        (8, f"{generate_text(72, 12)} 2024"),
        (9, passage),
    ]
    expected = dict(rows) | {216: generate_text(2), None: generate_text(3)}
    assert {
        row.doc_id: row.text
        for row in drop_template_lines(create_documents_df(spark, rows)).collect()
    } == expected


def test_preserves_article_with_hundreds_of_noisy_copies(spark):
    article = [
        generate_text(40 + i, word_count)
        for i, word_count in enumerate([150, 12, 60, 20, 90, 30, 45])
    ]

    def drop_random_words(seed: int) -> str:
        next_random = Random(seed).random
        return "\n".join(
            " ".join(word for word in line.split() if next_random() > seed / 5_000)
            for line in article
        )

    cleaned = collect_by_doc_id(
        drop_template_lines(
            create_documents_df(spark, [(n, drop_random_words(n)) for n in range(300)])
        )
    )
    assert cleaned[0].text == "\n".join(article)
    assert min(len(row.text.split()) for row in cleaned.values()) > 200


def reference_line_dedup(rows: list[tuple[int, str]]) -> dict[int, str]:
    def normalize_line(line: str) -> tuple:
        masked = [
            None if re.search("[0-9@]|://", token) else token for token in line.split()
        ]
        return tuple(masked if 2 * masked.count(None) <= len(masked) else line.split())

    def get_token_keys(tokens: tuple) -> list[tuple]:
        return [(len(tokens), tokens[:2], i, tokens[i]) for i in range(2, len(tokens))]

    def get_template(tokens: tuple) -> tuple:
        frequent_keys = tuple(
            key for key in get_token_keys(tokens) if token_key_counts[key] >= 5
        )
        return (
            frequent_keys
            if frequent_keys and 0.8 <= (len(frequent_keys) + 2) / len(tokens) < 1
            else tokens
        )

    lines_by_text = {
        text: list(map(normalize_line, text.split("\n"))) for _, text in sorted(rows)
    }
    line_counts = Counter(
        tokens for lines in lines_by_text.values() for tokens in set(lines)
    )
    token_key_counts = Counter(
        key for tokens in line_counts.elements() for key in get_token_keys(tokens)
    )
    prefix_counts = Counter(
        prefix
        for lines in lines_by_text.values()
        for prefix in {tokens[:10] for tokens in lines}
    )
    clusters_by_template = defaultdict(Counter)
    first_text_by_template = {}
    is_mostly_shared = {}
    is_near_duplicate = {}
    for text, lines in lines_by_text.items():
        shared_lines = [
            tokens
            for tokens in lines
            if len(tokens) >= 10 and prefix_counts[tokens[:10]] > 1
        ]
        n_tokens = sum(map(len, lines))
        n_shared = sum(map(len, shared_lines))
        is_mostly_shared[text], is_near_duplicate[text] = (
            2 * n_shared > n_tokens,
            n_shared >= 0.8 * n_tokens > 0 or 2 * n_shared - n_tokens >= 100,
        )
        for template in set(map(get_template, filter(None, lines))):
            clusters_by_template[template][
                max(shared_lines, key=len)[:10] if is_near_duplicate[text] else text
            ] += 1
            first_text_by_template.setdefault(template, text)

    def should_keep_line(text: str, line: str) -> bool:
        template = get_template(normalize_line(line))
        is_long = len(line.split()) >= 10
        cluster_sizes = clusters_by_template[template].values()
        if len(cluster_sizes) >= 5:
            return (
                is_long
                and is_near_duplicate[text]
                and 2 * max(cluster_sizes) > sum(cluster_sizes)
            )
        return (
            not is_long
            or len(cluster_sizes) == 1
            or first_text_by_template[template] == text
            or is_mostly_shared[text]
        )

    return {
        n: "\n".join(line for line in text.split("\n") if should_keep_line(text, line))
        for n, text in rows
    }


@pytest.mark.parametrize("seed", range(2))
def test_line_removal_matches_reference_on_random_corpora(spark, seed):
    rng = Random(seed)

    def generate_line() -> str:
        line_seed = int(rng.paretovariate(0.25))
        words = generate_text(
            line_seed, [0, 1, 3, 5, 9, 10, 14, 70][line_seed % 8]
        ).split()
        for _ in range(rng.choice([0, 0, 0, 1, 1, 3]) if words else 0):
            words[rng.choice([0, -1, len(words) // 2])] = rng.choice(
                ["x", "42", generate_text(rng.getrandbits(6), 1)]
            )
        return " ".join(words)

    rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randint(1, 7))))
        for n in range(500)
    ]
    rows += [(500 + n, rows[n % 5][1]) for n in range(30)]
    expected = reference_line_dedup(rows)
    assert 100 < sum(expected[n] != text for n, text in rows) < 500
    assert {
        row.doc_id: row.text
        for row in drop_template_lines(create_documents_df(spark, rows)).collect()
    } == expected


def test_seed_masks_cover_all_allowed_substitutions():
    config = OverlapConfig()
    for mismatches in combinations(
        range(config.window), config.window - config.agreeing
    ):
        assert any(
            all(bit == "0" or start + i not in mismatches for i, bit in enumerate(mask))
            for mask in config.masks
            for start in range(config.window - len(mask) + 1)
        )


def test_contamination_matches_brute_force_alignment(spark):
    items = [(n, generate_text(500 + n, 14 + 2 * n)) for n in range(4)]
    rows = []
    for n in range(300):
        rng, item_text = Random(n), items[n % 4][1]
        passage = replace_words(item_text, tuple(rng.sample(range(20), n % 8)))
        rows.append(
            (n, f"{generate_text(n, n % 5)} {passage} {generate_text(n + 1, n % 3)}")
        )

    def has_overlap(text: str, item: str) -> bool:
        doc_words = dict(enumerate(text.split()))
        item_words = item.split()
        alignments = (
            [doc_words.get(i + shift) == word for i, word in enumerate(item_words)]
            for shift in range(-9, 9)
        )
        min_matches = 12 if len(item_words) == 14 else 13
        return any(
            sum(matches[i : i + 16]) >= min_matches
            for matches in alignments
            for i in range(len(matches))
        )

    expected = {
        n: [item_id for item_id, item in items if has_overlap(text, item)]
        for n, text in rows
    }
    assert 100 < sum(map(bool, expected.values())) < 250
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    actual = collect_by_doc_id(
        find_contamination(create_documents_df(spark, rows), benchmark_df)
    )
    assert {n: row.item_ids for n, row in actual.items()} == expected
    assert all(row.contaminated == bool(row.item_ids) for row in actual.values())


def test_detects_short_items_up_to_substitution_limit(spark):
    limits_by_length = {
        n: 0 if n < 5 else 1 if n < 10 else 2 if n < 15 else 3 for n in range(3, 16)
    }
    items = {n: " ".join(f"w{n}x{i}" for i in range(n)) for n in limits_by_length}
    rows, expected = [], []
    for n, max_mismatches in limits_by_length.items():
        for mismatches in (
            *combinations(range(n), max_mismatches),
            *combinations(range(n), max_mismatches + 1),
        ):
            rows.append(
                (
                    len(rows),
                    f"{generate_text(n, len(rows) % 3)} {replace_words(items[n], mismatches)} {generate_text(n, n % 2)}",
                )
            )
            expected.append([n] if len(mismatches) == max_mismatches else [])
    benchmark_df = spark.createDataFrame(
        list(items.items()), "item_id long, text string"
    )
    actual = collect_by_doc_id(
        find_contamination(create_documents_df(spark, rows), benchmark_df)
    )
    assert [actual[n].item_ids for n in range(len(rows))] == expected


def test_detects_exact_and_fuzzy_matches_without_whitespace(spark):
    # The benchmark items and surrounding text are synthetic.
    items = [
        "小明有十二个苹果，他把其中三分之一分给了同学以后还剩下多少个苹果",
        "แม่ค้ามีมะม่วงสิบสองผลแบ่งให้เพื่อนสี่ผลจะเหลือมะม่วงกี่ผล",
        "GATTACAGGCTTAACCGGTATCGATTGCA",
    ]
    verbatim_texts = [f"今天的作业如下{item}请大家认真完成" for item in items]
    altered_texts = [
        verbatim_texts[0]
        .replace("明", "红")
        .replace("三", "四")
        .replace("同学", "朋友"),
        verbatim_texts[1].replace("ผล", "ใบ"),
    ]
    clean_texts = [
        "小明今天和同学去公园，他们买了很多苹果以后就回家了",
        "แม่ค้าขายมะม่วงที่ตลาดให้เพื่อนทุกวัน",
    ]
    benchmark_df = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    result_df = find_contamination(
        create_documents_df(
            spark, list(enumerate(verbatim_texts + altered_texts + clean_texts))
        ),
        benchmark_df,
    )
    assert [row.item_ids for row in result_df.sort("doc_id").collect()] == [
        [0],
        [1],
        [2],
        [0],
        [1],
        [],
        [],
    ]


def test_common_phrases_cause_no_false_positives_for_short_items(spark):
    templates = [
        "What is the {} of {}?",
        "Tell me about the {} of {}.",
        "How big is the {} in {}?",
        "{}的{}是什么？",
    ]
    topics = "capital history climate army coast".split()
    countries = "France Peru Japan Kenya".split()
    questions = [
        template.format(*pair)
        for pair in product(topics, countries)
        for template in templates
    ]
    benchmark_df = spark.createDataFrame(
        list(enumerate(questions[:4])), "item_id long, text string"
    )
    result_df = find_contamination(
        create_documents_df(
            spark,
            [(n, f"{generate_text(n, 5)} {text}") for n, text in enumerate(questions)],
        ),
        benchmark_df,
    )
    assert {
        row.doc_id: row.item_ids for row in result_df.filter("contaminated").collect()
    } == {n: [n] for n in range(4)}


def test_reports_all_items_sharing_a_matched_passage(spark):
    shared_passage = generate_text(610, 60)
    items = [
        (
            n,
            f"{generate_text(620 + n, 15)} {shared_passage} {generate_text(630 + n, 15)}",
        )
        for n in range(3)
    ]
    benchmark_df = spark.createDataFrame(
        [*items, (7, items[0][1]), (8, generate_text(640))], "item_id long, text string"
    )
    rows = [(1, " ".join(shared_passage.split()[20:40])), (2, generate_text(620, 15))]
    actual = collect_by_doc_id(
        find_contamination(create_documents_df(spark, rows), benchmark_df)
    )
    assert [actual[n].item_ids for n in (1, 2)] == [[0, 1, 2, 7], [0, 7]]


def test_deduplicates_passages_before_verification(spark, monkeypatch):
    original_join = decontamination.salted_join
    candidate_dfs = []
    passage = generate_text(650, 30)
    monkeypatch.setattr(
        decontamination,
        "salted_join",
        lambda *args: candidate_dfs.append(args[0]) or original_join(*args),
    )
    benchmark_df = spark.createDataFrame([(1, passage)], "item_id long, text string")
    for n_copies in (1, 200):
        rows = [
            (n, f"{passage} {generate_text(651, 20)} {generate_text(700 + n, 5)}")
            for n in range(n_copies)
        ]
        assert (
            find_contamination(create_documents_df(spark, rows), benchmark_df)
            .filter("contaminated")
            .count()
            == n_copies
        )
    assert candidate_dfs[0].count() == candidate_dfs[1].count()


def test_decontamination_handles_edge_case_items_and_documents(
    spark, without_broadcasts
):
    short_item = "Which river flows through the old town?"
    null_id_item = generate_text(600, 20)
    items = [
        (2, short_item),
        (1, short_item),
        (None, null_id_item),
        (3, None),
        (4, ""),
        (5, "the of"),
    ]
    contaminated_rows = [
        (1, "so: “WHICH river\nflows, through the old town”"),
        (None, null_id_item),
        (None, null_id_item),
    ]
    contaminated_rows += [
        (3, "which river flows through the old city"),
        (4, "The, of."),
    ]
    clean_rows = [(2, "which river flows through the new city"), *EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, contaminated_rows + clean_rows),
        "contaminated",
        "seed",
        "document",
    )
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    contaminated_df = (
        find_contamination(docs_df, benchmark_df)
        .filter("contaminated")
        .select("doc_id", "item_ids")
    )
    expected = [(1, [1, 2]), (3, [1, 2]), (4, [5]), (None, []), (None, [])]
    assert sorted(map(tuple, contaminated_df.collect()), key=str) == expected
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert sorted(
        (tuple(row)[:2] for row in decontaminated_df.collect()), key=str
    ) == sorted(clean_rows, key=str)
