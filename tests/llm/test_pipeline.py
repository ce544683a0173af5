"""Integration tests for the corpus pipeline and for queries on empty tables."""

import pytest

import corpus_pipeline
from sensorlake.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
QUERIES = [
    queries.token_counts,
    queries.personal_data_spans,
    queries.benchmark_contamination,
    queries.simhash_groups,
    queries.text_without_boilerplate,
    queries.url_verdicts,
    queries.quality_rule_verdicts,
    queries.bpe_digests,
    queries.quality_scores,
    queries.secret_spans,
    queries.archived_pages,
    queries.infilling_digests,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_queries_return_no_rows_for_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_pipeline_applies_each_stage_and_keeps_clean_documents(spark, tmp_path):
    benchmark_text = generate_text(700, 20)
    rows = [(n, f"{generate_text(n)}\nAll rights reserved.") for n in range(30)]
    rows += [(n, generate_text(n).upper().replace(" ", "!! ")) for n in range(30, 50)]
    rows += [
        (50, generate_text(3)),
        (51, f"{generate_text(51)} {benchmark_text}"),
        *EDGE_CASE_ROWS,
    ]
    tables = {
        "labels": [(n, int(n < 30), 0) for n in range(15, 45)],
        "benchmark": [(1, benchmark_text)],
    }
    for name, table_rows in tables.items():
        spark.createDataFrame(table_rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    docs_df = create_documents_df(
        spark,
        [(*row, None, None, None) for row in rows],
        "lang string, source string, n_chars long",
    )
    docs_df = with_conflicting_columns(docs_df, "score", "document", "token_ids")
    input_dtypes, row_counts = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        row_counts.append(docs_df.count())
    output_rows = docs_df.collect()
    assert row_counts == [40, 40, 36, 35, 35]
    assert {row.doc_id for row in output_rows} == {*range(30), None, 901, 904, 905}
    sample_row = next(row for row in output_rows if row.doc_id == 3)
    assert sample_row.n_chars == len(generate_text(3))
    assert sample_row.decoded.replace(" ", "").replace(
        "</w>", " "
    ).strip() == generate_text(3)


def test_boilerplate_removal_preserves_near_duplicate_content(spark):
    footer = f"All rights reserved.\n{generate_text(800, 15)}"
    expected = {n: generate_text(n) for n in range(10)}
    for n_copies in (2, 4, 5, 50):
        for n in range(n_copies):
            expected[1000 * n_copies + n] = (
                f"{generate_text(100 + n_copies, 400)}\n{generate_text(1000 * n_copies + n, 3)}"
            )
            paragraphs = [
                generate_text(200 + 5 * n_copies + i, 80)
                + f" {generate_text(n, 2)}" * (i == n % 5)
                for i in range(5)
            ]
            expected[1000 * n_copies + 500 + n] = "\n".join(paragraphs)
    docs_df = create_documents_df(
        spark, [(n, f"{text}\n{footer}") for n, text in expected.items()]
    )
    cleaned_df = corpus_pipeline.remove_boilerplate(spark, docs_df, "")
    assert dict(cleaned_df.collect()) == expected
    deduplicated = dict(
        corpus_pipeline.remove_near_duplicates(spark, cleaned_df, "").collect()
    )
    assert {n // 500 for n in deduplicated} == {n // 500 for n in expected} and len(
        deduplicated
    ) < len(expected) - 40


def test_pipeline_end_to_end_on_exported_tables(spark, exported):
    result_pdf = corpus_pipeline.run(spark, exported).toPandas()
    labels_pdf = queries.read_table(spark, exported, "labels").toPandas()
    retention_by_quality = (
        labels_pdf.doc_id.isin(result_pdf.doc_id).groupby(labels_pdf.quality).mean()
    )
    assert (
        result_pdf.doc_id.is_unique
        and result_pdf.decoded.is_unique
        and (result_pdf.n_tokens == result_pdf.token_ids.map(len)).all()
    )
    assert retention_by_quality[0] < 0.15 and retention_by_quality[1] > 0.75
