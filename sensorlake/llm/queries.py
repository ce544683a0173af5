"""Queries that run the corpus operators with production settings on a directory of exported tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each as ``<name>.parquet``.
Large outputs such as token ids are returned as digests so that runs can be compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import bpe, warc
from sensorlake.llm.decontamination import find_contamination
from sensorlake.llm.infilling import fill_in_middle, restore_text
from sensorlake.llm.joins import join_lookup
from sensorlake.llm.line_templates import drop_template_lines
from sensorlake.llm.periodic_runs import find_runs, most_repeated_run
from sensorlake.llm.personal_data import find_personal_data, fit_span_classifier
from sensorlake.llm.personal_examples import generate_labelled_examples
from sensorlake.llm.quality_classifier import (
    NeighbourModel,
    fit_neighbours,
    score_quality,
)
from sensorlake.llm.quality_rules import evaluate_quality
from sensorlake.llm.secret_scan import scan_secrets
from sensorlake.llm.simhash import find_near_duplicate_groups
from sensorlake.llm.token_counts import count_tokens
from sensorlake.llm.tokenizer import resolve_tokenizer_path
from sensorlake.llm.url_reputation import UrlRule, filter_urls
from sensorlake.sources.scratch import create_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# A page's URL path ends with the id of the document extracted from it, e.g. /en/7817.html.
_URL_DOC_ID_PATTERN = r"://[^/?#]*/[^?#]*?([0-9]+)[^0-9?#]*(?:[?#]|\z)"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and how much of it fits in 512 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER)).drop("text")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the spans of personal data (PII) in each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    findings = find_personal_data(
        docs, fit_span_classifier(generate_labelled_examples(spark))
    )
    return findings.select("doc_id", *_span_digests(("email", "ip", "card", "phone")))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents that contain text from a benchmark item, and identify the item."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, tables_dir, "benchmark")).drop(
        "text"
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def text_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove boilerplate lines, whose template recurs across the corpus, from each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_template_lines(docs, count_column="n_dropped_lines")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page. A page is ``bad`` if its document is labelled low quality or toxic."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    doc_flags = (
        read_table(spark, tables_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    )
    doc_id = F.regexp_extract("url", _URL_DOC_ID_PATTERN, 1).try_cast("long")
    labelled_urls = join_lookup(
        pages.select("url", doc_id.alias("doc_id")), doc_flags, ["doc_id"]
    )
    return filter_urls(pages, labelled_urls, URL_RULES)


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's counts and perplexity, and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, tables_dir, "documents"))


def bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.encode(
        docs, resolve_tokenizer_path(ENCODING_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality score. Labels of ``held_out`` rows are excluded from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_quality(
        docs, fit_quality_model(docs, read_table(spark, tables_dir, "labels"))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's credential spans, using ``doc_id`` as the repository and ``source`` as the owner."""
    findings = scan_secrets(read_table(spark, tables_dir, "documents"))
    counts = [
        F.size(
            F.filter("findings", lambda finding: finding["verdict"] == verdict)
        ).cast("long")
        for verdict in ("live", "example")
    ]
    digests = _span_digests(("assign", "access", "hex"))
    return findings.select(
        "doc_id", *digests, counts[0].alias("n_live"), counts[1].alias("n_example")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in a scratch directory and read back each page's record."""
    archive_dir = f"{create_scratch_folder(spark, 'warc')}/archive"
    warc.write_archive(read_table(spark, tables_dir, "pages"), archive_dir)
    records = warc.read_archive(spark, archive_dir).withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    resolved = warc.resolve_revisits(records.drop("payload", "url"), payload_columns)
    return resolved.select("page_id", *payload_columns, "record_type", "refers_to")


def infilling_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the output and the restored text."""
    return fill_in_middle(
        read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's most repeated periodic run, with digests of all its runs and its collapsed text."""
    with_runs = find_runs(docs.select("doc_id", "text")).withColumn(
        "strongest", most_repeated_run(F.col("runs"))
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return with_runs.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> NeighbourModel:
    """Fit a classifier on ``labels.quality``, holding out a fifth of the ids for evaluation."""
    return fit_neighbours(
        docs,
        labels.filter(~_is_held_out()).select(
            "doc_id", F.col("quality").alias("label")
        ),
    )


def _is_held_out() -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def _span_digests(kinds: Sequence[str]) -> list[Column]:
    """Return per-kind counts and a digest of the ``certain`` findings, plus all findings as a string."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(certain_findings, lambda f: f["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_findings = F.filter("findings", lambda finding: finding["certain"])
    digest = F.sha2(format_spans(certain_findings), 256).alias("base_sha256")
    return [
        *map(count_kind, kinds),
        digest,
        format_spans(F.col("findings")).alias("spans"),
    ]
