"""Pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of exported tables, and
processes the full output of the previous stage. All stages but the last preserve the input schema.
No stage truncates long texts, and empty input yields empty output. Extra columns pass through
unchanged regardless of name, unless the last stage overwrites them with its output columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import bpe
from sensorlake.llm.decontamination import drop_contaminated
from sensorlake.llm.line_templates import drop_template_lines
from sensorlake.llm.quality_classifier import drop_low_quality
from sensorlake.llm.queries import ENCODING_TOKENIZER, fit_quality_model, read_table
from sensorlake.llm.simhash import drop_near_duplicates
from sensorlake.llm.tokenizer import resolve_tokenizer_path
from sensorlake.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. If there are no labels, keep all documents.

    A null or empty text is scored as the fraction of positive labels, so it is dropped only when that
    fraction is low. Scores equal to the threshold are kept, and duplicate rows get the same outcome.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring boilerplate lines and recompute ``n_chars``.

    All rows are kept, including duplicates, and null texts stay null. Near-duplicates keep their body text.
    """
    cleaned_df = drop_template_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near-duplicates.

    Null ids sort last, and identical rows are deduplicated. Null and empty texts form one group.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item, including duplicates. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the text ``decoded`` from those ids.

    Every row is encoded, and a null or empty text has no tokens.
    """
    return bpe.encode(
        docs, resolve_tokenizer_path(ENCODING_TOKENIZER), with_decoded=True
    ).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
