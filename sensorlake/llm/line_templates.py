"""Remove boilerplate lines by mining templates with a fixed-depth parse tree (He et al., 2017).

Tokens containing a digit, an ``@`` or a ``://`` are treated as variables and masked. Each line is then
routed to a leaf by its token count and its leading tokens. Within that leaf, a token that is rare
at its position is also treated as a variable. The result is the line's template::

    Posted by alice on 2024-03-01 in the forum   ->   Posted by <*> on <*> in the forum

The published parser updates its leaves line by line. Here a leaf is a grouping key and its tokens
are counted, so any leaf can be distributed across the cluster and row order does not matter.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sensorlake.llm.joins import (
    join_lookup,
    document_key,
    join_documents,
    temp_column_name,
)
from sensorlake.llm.texts import (
    as_bytes,
    lengths_to_offsets,
    make_arrow_udf,
    sanitize_text,
)
from sensorlake.sources.scratch import materialize

_VARIABLE_TOKEN_PATTERN = re.compile(rb"[0-9@]|://")
_NON_VARIABLE_BYTES = bytes(set(range(256)) - set(b"0123456789@:"))
# Lines are split on whitespace, so a space cannot collide with a real token.
_WILDCARD = b" "


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for generalising lines into templates and for treating a template as recurring.

    A line whose fraction of frequent tokens is below ``similarity`` is its own template. Exact duplicates
    of a document count as one text, so they do not turn its lines into boilerplate. A line with at
    least ``long_tokens`` tokens is unlikely to recur by chance, so two distinct texts are enough for it.

    A long line is *shared* if another text has a line with the same first ``long_tokens`` tokens. A text is
    a near-duplicate if shared lines hold at least the fraction ``similarity`` of its tokens, or at least
    ``article_tokens`` more tokens than its other lines. Near-duplicates whose longest shared lines have
    the same prefix form a cluster (``family``) and count as one text.
    """

    leading_tokens: int = 2
    similarity: float = 0.8
    min_texts: int = 5
    long_tokens: int = 10
    article_tokens: int = 100


def drop_template_lines(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    count_column: str | None = None,
) -> DataFrame:
    """Remove every line with a recurring template from ``text``, in all documents that contain it.

    Near-duplicates of an article do not make it boilerplate: they keep every long line that occurs mostly
    in one cluster, so deduplication can still match them. A long template that occurs in several
    texts, but too few to be boilerplate, is kept in the text with the smallest id (nulls last) and in
    any text that consists mostly of shared lines.

    Lines are delimited by ``\\n``. Blank lines and lines that repeat only within one text are kept.
    All rows are preserved, including duplicates, rows with a null id and rows whose text becomes empty.
    Null texts stay null, long texts are parsed in full, and empty input gives empty output. Other
    columns are unchanged, except ``count_column``, which is set to the number of lines removed.
    """
    line_numbers_col = temp_column_name()
    recurring_by_doc = _find_recurring_lines(docs, rules).groupBy("document")
    joined = join_documents(
        docs,
        recurring_by_doc.agg(F.collect_set("line").alias(line_numbers_col)),
        "left",
    )
    updates = {
        "text": F.when(F.isnull(line_numbers_col), F.col("text")).otherwise(
            _remove_lines(line_numbers_col)
        )
    }
    if count_column:
        updates[count_column] = F.coalesce(F.array_size(line_numbers_col), F.lit(0))
    return joined.withColumns(updates).drop(line_numbers_col)


def _remove_lines(line_numbers_col: str) -> Column:
    lines = F.split(sanitize_text(), "\n")
    remaining = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), line_numbers_col
    )
    # Wrap in a single-element array so the split is evaluated once per text instead of once per line.
    return F.transform(
        F.array(lines),
        lambda all_lines: F.array_join(
            F.transform(remaining, lambda n: all_lines[n]), "\n"
        ),
    )[0]


def _find_recurring_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the ``document`` key and ``line`` number of each line to drop. Only hashes are shuffled."""
    parse_udf = make_arrow_udf(
        lambda texts: _parse_lines(texts, rules),
        "n_tokens long, lines array<struct<line: int, width: int, leaf: long, form: long, opening: long>>",
    )
    parsed = docs.select(document_key(), F.inline(F.array(parse_udf(sanitize_text()))))
    lines = materialize(
        parsed.select("document", "n_tokens", F.inline("lines")), "lines"
    )
    candidates = join_lookup(
        _assign_templates(docs, lines, rules),
        _find_mostly_shared_docs(lines, rules),
        ["document"],
        "left",
    )

    text_hash = F.col("document.text_hash")
    is_long = F.col("width") >= rules.long_tokens
    first_doc = F.min(
        F.struct(F.isnull("document.doc_id"), "document.doc_id", text_hash)
    )
    template_stats = (
        candidates.groupBy("template", F.coalesce("family", text_hash))
        .agg(F.count_distinct(text_hash).alias("size"), first_doc.alias("first"))
        .groupBy("template")
        .agg(
            F.count("*").alias("n_texts"),
            F.min("first")["text_hash"].alias("owner"),
            (2 * F.max("size") > F.sum("size")).alias("of_one_family"),
        )
        .filter("n_texts > 1")
    )
    is_article_line = is_long & F.col("family").isNotNull() & F.col("of_one_family")
    is_boilerplate = (F.col("n_texts") >= rules.min_texts) & ~is_article_line
    is_duplicate_line = is_long & F.isnull("shared") & (text_hash != F.col("owner"))
    return join_lookup(candidates, template_stats, ["template"]).filter(
        is_boilerplate | is_duplicate_line
    )


def _assign_templates(
    docs: DataFrame, lines: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return the ``lines`` that occur in multiple texts or match a mined template, with their ``template``."""
    n_texts = F.count_distinct("document.text_hash").alias("n_texts")
    forms = materialize(
        lines.groupBy("leaf", "form").agg(
            n_texts, F.min(F.struct("document", "line")).alias("at")
        ),
        "forms",
    )
    templates = (
        forms.filter("n_texts > 1")
        .join(_mine_templates(docs, forms, rules), "form", "full")
        .select("form", F.coalesce("template", "form").alias("template"))
    )
    return materialize(
        join_lookup(lines, templates, ["form"]).select(
            "document", "line", "width", "template"
        ),
        "templates",
    )


def _find_mostly_shared_docs(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each ``document`` with over half its tokens in ``shared`` lines, and its ``family`` if a near-duplicate."""
    long_lines = lines.filter(F.col("width") >= rules.long_tokens)
    text_hash = F.col("document.text_hash")
    shared_prefixes = (
        long_lines.groupBy("opening")
        .agg((F.min(text_hash) != F.max(text_hash)).alias("twice"))
        .filter("twice")
    )
    n_shared = F.col("shared")
    n_tokens = F.col("n_tokens")
    is_near_duplicate = (n_shared / n_tokens >= rules.similarity) | (
        2 * n_shared - n_tokens >= rules.article_tokens
    )
    return (
        join_lookup(
            long_lines, shared_prefixes.select("opening"), ["opening"], "left_semi"
        )
        .select("document", "n_tokens", "line", "width", "opening")
        .distinct()
        .groupBy("document", "n_tokens")
        .agg(
            F.sum("width").alias("shared"),
            F.min(F.struct(-F.col("width"), "line", "opening")).alias("longest"),
        )
        .filter(2 * n_shared > n_tokens)
        .select(
            "document",
            "shared",
            F.when(is_near_duplicate, F.col("longest.opening")).alias("family"),
        )
    )


def _mine_templates(
    docs: DataFrame, forms: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return the ``template`` of each masked ``form`` that has rare tokens but still meets ``rules.similarity``."""
    is_frequent = F.sum("n_texts") >= rules.min_texts
    candidate_leaves = (
        forms.groupBy("leaf")
        .agg((is_frequent & (F.count("*") > 1)).alias("busy"))
        .filter("busy")
    )
    # Re-read one example line for each form in these leaves to recover its tokens.
    examples = (
        join_lookup(forms, candidate_leaves.select("leaf"), ["leaf"], "left_semi")
        .groupBy(F.col("at.document").alias("document"))
        .agg(F.collect_list(F.struct("at.line", "form", "n_texts")).alias("wanted"))
    )
    hash_tokens_udf = make_arrow_udf(
        lambda texts, line_numbers: [
            _hash_token_positions(texts, line_numbers, rules.leading_tokens)
        ],
        "cells array<array<long>>",
    )
    tokenized_forms = materialize(
        join_documents(docs.select("doc_id", "text"), examples, "inner")
        .select(
            "wanted",
            hash_tokens_udf(sanitize_text(), F.col("wanted.line")).cells.alias("cells"),
        )
        .select(F.inline(F.arrays_zip("wanted", "cells")))
        .select("wanted.form", "wanted.n_texts", "cells")
        .dropDuplicates(["form"]),
        "members",
    )
    token_hashes = tokenized_forms.select(
        "form",
        "n_texts",
        F.size("cells").alias("width"),
        F.explode("cells").alias("cell"),
    )
    frequent_tokens = (
        token_hashes.groupBy("cell")
        .agg(is_frequent.alias("common"))
        .filter("common")
        .select("cell")
    )
    n_common = F.count("*") + rules.leading_tokens
    n_tokens = F.col("width") + rules.leading_tokens
    return (
        join_lookup(token_hashes, frequent_tokens, ["cell"], "left_semi")
        .groupBy("form", "width")
        .agg(F.bit_xor("cell").alias("template"), n_common.alias("n_common"))
        .filter(
            (F.col("n_common") < n_tokens)
            & (F.col("n_common") / n_tokens >= rules.similarity)
        )
        .select("form", "template")
    )


def _mask_tokens(line: bytes) -> list[bytes]:
    """Tokenize a line and mask its variable tokens. A mostly variable line is treated as data and left unmasked."""
    tokens = line.split()
    if not line.translate(None, _NON_VARIABLE_BYTES):
        return tokens
    masked = [
        _WILDCARD if _VARIABLE_TOKEN_PATTERN.search(token) else token
        for token in tokens
    ]
    return masked if 2 * masked.count(_WILDCARD) <= len(tokens) else tokens


def _hash_leaf(tokens: list[bytes], leading_tokens: int) -> int:
    return xxh3_64_intdigest(b"\n".join(tokens[:leading_tokens]), len(tokens))


def _parse_lines(texts: pa.Array, rules: TemplateRules) -> list:
    """Return each text's token count, and the line number, token count and hashes of its non-blank lines."""
    line_numbers = []
    token_counts = []
    leaf_hashes = []
    form_hashes = []
    prefix_hashes = []
    offsets = [0]
    for text in as_bytes(texts):
        for line_number, line in enumerate(text.split(b"\n")):
            if tokens := _mask_tokens(line):
                line_numbers.append(line_number)
                token_counts.append(len(tokens))
                leaf_hashes.append(_hash_leaf(tokens, rules.leading_tokens))
                form_hashes.append(xxh3_64_intdigest(b"\n".join(tokens)))
                prefix_hashes.append(
                    xxh3_64_intdigest(b"\n".join(tokens[: rules.long_tokens]))
                )
        offsets.append(len(line_numbers))
    columns = [
        pa.array(line_numbers, pa.int32()),
        pa.array(token_counts, pa.int32()),
        *map(_to_signed_int64, (leaf_hashes, form_hashes, prefix_hashes)),
    ]
    lines = pa.StructArray.from_arrays(
        columns, ["line", "width", "leaf", "form", "opening"]
    )
    return [
        np.diff(lengths_to_offsets(token_counts)[offsets]),
        pa.ListArray.from_arrays(offsets, lines),
    ]


def _hash_token_positions(
    texts: pa.Array, line_numbers: pa.Array, leading_tokens: int
) -> pa.Array:
    """Hash the leaf, position and value of each non-leading token in the given lines."""
    token_hashes = []
    line_offsets = [0]
    line_numbers_by_text = line_numbers.to_pylist()
    for text, selected in zip(as_bytes(texts), line_numbers_by_text):
        lines = text.split(b"\n")
        for line_number in selected:
            tokens = _mask_tokens(lines[line_number])
            seed = _hash_leaf(tokens, leading_tokens) >> 1
            token_hashes += map(
                xxh3_64_intdigest,
                tokens[leading_tokens:],
                range(seed, seed + len(tokens)),
            )
            line_offsets.append(len(token_hashes))
    text_offsets = lengths_to_offsets(
        [len(selected) for selected in line_numbers_by_text]
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        text_offsets,
        pa.ListArray.from_arrays(line_offsets, _to_signed_int64(token_hashes)),
    )


def _to_signed_int64(hashes: list[int]) -> np.ndarray:
    return np.array(hashes, np.uint64).view(np.int64)
