"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A document is contaminated by a benchmark item if 13 tokens in any 16-token window match, position
by position. A seed is the hash of the tokens selected by a mask. For any placement of three
substitutions in 16 tokens, at least one mask avoids them all, so the seed join has no false
negatives. Each candidate is then verified against its surrounding tokens. Shorter items must match
in roughly the same proportion of tokens, and use additional masks that give the same guarantee.

Tokens are lowercased runs of letters and digits, so matching ignores punctuation and whitespace. In
scripts written without spaces, each character and its combining marks form one token.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.joins import join_lookup, document_key, join_documents
from sensorlake.llm.texts import (
    UNSPACED_SCRIPTS,
    Words,
    combine_hashes,
    from_utf8,
    lengths_to_offsets,
    broadcast_model,
    to_utf8,
    make_arrow_udf,
    sanitize_text,
)
from sensorlake.operators.joins import salted_join
from sensorlake.sources.scratch import materialize

_MAX_BLOOM_WORDS = 1 << 22
_CONTEXTS_PER_SLICE = 100_000
_SEED_SCHEMA = (
    "n_tokens int, seeds array<struct<seed: long, position: int, context: array<int>>>"
)
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds and seed masks that guarantee detection. A 1 in a mask selects a token.

    Items shorter than ``window`` are compared in full, with fewer substitutions allowed. Common
    phrases can match them by chance, so an inexact match must also share ``min_telling`` informative
    tokens. A word of four or more bytes counts as one, since frequent words are short, and a
    character from a script without spaces counts as half.

    Items with fewer than ``min_quoted`` tokens and fewer than ``min_quoted_bytes`` bytes occur by
    chance in any prose, so they only match texts consisting of exactly those tokens.
    """

    window: int = 16
    agreeing: int = 13
    masks: tuple[str, ...] = ("111111", "1111011", "1101111")
    min_telling: int = 4
    min_quoted: int = 3
    min_quoted_bytes: int = 24

    @property
    def reach(self) -> int:
        """Maximum offset, in tokens, of a seed from the start of a window containing it."""
        return self.window - min(map(len, self.masks))

    def needed(self, length: int) -> int:
        """Return the minimum number of matching tokens for an item of ``length`` (at most ``window``)."""
        return length - (length + 1) * (self.window - self.agreeing) // self.window

    def masks_for(self, length: int) -> list[str]:
        """Return masks that cover every allowed substitution pattern in ``length`` tokens."""
        if length == self.window:
            return list(self.masks)
        max_mismatches = length - self.needed(length)
        weight = min(length - max_mismatches, *map(len, self.masks))
        uncovered = {
            sum(1 << pos for pos in positions)
            for positions in combinations(range(length), max_mismatches)
        }

        def get_covered_patterns(mask: str) -> set[int]:
            shifted_masks = [
                int(mask[::-1], 2) << start for start in range(length - len(mask) + 1)
            ]
            return {
                pattern
                for pattern in uncovered
                if any(not pattern & bits for bits in shifted_masks)
            }

        # The first `weight` matching tokens always form one of these candidate masks.
        candidates = [
            f"{bits:b}"
            for bits in range(1, 1 << weight + max_mismatches, 2)
            if bits.bit_count() == weight
        ]
        selected = [mask for mask in self.masks if len(mask) <= length]
        uncovered = uncovered.difference(*map(get_covered_patterns, selected))
        while uncovered:
            selected.append(
                max(candidates, key=lambda mask: len(get_covered_patterns(mask)))
            )
            uncovered -= get_covered_patterns(selected[-1])
        return selected


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, and ``first_token`` (the earliest verified seed).

    ``benchmark`` must have ``item_id`` and ``text`` columns. If several items share a passage, all
    are listed. An item with a null id flags the document but is not listed. Null and empty texts
    never match on either side, and an empty benchmark flags no documents. Duplicate rows are
    preserved. Input columns with the same names as the output columns are overwritten.
    """
    seeds = _build_benchmark_seeds(benchmark, config)
    # Seeds shared by the same items have the same `members` digest, so each document joins each item list once.
    matches = (
        _find_overlaps(docs, seeds, config)
        .groupBy("document", "members")
        .agg(F.min("position").alias("position"))
    )
    item_ids_lookup = seeds.select("members", "item_ids").dropDuplicates(["members"])
    contaminated_docs = (
        join_lookup(matches, item_ids_lookup, ["members"])
        .select("document", "position", F.explode_outer("item_ids").alias("item_id"))
        .groupBy("document")
        .agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.min("position").alias("first_token"),
        )
        .withColumn("contaminated", F.lit(True))
    )
    return join_documents(docs, contaminated_docs, "left").withColumns(
        {
            "contaminated": F.coalesce("contaminated", F.lit(False)),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows that :func:`find_contamination` would not flag, keeping all input columns."""
    matches = _find_overlaps(docs, _build_benchmark_seeds(benchmark, config), config)
    return join_documents(docs, matches.select("document").distinct(), "left_anti")


def _build_benchmark_seeds(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each distinct seed and context, with its ``item_ids`` and their digest in ``members``."""
    lengths = range(1, config.window + 1)
    lengths_by_mask = _group_lengths_by_mask(config, lengths)
    seeds_udf = make_arrow_udf(
        lambda texts: _extract_seeds(texts, config, lengths_by_mask, None), _SEED_SCHEMA
    )
    return materialize(
        benchmark.select("item_id", F.inline(F.array(seeds_udf(sanitize_text()))))
        .select("item_id", "n_tokens", F.inline("seeds"))
        .groupBy(
            "seed",
            F.col("context").alias("item_context"),
            F.least("n_tokens", F.lit(config.window)).alias("length"),
        )
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        .withColumn(
            "needed", F.get(F.lit([*map(config.needed, lengths)]), F.col("length") - 1)
        )
        .withColumn("members", F.md5(F.to_json("item_ids"))),
        "item-seeds",
    )


def _find_overlaps(
    docs: DataFrame, seeds: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the ``document``, ``position`` and ``members`` of every verified hit.

    Hits are deduplicated by seed and context, so a passage shared by many documents is verified once.
    """
    items = seeds.drop("item_ids")
    lengths = [row.length for row in seeds.select("length").distinct().collect()]
    lengths_by_mask = _group_lengths_by_mask(config, [config.window, *lengths])
    # Almost no corpus seeds occur in the benchmark, so drop them with a Bloom filter before the shuffle.
    bloom = broadcast_model(docs.sparkSession, _build_bloom_filter(items))
    seeds_udf = make_arrow_udf(
        lambda texts: _extract_seeds(texts, config, lengths_by_mask, bloom.value),
        _SEED_SCHEMA,
    )
    hits = docs.select(document_key(), F.inline(seeds_udf(sanitize_text()).seeds))
    hits = materialize(hits.withColumn("around", F.xxhash64("context")), "hits")
    join_keys = ["seed", "around"]
    contexts = materialize(hits.select(*join_keys, "context").distinct(), "contexts")
    verified = (
        salted_join(contexts, items, ["seed"], F.col("around"), _CONTEXTS_PER_SLICE)
        .filter(_is_verified_match(config))
        .groupBy(*join_keys)
        .agg(F.collect_set("members").alias("members"))
    )
    return join_lookup(hits, verified, join_keys).select(
        "document", "position", F.explode("members").alias("members")
    )


def _is_verified_match(config: OverlapConfig) -> Column:
    def count_matches(start: int) -> Column:
        return sum(token_matches[start : start + config.window])

    doc_context = F.col("context")
    item_context = F.col("item_context")
    token_matches = [
        ((doc_context[i] == item_context[i]) & (doc_context[i] != 0)).cast("int")
        for i in range(config.reach + config.window)
    ]
    match_counts = F.array(*map(count_matches, range(config.reach + 1)))
    weights = F.zip_with(
        doc_context,
        item_context,
        lambda x, y: F.when(x == y, x.bitwiseAND(3)).otherwise(0),
    )
    is_informative = (
        F.aggregate(weights, F.lit(0), lambda acc, x: acc + x) >= 2 * config.min_telling
    )
    is_exact = F.forall(
        F.zip_with(doc_context, item_context, lambda x, y: (y == 0) | (x == y)),
        lambda match: match,
    )
    return (F.array_max(match_counts) >= F.col("needed")) & (
        (F.col("length") == config.window) | is_exact | is_informative
    )


def _group_lengths_by_mask(
    config: OverlapConfig, lengths: Sequence[int]
) -> dict[str, list[int]]:
    lengths_by_mask = {}
    for length in lengths:
        for mask in config.masks_for(length):
            lengths_by_mask.setdefault(mask, []).append(length)
    return lengths_by_mask


def _extract_seeds(
    texts: pa.Array,
    config: OverlapConfig,
    lengths_by_mask: Mapping[str, list[int]],
    bloom: np.ndarray | None,
) -> list:
    """Extract each text's seeds and their context token hashes, zero-padded at the text boundaries.

    The two lowest bits of a context hash hold the token's informativeness weight, in half units.
    For benchmark items, ``bloom`` is None and only the masks for the item's length are applied.
    """
    words = Words.of(_normalize_texts(texts))
    token_hashes = words.hashes()
    text_index = words.text_index
    n_tokens = np.bincount(text_index, minlength=len(texts))
    offsets = lengths_to_offsets(n_tokens)
    byte_lengths = pc.binary_length(words.vocabulary).to_numpy()
    positions, seeds = [], []
    for mask, lengths in lengths_by_mask.items():
        n_windows = max(len(token_hashes) - len(mask) + 1, 0)
        selected_tokens = (
            token_hashes[shift : shift + n_windows]
            for shift, bit in enumerate(mask)
            if bit == "1"
        )
        hashes = combine_hashes(int(mask, 2), *selected_tokens)
        indices = (
            np.arange(n_windows)
            if bloom is None
            else _probe_bloom_filter(bloom, hashes)
        )
        indices = indices[text_index[indices] == text_index[indices + len(mask) - 1]]
        if bloom is None or max(lengths) < config.min_quoted:
            is_eligible = np.isin(
                np.minimum(n_tokens[text_index[indices]], config.window), lengths
            )
            if bloom is not None:
                is_eligible |= (
                    sum(
                        byte_lengths[words.codes[indices + shift]]
                        for shift in range(len(mask))
                    )
                    >= config.min_quoted_bytes
                )
            indices = indices[is_eligible]
        positions.append(indices)
        seeds.append(hashes[indices])
    sort_order = np.argsort(np.concatenate(positions), kind="stable")
    positions = np.concatenate(positions)[sort_order]
    seeds = np.concatenate(seeds)[sort_order]

    starts = offsets[text_index[positions]]
    ends = offsets[text_index[positions] + 1]
    weights = np.where(
        byte_lengths > 3,
        2,
        byte_lengths == 3 * pc.utf8_length(words.vocabulary).to_numpy(),
    ).astype(np.int32)
    short_hashes = (
        (token_hashes >> np.uint64(35)).astype(np.int32) << 2
        | weights[words.codes]
        | np.int32(-(1 << 31))
    )
    context = np.zeros((len(positions), config.reach + config.window), np.int32)
    for column in range(context.shape[1]):
        indices = positions + column - config.reach
        in_bounds = (indices >= starts) & (indices < ends)
        context[in_bounds, column] = short_hashes[indices[in_bounds]]
    contexts = pa.FixedSizeListArray.from_arrays(context.ravel(), context.shape[1])
    seed_structs = pa.StructArray.from_arrays(
        [seeds.view(np.int64), positions - starts, contexts],
        ["seed", "position", "context"],
    )
    return [
        n_tokens,
        pa.ListArray.from_arrays(
            np.searchsorted(positions, offsets).astype(np.int32), seed_structs
        ),
    ]


def _normalize_texts(texts: pa.Array) -> pa.Array:
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    cleaned = pc.replace_substring_regex(cleaned, UNSPACED_SCRIPTS + r"\pM*", r" \0 ")
    data, offsets = to_utf8(pc.utf8_lower(cleaned))
    return from_utf8(_PUNCTUATION_TO_SPACE[data], offsets)


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of at most 32 MB, where each seed sets three bits in one 64-bit word.

    A larger benchmark only raises the false positive rate, letting more seeds through to the join.
    """
    n_words = min(1 << (16 * items.count()).bit_length(), _MAX_BLOOM_WORDS)
    seed = F.col("seed")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.shiftright(seed, shift).bitwiseAND(63)
        )
        for shift in (0, 6, 12)
    )
    nonzero_words = (
        items.groupBy(
            F.shiftrightunsigned(seed, 32).bitwiseAND(n_words - 1).alias("word")
        )
        .agg(
            F.bit_or(first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)).alias("bits")
        )
        .toArrow()
    )
    bloom = np.zeros(n_words, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the ``seeds`` that may be in the filter."""
    seeds = seeds.view(np.int64)
    bits = bloom[(seeds >> 32) & (len(bloom) - 1)]
    indices = np.flatnonzero(bits)
    for shift in (0, 6, 12):
        indices = indices[(bits[indices] >> ((seeds[indices] >> shift) & 63)) & 1 == 1]
    return indices
