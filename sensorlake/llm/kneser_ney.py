"""An interpolated, modified Kneser-Ney trigram model per language (Chen and Goodman, 1998).

Every n-gram of every text is counted and none is pruned, so the model grows with the corpus. It is a
table of sorted hash arrays, sharded by the hash of the whole n-gram, and is never gathered or broadcast.
An n-gram's counters are its count and, as a context, its followers' total count and how many of
them have a count of one, two and more.

The texts are read once, into chunks that stay where they are. The orders are then counted from the
highest down. A lower order counts distinct longer n-grams rather than occurrences: the chunk that
owns a longer n-gram adds it to its suffix and its context, so only hashes and counts are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from sensorlake.llm import hash_arrays
from sensorlake.llm.texts import whole_text
from sensorlake.llm.token_chunks import Chunk, TextCounts, carried_rows, chunked
from sensorlake.session import task_count
from sensorlake.sources.partitioned import no_rows
from sensorlake.sources.scratch import Workspace

ORDERS = (1, 2, 3)

# The discounts of counts of 0, 1, 2 and more, where the counts are too few or too even to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
_REQUESTS = from_arrow_schema(hash_arrays.REQUESTS)
_BLOCK = 1 << 13
_ALL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class _Texts:
    """Stored chunks, and the columns that they carry."""

    chunks: DataFrame
    buckets: int
    carried: StructType

    @classmethod
    def of(
        cls, docs: DataFrame, space: Workspace, counts: TextCounts = TextCounts()
    ) -> "_Texts":
        buckets = max(docs.rdd.getNumPartitions(), task_count(docs.sparkSession))
        added = {
            "lang": whole_text("lang"),
            **dict.fromkeys(counts.names, F.lit(None).cast("long")),
        }
        carried = docs.withColumns(added).drop("text").schema.toNullable()
        return cls(
            space.store_bucketed(chunked(docs, counts), "chunk", buckets),
            buckets,
            carried,
        )

    def each_chunk(
        self, work: Callable, schema: StructType, replies: DataFrame | None = None
    ) -> DataFrame:
        """Apply ``work`` to each stored chunk and its ``replies``."""
        if replies is None:
            replies = no_rows(self.chunks.sparkSession, "chunk long")
        by_chunk = replies.repartition(self.buckets, "chunk").groupBy("chunk")
        return (
            self.chunks.groupBy("chunk")
            .cogroup(by_chunk)
            .applyInArrow(lambda own, got: work(own, got), schema)
        )

    def scored(
        self, model: DataFrame, replies: DataFrame, left_out: dict[str, int]
    ) -> DataFrame:
        """The carried rows with entropies, under prefixes that leave out so many counts of each trigram."""
        names = [
            prefix + name for prefix in left_out for name in ("entropy", "word_entropy")
        ]
        schema = StructType(
            [*self.carried, *(StructField(name, DoubleType()) for name in names)]
        )
        return self.each_chunk(
            partial(_score, _histograms(model), list(left_out.values()), names),
            schema,
            replies,
        )


@dataclass(frozen=True)
class CountedCorpus:
    """A corpus and its ``model``, both in a workspace. Write the model elsewhere to keep it."""

    model: DataFrame
    _texts: _Texts
    _replies: DataFrame

    def held_out_entropies(self) -> DataFrame:
        """The corpus without ``text``, and with the entropies of :func:`cross_entropies` in two forms.

        ``entropy`` and ``word_entropy`` leave out each token's own occurrence, as gibberish would
        else predict itself. Copies of a text still vouch for each other there, so ``fresh_entropy``
        and ``fresh_word_entropy`` leave out all occurrences of the trigram.
        """
        return self._texts.scored(self.model, self._replies, {"": 1, "fresh_": _ALL})


def count_ngrams(
    docs: DataFrame, space: Workspace, counts: TextCounts = TextCounts()
) -> CountedCorpus:
    """Count all of ``text`` by ``lang``. A null ``lang`` becomes the language with the empty name."""
    texts = _Texts.of(docs, space, counts)
    sizes = texts.chunks.groupBy("lang").agg(F.sum("size")).collect()
    shards = {language: size // hash_arrays.SHARD_KEYS + 1 for language, size in sizes}
    tables, replies = [], []
    for order in reversed(ORDERS):
        sent = texts.each_chunk(
            partial(_send_counts, shards, order), _REQUESTS, *replies[-1:]
        )
        results = space.store(hash_arrays.add_up(sent, shards))
        tables.append(hash_arrays.table_in(results).withColumn("order", F.lit(order)))
        replies.append(
            hash_arrays.replies_in(results).withColumn("order", F.lit(order))
        )
    return CountedCorpus(
        reduce(DataFrame.union, tables), texts, reduce(DataFrame.union, replies)
    )


def cross_entropies(model: DataFrame, docs: DataFrame, space: Workspace) -> DataFrame:
    """Score other ``docs`` by a stored ``model``, and return them without their ``text``.

    ``entropy`` is the mean negative log probability of a text's tokens, and ``word_entropy`` that of
    its tokens other than ASCII symbols. They are null without such tokens, and in a language that
    the model lacks.
    """
    texts = _Texts.of(docs, space)
    shards = hash_arrays.shard_counts(model)
    replies = []
    for order in ORDERS:
        sent = texts.each_chunk(partial(_send_keys, shards, order), _REQUESTS)
        table = model.where(F.col("order") == order)
        results = hash_arrays.look_up(
            table, sent, shards, n_counters=1 if order == ORDERS[-1] else 5
        )
        replies.append(
            space.store(
                hash_arrays.replies_in(results).withColumn("order", F.lit(order))
            )
        )
    return texts.scored(model, reduce(DataFrame.union, replies), {"": 0})


def _send_keys(
    shards: dict[str, int], order: int, stored: pa.Table, _replies: pa.Table
) -> pa.Table:
    chunk = Chunk.of(stored)
    if chunk.language not in shards:
        return hash_arrays.REQUESTS.empty_table()
    keys, _ = chunk.keyed(order, shards[chunk.language])
    return hash_arrays.requests(chunk.language, chunk.number, keys)


def _send_counts(
    shards: dict[str, int], order: int, stored: pa.Table, replies: pa.Table
) -> pa.Table:
    """What a chunk adds to the n-grams of an ``order``, given the ``replies`` for the next higher."""
    chunk = Chunk.of(stored)
    keys, key_at = chunk.keyed(order, shards[chunk.language])
    tally = partial(np.bincount, minlength=len(keys))
    if order == ORDERS[-1]:
        amounts = [tally(np.delete(key_at, chunk.starts))]
    else:
        ends = chunk.ngrams(order + 1, shards[chunk.language]).firsts()
        owned, (counts, *_) = hash_arrays.read_replies(replies)
        ends, counts = (
            values.compress(owned & (counts > 0)) for values in (ends, counts)
        )
        contexts = key_at[ends - 1]
        followers = (
            tally(contexts.compress(kind))
            for kind in (counts == 1, counts == 2, counts > 2)
        )
        amounts = [tally(key_at[ends]), tally(contexts, counts), *followers]
    return hash_arrays.requests(chunk.language, chunk.number, keys, amounts)


def _histograms(model: DataFrame) -> dict[str, tuple[int, np.ndarray]]:
    """Each language's number of shards, and the histogram of each of its orders."""
    sums = [
        F.sum(F.when(F.col("order") == order, F.col("histogram")[at]))
        for order in ORDERS
        for at in range(7)
    ]
    rows = model.groupBy("lang", "shards").agg(*sums).collect()
    return {
        language: (shards, np.reshape(totals, (len(ORDERS), -1)))
        for language, shards, *totals in rows
    }


def _score(
    languages: dict,
    left_out: list[int],
    names: list[str],
    stored: pa.Table,
    replies: pa.Table,
) -> pa.Table:
    chunk = Chunk.of(stored)
    rows = carried_rows(stored)
    entropies = [pa.nulls(rows.num_rows, pa.float64())] * len(names)
    if chunk.language in languages:
        costs = _costs(chunk, *languages[chunk.language], replies, left_out)
        entropies = [
            chunk.means(row, among)
            for row in costs
            for among in (chunk.tokens > 0, chunk.is_word)
        ]
    return pa.table([*rows.columns, *entropies], [*rows.column_names, *names])


def _costs(
    chunk: Chunk,
    shards: int,
    histograms: np.ndarray,
    replies: pa.Table,
    left_out: list[int],
) -> np.ndarray:
    """The negative log probability of every token, in a row for each number of counts left out."""
    discounts = list(map(_discounts, histograms))
    key_at, figures = [], []
    for order in ORDERS:
        key_at.append(chunk.keyed(order, shards)[1])
        counts, *as_context = hash_arrays.read_replies(
            replies.filter(pc.field("order") == order)
        )[1]
        if as_context:
            as_context = as_context[0], sum(
                map(np.multiply, discounts[order][1:], as_context[1:])
            )
        figures.append(np.stack([counts, *as_context], axis=1, dtype=float))
    by_count = histograms[0, 1:6]
    total = histograms[0, 6]
    empty_context = total, by_count @ discounts[0][[1, 2, 3, 3, 3]]

    costs = np.zeros((len(left_out), len(chunk.codes)))
    for start in range(1, len(chunk.codes), _BLOCK):
        # An n-gram is the context of the longer one that ends a place later.
        found = [
            rows.take(at[start - 1 : start + _BLOCK], axis=0).T.copy()
            for rows, at in zip(figures, key_at)
        ]
        contexts = [empty_context, *(rows[1:, :-1] for rows in found)]
        orders = [
            _Order(rows[0, 1:], *context, own)
            for rows, context, own in zip(found, contexts, discounts)
        ]
        for row, most in enumerate(left_out):
            costs[row, start : start + _BLOCK] = -np.log(
                _probability(orders, most, 1 / max(by_count.sum(), 1))
            )
    return costs


class _Order:
    """For each token: the count of the n-gram that it ends, and what the others of its context add up to."""

    def __init__(
        self,
        counts: np.ndarray,
        total: np.ndarray,
        freed: np.ndarray,
        discounts: np.ndarray,
    ):
        self.counts, self._discounts = counts, discounts
        # The floors change nothing unless two n-grams share a key.
        self._others = np.maximum(total - counts, 0)
        self._freed_by_others = np.maximum(
            freed - self._discount(counts), discounts[1:].min() * (self._others > 0)
        )

    def _discount(self, counts: np.ndarray) -> np.ndarray:
        return self._discounts.take(counts.astype(np.int64), mode="clip")

    def probability(self, counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """The probability of each token if its n-gram had these ``counts``."""
        discount = self._discount(counts)
        total = self._others + counts
        unseen = total == 0
        return (
            counts - discount + (self._freed_by_others + discount + unseen) * lower
        ) / (total + unseen)


def _probability(
    orders: list[_Order], left_out: np.ndarray | int, uniform: float
) -> np.ndarray | float:
    if not orders:
        return uniform
    *lower, highest = orders
    remaining = np.maximum(highest.counts - left_out, 0)
    # A lower order loses a count only if the longer n-gram vanishes altogether.
    vanishes = (remaining == 0) & (highest.counts > 0)
    return highest.probability(remaining, _probability(lower, vanishes, uniform))


def _discounts(n: np.ndarray) -> np.ndarray:
    """The discounts, from how many n-grams have each count from one to four."""
    if n[1:5].all():
        y = n[1] / (n[1] + 2 * n[2])
        estimates = [
            count - (count + 1) * y * n[count + 1] / n[count] for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array(_FALLBACK_DISCOUNTS)
