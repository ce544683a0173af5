"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints within Hamming distance ``k`` differ in at most ``k`` blocks and match on all others.
There is one hash table for each choice of ``k`` free blocks, with the remaining blocks as the bucket
key. Only fingerprints in the same bucket are compared. To handle skew, oversized buckets are split
recursively on blocks of their free bits, which bounds bucket size without missing any pair.
"""

import json
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sensorlake.llm.joins import (
    join_lookup,
    document_key,
    join_documents,
    temp_column_name,
)
from sensorlake.llm.texts import as_bytes, make_arrow_udf, sanitize_text
from sensorlake.operators.components import connected_components
from sensorlake.sources.scratch import materialize

_SEED = 42
_ALL_BITS_MASK = -1
# Number of blocks in a bucket key: 38 bits at distance 2, enough for billions of documents.
_SHARED_BLOCKS = 3
_HASH_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, hexadecimal ``fingerprint`` and ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the smallest id in the connected component, or null if all its ids are null. A text with fewer
    than ``shingle_words`` words is a single shingle. Null and blank texts have fingerprint zero, which
    is linked like any other. Duplicate rows are preserved, and other columns are ignored.
    """
    return _assign_representatives(docs, shingle_words, max_distance).select(
        "document.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to the row with the smallest id in each connected component, preserving all columns.

    Null ids sort last, and a hash of the text breaks ties. Among rows with the same id and text, an
    arbitrary one is kept. Null and blank texts also form a component.
    """
    duplicate_keys = materialize(
        _assign_representatives(docs, shingle_words, max_distance)
        .groupBy("document", (F.col("document") == F.col("leader")).alias("leads"))
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1)),
        "surplus",
    )
    unique_docs = join_documents(docs, duplicate_keys.select("document"), "left_anti")
    repeated_representatives = duplicate_keys.filter("leads").select("document")
    if repeated_representatives.isEmpty():
        return unique_docs
    key_column = temp_column_name()
    repeated_docs = join_documents(
        docs, repeated_representatives, "left_semi"
    ).withColumn(key_column, document_key())
    return unique_docs.union(
        repeated_docs.dropDuplicates([key_column]).drop(key_column)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash, setting each bit that is set in over half of the shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = 128
) -> DataFrame:
    """Return each pair ``a < b`` of fingerprints within Hamming distance ``max_distance`` exactly once.

    Values in the ``fingerprint`` column must be distinct. Buckets with more than ``bucket_limit``
    members are split before the self-join, unless they have too few free bits to split, in which
    case the number of free bits bounds their size.
    """
    parents, buckets = [_Table(0, _ALL_BITS_MASK, ())], []
    pending = fingerprints.select("fingerprint", F.lit(0).alias("parent"))
    first_id = 0
    while parents:
        tables = [child for parent in parents for child in parent.split(max_distance)]
        bucketed = pending.select(
            "fingerprint", F.inline(_child_tables(tables, first_id))
        ).withColumn("bucket", F.col("fingerprint").bitwiseAND(F.bitwise_not("free")))
        candidate_buckets = (
            bucketed.groupBy("table", "bucket").count().filter(F.col("count") > 1)
        )
        members = materialize(
            join_lookup(bucketed, candidate_buckets, ["table", "bucket"]), "buckets"
        )
        can_split = F.bit_count("free") >= max_distance + _SHARED_BLOCKS
        needs_split = (F.col("count") > bucket_limit) & can_split
        buckets.append(members.filter(~needs_split))
        pending = members.filter(needs_split).select(
            "fingerprint", F.col("table").alias("parent")
        )
        parent_ids = sorted(
            row.parent for row in pending.select("parent").distinct().collect()
        )
        parents = [
            tables[table_id - first_id].numbered(table_id) for table_id in parent_ids
        ]
        first_id += len(tables)

    members = reduce(DataFrame.union, buckets)
    left = members.select(
        "table", "bucket", F.col("fingerprint").alias("a"), "must_differ"
    )
    right = members.select("table", "bucket", F.col("fingerprint").alias("b"))
    diff_bits = F.col("a").bitwiseXOR(F.col("b"))
    return (
        left.join(right, ["table", "bucket"])
        .filter((F.col("a") < F.col("b")) & (F.bit_count(diff_bits) <= max_distance))
        .filter(F.forall("must_differ", lambda block: diff_bits.bitwiseAND(block) != 0))
        .select("a", "b")
    )


@dataclass(frozen=True)
class _Table:
    """A hash table that buckets fingerprints by all bits outside the ``free`` mask.

    A close pair can collide in several tables. To avoid duplicates, only the first emits it: the one
    table where the pair differs in every block of ``must_differ``.
    """

    parent: int
    free: int
    must_differ: tuple[int, ...]

    def numbered(self, table_id: int) -> "_Table":
        """Return a copy whose child tables will have ``table_id`` as their parent."""
        return _Table(table_id, self.free, self.must_differ)

    def split(self, max_distance: int) -> list["_Table"]:
        bits = [1 << position for position in range(63)] + [-(1 << 63)]
        bits = [bit for bit in bits if bit & self.free]
        n_blocks = max_distance + _SHARED_BLOCKS
        blocks = [sum(bits[offset::n_blocks]) for offset in range(n_blocks)]
        return [
            _Table(
                self.parent,
                sum(blocks[block] for block in free_blocks),
                self.must_differ
                + tuple(blocks[b] for rank, b in enumerate(free_blocks) if b > rank),
            )
            for free_blocks in combinations(range(n_blocks), max_distance)
        ]


def _child_tables(tables: list[_Table], first_id: int) -> Column:
    """Look up the child ``tables`` of each row's ``parent``. Their maximum count depends only on the distance."""
    children_by_parent = defaultdict(list)
    for table_id, table in enumerate(tables, first_id):
        children_by_parent[table.parent].append(
            {"table": table_id, "free": table.free, "must_differ": table.must_differ}
        )
    schema = (
        "map<string, array<struct<table: int, free: long, must_differ: array<long>>>>"
    )
    return F.from_json(F.lit(json.dumps(children_by_parent)), schema)[
        F.col("parent").cast("string")
    ]


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and ``leader`` (its component representative's key)."""
    fingerprint_udf = make_arrow_udf(
        lambda texts: [[fingerprint(text, shingle_words) for text in as_bytes(texts)]],
        "fingerprint long",
    )
    fingerprints = materialize(
        docs.select(
            document_key(),
            fingerprint_udf(sanitize_text()).fingerprint.alias("fingerprint"),
        ),
        "fingerprints",
    )
    # Deduplicate by fingerprint so that all copies of a text are one row in the following steps.
    sort_key = F.struct(F.col("document.doc_id").isNull(), "document")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("rank")),
        "distinct",
    )
    components = connected_components(
        find_close_pairs(distinct.select("fingerprint"), max_distance)
    )
    linked = materialize(
        distinct.join(components.toDF("fingerprint", "component"), "fingerprint"),
        "linked",
    )
    min_ranks = linked.groupBy("component").agg(F.min("rank").alias("best"))
    linked_min_ranks = join_lookup(linked, min_ranks, ["component"]).select(
        "fingerprint", "best"
    )
    representatives = distinct.join(linked_min_ranks, "fingerprint", "left").select(
        "fingerprint", F.coalesce("best", "rank").document.alias("leader")
    )
    return join_lookup(fingerprints, representatives, ["fingerprint"])
