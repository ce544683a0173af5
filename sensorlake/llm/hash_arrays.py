"""A sharded table of hash-keyed counters, stored as one row of sorted arrays per ``lang`` and ``shard``.

A key is a hash whose leading bits identify its shard. The shard count scales with the table, so a
shard always fits in one task and a key's collision probability stays below 1 in 65,000.

Each input ``chunk`` accesses the table through *requests*: its distinct keys, sorted and partitioned
by shard. This avoids skew, since even a key that makes up a third of the input contributes only one
entry per chunk. Each request gets a *reply* with the counters for its keys, in the same order.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.llm.packing import encode_counters, pack, decode_counters, unpack
from sensorlake.llm.texts import lengths_to_offsets

SHARD_KEYS = 1 << 21
REQUEST_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "shard": pa.int32(),
        "chunk": pa.int64(),
        "request": pa.binary(),
    }
)

_KEY_BITS = 37
_SHARD_COLUMNS = ("lang", "shard")
# Each row holds either a reply to a chunk or the shard's own data.
_RESULT_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "shard": pa.int32(),
        "chunk": pa.int64(),
        "reply": pa.binary(),
        "shards": pa.int32(),
        "arrays": pa.binary(),
        "histogram": pa.list_(pa.int64()),
    }
)


class DistinctValues:
    """Sort-based deduplication of a non-empty array of non-negative integers."""

    def __init__(self, values: np.ndarray):
        # Sorting values with their index packed into the low bits is several times faster than ``argsort``.
        index_bits = len(values).bit_length()
        truncated_bits = max(int(values.max()).bit_length() + index_bits - 64, 0)
        packed = values >> truncated_bits
        packed <<= index_bits
        packed |= np.arange(len(values), dtype=np.int32)
        packed = packed.view(np.uint64)
        packed.sort()
        self._order = (packed & (1 << index_bits) - 1).view(np.int64)
        if truncated_bits:
            self._order = self._order[np.argsort(values[self._order], kind="stable")]
            self._sorted = values[self._order]
        else:
            packed >>= index_bits
            self._sorted = packed.view(np.int64)
        self._is_new = np.append(True, self._sorted[1:] != self._sorted[:-1])

    def values(self) -> np.ndarray:
        """Return the distinct values in ascending order."""
        return self._sorted.compress(self._is_new)

    def firsts(self) -> np.ndarray:
        """Return the index of the first occurrence of each distinct value."""
        return self._order.compress(self._is_new)

    def places(self) -> np.ndarray:
        """Return the inverse indices: each input element's position among the distinct values."""
        inverse = np.empty(len(self._order), np.int32)
        inverse[self._order] = np.cumsum(self._is_new, dtype=np.int32) - 1
        return inverse


def distinct_keys(hashes: np.ndarray, shards: int) -> DistinctValues:
    """Map 64-bit ``hashes`` to distinct keys for a table with the given number of ``shards``."""
    return DistinctValues(
        (hashes // np.uint64(2**64 // (shards << _KEY_BITS) + 1)).view(np.int64)
    )


def requests(
    language: str, chunk: int, keys: np.ndarray, increments: Sequence[np.ndarray] = ()
) -> pa.Table:
    """Build one request per shard for sorted, distinct ``keys``, with optional counter ``increments``."""
    shard_ids, rows = keys >> _KEY_BITS, []
    for start, end in pairwise(
        np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
    ):
        request = _pack_entries(
            keys[start:end], [increment[start:end] for increment in increments]
        )
        rows.append(
            {
                "lang": language,
                "shard": shard_ids[start],
                "chunk": chunk,
                "request": request,
            }
        )
    return pa.Table.from_pylist(rows, REQUEST_SCHEMA)


def add_up(sent: DataFrame, shards: Mapping[str, int]) -> DataFrame:
    """Sum the requests into a table and reply to each. Materialize the result before reading both outputs.

    Exactly one of the requests containing a key is marked as that key's *owner*.
    """
    return _group_by_shard(sent, shards).applyInArrow(
        lambda group: _aggregate_shard(group, shards), from_arrow_schema(_RESULT_SCHEMA)
    )


def lookup_counters(
    table: DataFrame, sent: DataFrame, shards: Mapping[str, int], n_counters: int
) -> DataFrame:
    """Look up requested keys in a stored ``table``. Missing keys get zero counts, and no owners are assigned."""
    cogrouped = _group_by_shard(sent, shards).cogroup(_group_by_shard(table, shards))
    return cogrouped.applyInArrow(
        lambda left, right: _lookup_shard(left, right, n_counters),
        from_arrow_schema(_RESULT_SCHEMA),
    )


def get_shard_counts(table: DataFrame) -> dict[str, int]:
    """Return the number of shards per language in a stored table."""
    return dict(table.select("lang", "shards").distinct().collect())


def select_table(results: DataFrame) -> DataFrame:
    """Select each shard's ``arrays`` and the ``histogram`` of its first counter (bins 0 to 4, 5+, then the sum)."""
    return results.where("histogram IS NOT NULL").select(
        *_SHARD_COLUMNS, "shards", "arrays", "histogram"
    )


def select_replies(results: DataFrame) -> DataFrame:
    """Select the reply rows, to be grouped by ``chunk`` and decoded with :func:`read_replies`."""
    return results.where("chunk IS NOT NULL").select("chunk", "shard", "reply")


def read_replies(replies: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Decode a chunk's replies into an ownership mask and the counters for its keys."""
    decoded = (
        decode_counters(unpack(reply.as_py()))
        for reply in replies.sort_by("shard")["reply"]
    )
    is_owner, *counters = map(np.concatenate, zip(*decoded))
    return is_owner.astype(bool), counters


def _group_by_shard(rows: DataFrame, shards: Mapping[str, int]) -> GroupedData:
    return rows.repartition(sum(shards.values()) or 1, *_SHARD_COLUMNS).groupBy(
        *_SHARD_COLUMNS
    )


def _aggregate_shard(sent: pa.Table, shards: Mapping[str, int]) -> pa.Table:
    sent = sent.sort_by("chunk")
    decoded_requests = list(map(_unpack_entries, sent["request"]))
    offsets = lengths_to_offsets([len(request[0]) for request in decoded_requests])
    distinct = DistinctValues(
        np.concatenate([request.pop(0) for request in decoded_requests])
    )
    keys = distinct.values()
    inverse = distinct.places()
    counters = np.zeros((len(decoded_requests[0]), len(keys)), np.int64)
    for start, end in pairwise(offsets):
        for counter, increment in zip(counters, decoded_requests.pop(0)):
            np.add.at(counter, inverse[start:end], increment)
    is_owner = np.zeros(len(inverse), bool)
    is_owner[distinct.firsts()] = True
    replies = (
        _pack_reply(is_owner[start:end], counters.take(inverse[start:end], axis=1))
        for start, end in pairwise(offsets)
    )
    shard_row = {
        "shards": shards[sent["lang"][0].as_py()],
        "arrays": _pack_entries(keys, counters),
        "histogram": [
            *np.bincount(np.minimum(counters[0], 5), minlength=6),
            counters[0].sum(),
        ],
    }
    return _build_results(sent, replies, shard_row)


def _lookup_shard(sent: pa.Table, stored_shard: pa.Table, n_counters: int) -> pa.Table:
    if not sent.num_rows:
        return _RESULT_SCHEMA.empty_table()
    keys, *counters = next(
        map(_unpack_entries, stored_shard["arrays"]),
        np.zeros((1 + n_counters, 1), np.int64),
    )

    def build_reply(request: pa.Scalar) -> bytes:
        (requested_keys,) = _unpack_entries(request)
        indices = np.minimum(np.searchsorted(keys, requested_keys), len(keys) - 1)
        return _pack_reply(
            np.zeros(len(indices), bool),
            [
                counter[indices] * (keys[indices] == requested_keys)
                for counter in counters
            ],
        )

    return _build_results(sent, map(build_reply, sent["request"]))


def _build_results(
    sent: pa.Table, replies: Iterator[bytes], *extra_rows: dict
) -> pa.Table:
    shard_key = {name: sent[name][0].as_py() for name in _SHARD_COLUMNS}
    reply_rows = [
        {"chunk": chunk, "reply": reply}
        for chunk, reply in zip(sent["chunk"].to_pylist(), replies)
    ]
    return pa.Table.from_pylist(
        [shard_key | row for row in (*reply_rows, *extra_rows)], _RESULT_SCHEMA
    )


def _pack_entries(keys: np.ndarray, counters: Sequence[np.ndarray]) -> bytes:
    return pack(
        np.diff(keys, prepend=0), *encode_counters(counters) if len(counters) else ()
    )


def _unpack_entries(packed: pa.Scalar) -> list[np.ndarray]:
    key_deltas, *encoded_counters = unpack(packed.as_py())
    return [
        np.cumsum(key_deltas),
        *(decode_counters(encoded_counters) if encoded_counters else ()),
    ]


def _pack_reply(is_owner: np.ndarray, counters: Sequence[np.ndarray]) -> bytes:
    return pack(*encode_counters([is_owner, *counters]))
