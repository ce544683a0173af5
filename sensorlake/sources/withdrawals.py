"""Track withdrawn batches, which every load must exclude.

Bronze is immutable, so withdrawals are recorded alongside the batches, in ``_withdrawn``. Each pattern
is a batch ID or a prefix followed by ``*``. It is stored as the name of an empty marker file, so it is
created atomically. The marker is renamed on each state transition and is kept as an audit record after
its batches are reinstated.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_
from posixpath import basename
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.sources import folders

_PENDING = "pending-"
_DONE = "done-"
_RETURNING = "returning-"
_LIFTED = "lifted-"
_JOB_NAME_BY_STATE = {_PENDING: "withdrawal", _RETURNING: "reinstatement"}


def validate_batch_patterns(batches: Iterable[str]) -> set[str]:
    """Return the distinct patterns in ``batches``, rejecting a bare string, an empty pattern or a lone ``*``."""
    if isinstance(batches, str) or (batches := set(batches)) & {"", "*"}:
        raise ValueError(
            "give a list of batch ids, or of their beginnings followed by *"
        )
    return batches


def matches_batch_patterns(batches: Iterable[str]) -> Column:
    """Return a predicate for rows whose ``batch_id`` matches a pattern in ``batches``. Nulls never match."""
    batches, batch_id = list(batches), F.col("batch_id")
    prefix_matches = (
        batch_id.startswith(pattern[:-1])
        for pattern in batches
        if pattern.endswith("*")
    )
    return batch_id.isNotNull() & reduce(or_, prefix_matches, batch_id.isin(batches))


def get_withdrawn_patterns(spark: SparkSession, landing: str) -> set[str]:
    """Return the patterns whose withdrawal is complete."""
    return _list_patterns_in_state(spark, landing, _DONE)


def exclude_withdrawn(df: DataFrame, landing: str) -> DataFrame:
    """Filter out rows whose batch has been withdrawn from ``landing``.

    Raises if a withdrawal or reinstatement is in progress. Loads must not start during either one;
    an unfinished withdrawal still needs its rows in Silver.
    """
    spark = df.sparkSession
    _raise_if_in_progress(spark, landing, _PENDING, _RETURNING)
    withdrawn = get_withdrawn_patterns(spark, landing)
    return df.filter(~matches_batch_patterns(withdrawn)) if withdrawn else df


@contextmanager
def track_withdrawal(
    spark: SparkSession, landing: str, batches: Iterable[str]
) -> Iterator[set[str]]:
    """Mark ``batches`` as pending, then as withdrawn once the ``with`` block succeeds.

    Yields these patterns plus any left pending by an interrupted withdrawal.
    """
    batches = validate_batch_patterns(batches)
    _raise_if_in_progress(spark, landing, _RETURNING)
    for pattern in batches - get_withdrawn_patterns(spark, landing):
        folders.make_marker(spark, _get_marker_path(landing, _PENDING, pattern))
    pending = _list_patterns_in_state(spark, landing, _PENDING)
    yield batches | pending
    _transition_state(spark, landing, pending, _PENDING, _DONE)


@contextmanager
def track_reinstatement(
    spark: SparkSession, landing: str, batches: Iterable[str]
) -> Iterator[Column]:
    """Mark the withdrawn patterns covered by ``batches`` as reinstated once the ``with`` block succeeds.

    Yields a predicate matching their rows and those of any interrupted reinstatement. Reinstating part
    of a withdrawn prefix is rejected, because the remainder cannot be expressed as a pattern.
    """
    batches = validate_batch_patterns(batches)
    _raise_if_in_progress(spark, landing, _PENDING)
    withdrawn = get_withdrawn_patterns(spark, landing)
    to_reinstate = {
        pattern
        for pattern in withdrawn
        if any(_pattern_covers(batch, pattern) for batch in batches)
    }
    if broader_patterns := {
        pattern
        for pattern in withdrawn - to_reinstate
        if any(_pattern_covers(pattern, batch) for batch in batches)
    }:
        raise ValueError(
            f"{min(broader_patterns)} was withdrawn as a whole; reinstate it, and withdraw its bad part again"
        )
    _transition_state(spark, landing, to_reinstate, _DONE, _RETURNING)
    reinstating = _list_patterns_in_state(spark, landing, _RETURNING)
    yield matches_batch_patterns(reinstating) & ~matches_batch_patterns(
        withdrawn - to_reinstate
    )
    _transition_state(
        spark, landing, reinstating, _RETURNING, f"{_LIFTED}{uuid4().hex}-"
    )


def _pattern_covers(pattern: str, other: str) -> bool:
    return other.startswith(pattern[:-1]) if pattern.endswith("*") else other == pattern


def _raise_if_in_progress(spark: SparkSession, landing: str, *states: str) -> None:
    for state in states:
        if in_progress := _list_patterns_in_state(spark, landing, state):
            raise RuntimeError(
                f"the {_JOB_NAME_BY_STATE[state]} of {min(in_progress)} is unfinished; run it again"
            )


def _transition_state(
    spark: SparkSession, landing: str, patterns: set[str], state: str, next_state: str
) -> None:
    for pattern in sorted(patterns):
        folders.move(
            spark,
            _get_marker_path(landing, state, pattern),
            _get_marker_path(landing, next_state, pattern),
        )


def _get_marker_path(landing: str, state: str, pattern: str) -> str:
    return f"{landing}/_withdrawn/{state}{quote(pattern, safe='')}"


def _list_patterns_in_state(spark: SparkSession, landing: str, state: str) -> set[str]:
    markers = folders.glob_paths(spark, _get_marker_path(landing, state, "") + "*")
    return {unquote(basename(marker).removeprefix(state)) for marker in markers}
