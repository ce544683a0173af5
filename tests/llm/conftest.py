"""Fixtures shared by the corpus operator tests."""

import pytest

from sensorlake.llm import joins


@pytest.fixture
def without_broadcasts(monkeypatch, configure) -> None:
    """Force the join plans for results too large to broadcast, and split every key as if skewed."""
    monkeypatch.setattr(joins, "_is_small", lambda table: False)
    monkeypatch.setattr(joins, "_ROWS_PER_SLICE", 2)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
