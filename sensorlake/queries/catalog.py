"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sensorlake.queries import (
    dashboard,
    jobs,
    models,
    places,
    pollution,
    quality,
    sensors,
    steps,
    streams,
    transit,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    jobs,
    steps,
    dashboard,
    quality,
    sensors,
    pollution,
    places,
    transit,
    models,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take ``spark`` and ``tables_dir``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables_dir"]
    }
