"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nearwake.plans import (
    approaches,
    archive,
    detection,
    history,
    maps,
    models,
    stages,
    streams,
    tracks,
    traffic,
)

_QUERY_MODULES = (
    detection,
    archive,
    maps,
    approaches,
    tracks,
    traffic,
    history,
    streams,
    models,
    stages,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}
