"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import (
    load_tests,
    message_streams,
    messages,
    models,
    reading_reports,
    reading_streams,
    readings,
    topic_reports,
)

_QUERY_MODULES = (
    message_streams,
    reading_streams,
    readings,
    messages,
    reading_reports,
    topic_reports,
    models,
    load_tests,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
