"""Query registry for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airtally.queries import (
    analytics,
    collection,
    estimates,
    history,
    reconciliation,
    staging,
    streams,
    upkeep,
    users,
)

_QUERY_MODULES = (
    collection,
    staging,
    reconciliation,
    users,
    history,
    upkeep,
    analytics,
    streams,
    estimates,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
