"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallygate.queries import (
    changes,
    cleaning,
    estimates,
    files,
    history,
    learned,
    matching,
    money,
    reconciliation,
    runs,
    sales_schema,
    streams,
)

MODULES = (
    files,
    runs,
    cleaning,
    reconciliation,
    money,
    history,
    changes,
    matching,
    streams,
    estimates,
    learned,
    sales_schema,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
