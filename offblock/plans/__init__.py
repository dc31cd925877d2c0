"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write to a new scratch directory and read their result back, leaving the inputs
unmodified. Most queries have a ``.sql`` file of the same name with an independent reference implementation
in DuckDB SQL; see ``statements``.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "feed",
    "warehouse",
    "kpis",
    "dashboard",
    "reports",
    "history",
    "analysis",
    "streams",
    "models",
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }
