"""Predefined queries. Each takes a SparkSession and a directory of the standard Parquet tables.

Each ``<topic>_sql`` module provides DuckDB SQL equivalents of the queries in ``<topic>``. The tests
compare their results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions from all topic modules, keyed by name."""
    module_names = [
        module.name for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    topic_modules = [
        import_module(name) for name in module_names if not name.endswith("_sql")
    ]
    return {
        name: query
        for topic_module in topic_modules
        for name, query in inspect.getmembers(topic_module, inspect.isfunction)
        if query.__module__ == topic_module.__name__ and not name.startswith("_")
    }
