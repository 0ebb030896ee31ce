"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries are thin wrappers that pass the directory's tables to the library. Those expressible in SQL have an
independent DuckDB reference implementation in an adjacent ``<QUERY>_SQL`` constant, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and "data_dir" in inspect.signature(function).parameters
    }
