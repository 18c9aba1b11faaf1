"""Named queries: each takes a SparkSession and a directory of raw tables, and returns a DataFrame.

Queries are thin wrappers around the library's transforms and jobs. Those that write output use a
new path under `spark.checkpoint.dir`; to choose the path, call the underlying job directly. The
`sql` directory has equivalent DuckDB SQL queries, used to verify the results independently.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and not hasattr(module, "__path__")
    }
