"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a
new directory under ``spark.checkpoint.dir``. Those expressible in plain SQL have a DuckDB
reference query, ``<NAME>_SQL``, defined alongside them, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all public queries in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters) == ["spark", "data_dir"]:
                queries[name] = function
    return {name: query for name, query in queries.items() if not name.startswith("_")}
