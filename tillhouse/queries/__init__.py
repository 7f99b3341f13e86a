"""Predefined queries: every job and report as a function of ``(spark, data_dir)``.

``data_dir`` is a recorded dataset, as described in ``tillhouse.sources.dataset``. Queries that write tables use
a new isolated warehouse, which is left in the shared folder. Where SQL can express the result, a query is paired
with a simple DuckDB reference query; the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions defined in this package's modules, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        if module_info.name.endswith(".inputs"):
            continue
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            has_query_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_query_signature
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                queries[name] = function
    return queries
