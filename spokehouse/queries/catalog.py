"""Discovery of the built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from spokehouse import queries

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_SIGNATURE = {"spark": "SparkSession", "data_dir": "str", "return": "DataFrame"}


def discover_queries() -> dict[str, Query]:
    """Return every ``(spark, data_dir) -> DataFrame`` function in this package, keyed by name."""
    module_infos = iter_modules(queries.__path__, prefix=f"{queries.__name__}.")
    modules = (import_module(module_info.name) for module_info in module_infos)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__annotations__ == _QUERY_SIGNATURE
    }
