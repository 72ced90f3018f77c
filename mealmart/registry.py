"""Query registry, built from the public functions in each package's `queries` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "sources",
    "quality",
    "incremental",
    "analytics",
    "graphs",
    "models",
    "inspection",
)


def named_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session and a Parquet snapshot directory."""
    modules = [
        importlib.import_module(f"mealmart.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
