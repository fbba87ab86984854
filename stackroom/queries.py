"""Registry of all archive queries, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "transform",
    "warehouse",
    "analytics",
    "quality",
    "history",
    "reports",
    "recommend",
    "graph",
    "sketches",
    "learning",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Discover the public functions that take `(spark, data_dir, ...)` in each package's `queries` module."""
    modules = [
        importlib.import_module(f"stackroom.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
