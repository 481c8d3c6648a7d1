"""Registry of built-in queries: the public functions in each package's ``queries`` module."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "reports",
    "quality",
    "mobility",
    "streaming",
    "sketches",
    "models",
)


def get_registered_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions by name. Each takes a SparkSession and the directory containing the tables."""
    modules = (
        importlib.import_module(f"flagfall.{package}.queries") for package in PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
