"""Discover the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    checks,
    extracts,
    files,
    layers,
    loads,
    models,
    reports,
    series,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (files, loads, layers, checks, extracts, reports, series, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
