"""Lookup of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from doorplate.queries import (
    coverage,
    estimates,
    geography,
    history,
    quality,
    releases,
    reports,
    steps,
    streams,
)

_QUERY_MODULES = (
    reports,
    releases,
    coverage,
    quality,
    history,
    geography,
    estimates,
    streams,
    steps,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
