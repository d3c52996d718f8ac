"""Helpers for array expressions that must scale near-linearly with array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would recompute it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices(values: Column) -> Column:
    """Return the zero-based indices of an array."""
    return F.transform(values, lambda _, index: index)


def split_after(
    values: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into runs wherever ``is_boundary(element, next_element)`` is true."""

    def split_runs(items: Column) -> Column:
        def slice_at_starts(starts: Column) -> Column:
            def get_run(start: Column, run_index: Column) -> Column:
                end = F.coalesce(F.get(starts, run_index + 1), F.size(items))
                return F.slice(items, start + 1, end - start)

            return F.transform(starts, get_run)

        def is_run_start(index: Column) -> Column:
            return (index == 0) | is_boundary(
                F.get(items, index - 1), F.get(items, index)
            )

        return let(F.filter(indices(items), is_run_start), slice_at_starts)

    return let(values, split_runs)
