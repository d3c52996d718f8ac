"""Arithmetic helpers shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is zero."""
    return F.try_divide(100 * part, total)


def metric_delta(old: Column, new: Column) -> Column:
    """Return the signed change from ``old`` to ``new``."""
    return new - old


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning zero if none match."""
    value_col = F.col(value) if isinstance(value, str) else value
    return F.zeroifnull(F.sum(F.when(condition, value_col)))
