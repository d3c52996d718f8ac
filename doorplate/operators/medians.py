"""Exact medians of groups that may be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorplate.operators.joins import join_lookup
from doorplate.settings import max_task_rows
from doorplate.sources.scratch import materialize

_NUM_BUCKETS = 1024


def exact_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``median_<column>`` per group for finite, non-null columns. Requires ``row_ord``.

    Spark's median holds a group's distinct values in one task. Clamping values to a range that
    contains the median reduces their cardinality without changing the result. Each histogram pass
    narrows that range about a thousandfold until it holds few values, then Spark's median runs on
    the clamped values. These passes are skipped if every group fits in a task.
    """
    max_rows = max_task_rows(df.sparkSession)
    if df.groupBy(*keys).count().filter(F.col("count") > max_rows).isEmpty():
        return df.groupBy(*keys).agg(
            *(F.median(c).alias(f"median_{c}") for c in columns)
        )

    series_keys = [*keys, "column"]
    values_df = df.unpivot([*keys, "row_ord"], list(columns), "column", "value")
    ranges_df = materialize(_compute_ranges(values_df, series_keys))
    while not ranges_df.filter(
        (F.col("rows") > max_rows) & (F.col("low") < F.col("high"))
    ).isEmpty():
        ranges_df = materialize(
            _narrow_ranges(join_lookup(values_df, ranges_df, series_keys), series_keys)
        )
    clamped_value = F.least(F.greatest("value", "low"), "high")
    return (
        join_lookup(values_df, ranges_df, series_keys)
        .groupBy(*keys)
        .pivot("column", list(columns))
        .agg(F.median(clamped_value))
        .withColumnsRenamed({column: f"median_{column}" for column in columns})
    )


def _compute_ranges(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values_df.groupBy(*keys).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("rows"),
    )


def _narrow_ranges(values_df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return the range of the histogram bucket that contains the median of each series.

    If the two middle values fall into different buckets, they are the maximum of one and the
    minimum of the other, and no row lies between them.
    """
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    bucket = (
        F.when(value < low, -1)
        .when(value > high, _NUM_BUCKETS + 1)
        .otherwise(
            F.zeroifnull(F.floor(_NUM_BUCKETS * F.try_divide(value - low, high - low)))
        )
    )
    window = Window.partitionBy(*series_keys)
    running_total = F.sum("rows").over(window.orderBy("bucket"))
    total = F.sum("rows").over(window)
    bounds = (F.max("low"), F.min("high"))
    return (
        _compute_ranges(
            values_df.withColumn("bucket", bucket), [*series_keys, "bucket"]
        )
        .withColumn(
            "is_middle",
            (2 * (running_total - F.col("rows")) <= total)
            & (total <= 2 * running_total),
        )
        .filter("is_middle")
        .groupBy(*series_keys)
        .agg(
            F.least(*bounds).alias("low"),
            F.greatest(*bounds).alias("high"),
            F.when(F.count("*") == 1, F.sum("rows")).otherwise(0).alias("rows"),
        )
    )
