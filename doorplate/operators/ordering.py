"""Deduplication and ranking within groups, without shuffling a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType


def deduplicate_by_id(
    df: DataFrame, id_column: str, columns: Sequence[Column | str]
) -> DataFrame:
    """Return ``columns`` from the first row, in file order, for each release and non-null id.

    Partial aggregation removes duplicates within each task before the shuffle. If all columns are
    fixed-width they are aggregated individually, which Spark can do without sorting.
    """
    schema = df.select(*columns).schema
    grouped = (
        df.filter(F.col(id_column).isNotNull())
        .withColumn("values", F.struct(*columns))
        .groupBy(id_column, "release_id")
    )
    if all(isinstance(field.dataType, NumericType | BooleanType) for field in schema):
        first_row = F.struct(
            *(F.min_by(f"values.{n}", "row_ord").alias(n) for n in schema.names)
        )
    else:
        first_row = F.min_by("values", "row_ord")
    return grouped.agg(first_row.alias("first")).select(
        "release_id", id_column, "first.*"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit within each task before the shuffle, so large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Add the number of rows in the group with a greater count, and the sum of their counts.

    The new columns are ``rows_ahead`` and ``total_ahead``. The window runs over distinct counts
    only, and counts that sum to n have at most sqrt(2n) distinct values.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(count_column))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = df.groupBy(*keys, count_column).agg(F.count("*").alias("tied"))
    totals_df = totals_df.select(
        *keys,
        count_column,
        F.zeroifnull(F.sum("tied").over(preceding_window)).alias("rows_ahead"),
        F.zeroifnull(
            F.sum(F.col("tied") * F.col(count_column)).over(preceding_window)
        ).alias("total_ahead"),
    )
    return df.join(totals_df, [*keys, count_column])
