"""Helpers shared by all operators that work on document tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a join key from the id and text hash that also works for null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def filter_by_row_keys(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each ``row_key`` in ``keys_to_keep``.

    Rows are deduplicated map-side before the only shuffle, and the join reuses its partitioning.
    """
    rows = docs.select(row_key(), F.struct("*").alias("row")).dropDuplicates(
        ["row_key"]
    )
    keys = keys_to_keep.select("row_key").distinct()
    return rows.join(keys.hint("merge"), "row_key", "left_semi").select("row.*")
