"""Skew-aware repartitioning on high-cardinality keys, keeping task size bounded as tables grow."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.settings import max_task_rows, max_unbuffered_partitions

Transform = Callable[[DataFrame], DataFrame]

ID_BLOCK = "id_block"

_BLOCK_BITS = 8
_SAMPLES_PER_TASK = 100


def id_block(id_column: str) -> Column:
    """Bucket ids into blocks of 256. Rows with nearby ids tend to be similar and compress well."""
    return F.shiftright(id_column, _BLOCK_BITS).alias(ID_BLOCK)


def transform_by_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    skew_transform: Transform | None = None,
    sorts_once: bool = False,
    growth: int = 1,
) -> DataFrame:
    """Apply ``transform`` to all rows. Its groupings and window partitions must include ``keys``.

    Map-side aggregation barely reduces small groups, yet makes a task hold its whole input. Large
    tables are therefore repartitioned first, targeting half of ``maxTaskRows`` per partition.
    Skewed keys, with more rows than the remaining half, skip the repartition and go to
    ``skew_transform`` (``transform`` by default). It must give the same result without moving all
    of a key's rows to one task; any plain aggregation qualifies.

    With many shuffle partitions, a map task buffers all its rows. Set ``sorts_once`` if
    ``transform`` only does a single sort, so that a row uses about the same memory on both sides
    of the shuffle. The partition count is then capped to avoid that buffer, provided each
    partition gets fewer rows than the largest input partition.

    ``growth`` is the maximum number of rows ``transform`` produces per input row. The per-task
    row limit is divided by it.

    Sizes are estimated from a sample, which affects only the execution plan, not the result.
    """
    spark = df.sparkSession
    row_limit = max_task_rows(spark) / growth
    key_hash = F.xxhash64(*keys)
    size = F.col("size")
    target_rows = row_limit / 2
    fraction = min(_SAMPLES_PER_TASK / target_rows, 1.0)
    partition_rows = F.when(F.col("sender").isNotNull(), size)
    skewed_hash = F.when(size > target_rows, F.col("key_hash"))
    total_rows, max_partition_rows, skewed_hashes = (
        df.sample(fraction, seed=0)
        .select(key_hash.alias("key_hash"), F.spark_partition_id().alias("sender"))
        .groupingSets([["key_hash"], ["sender"]], "key_hash", "sender")
        .agg((F.count("*") / fraction).alias("size"))
        .agg(
            F.zeroifnull(F.sum(partition_rows)),
            F.max(partition_rows),
            F.collect_list(skewed_hash),
        )
        .first()
    )
    if total_rows <= row_limit:
        return transform(df)
    num_partitions = math.ceil(total_rows / target_rows)
    max_unbuffered = max_unbuffered_partitions(spark)
    if sorts_once and total_rows < max_partition_rows * max_unbuffered:
        num_partitions = min(num_partitions, max_unbuffered)
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    if not skewed_hashes:
        return transform(df.repartition(num_partitions, *keys))
    is_skewed = key_hash.isin(skewed_hashes)
    non_skewed = transform(df.filter(~is_skewed).repartition(num_partitions, *keys))
    return non_skewed.unionByName((skew_transform or transform)(df.filter(is_skewed)))
