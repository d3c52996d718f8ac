"""Joins for large tables with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.settings import max_broadcast_bytes, max_task_rows, shuffle_partitions
from doorplate.sources.scratch import materialize

# Salt at most this many of the most skewed keys. Any other key holds under 1/100,000 of the rows.
_MAX_SKEWED_KEYS = 100_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("row_ord",),
    is_stored: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key (inner, left, semi or anti join).

    The lookup is materialized and its size estimated. A small lookup is broadcast to avoid
    shuffling ``df``; otherwise this falls back to :func:`join_skewed`. Set ``is_stored`` to skip
    materialization when the lookup is already materialized or is equally cheap to read.
    """
    lookup_df = lookup_df if is_stored else materialize(lookup_df)
    if _size_in_bytes(lookup_df) <= max_broadcast_bytes(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return join_skewed(df, lookup_df, keys, how, spread_by)


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("row_ord",),
) -> DataFrame:
    """Join ``df`` to a lookup table that grows with the data, using a salted shuffle join.

    Skewed keys in ``df`` are salted across as many tasks as needed. The salt is a hash of the
    ``spread_by`` columns, which should distinguish rows with the same key. Key frequencies cannot
    be computed up front for a stream, so all of its keys are salted.
    """
    if df.isStreaming:
        num_salts = F.lit(shuffle_partitions(df.sparkSession))
        sides = [side.withColumn("pieces", num_salts) for side in (df, lookup_df)]
    else:
        sides = _with_salt_counts(df, lookup_df, keys)
    return _salted_join(*sides, keys, how, spread_by)


def join_skewed_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: tuple[str, str]
) -> DataFrame:
    """Inner join two materialized tables whose keys may be skewed on either or both sides.

    Skewed keys get a two-dimensional salt. Each row is salted by a hash of its own side's
    ``spread_by`` column and replicated across all salt values of the other side.
    """
    spark = left.sparkSession
    key_hash = F.xxhash64(*keys).alias("key_hash")
    sides = [side.select("*", key_hash) for side in (left, right)]
    tagged_dfs = [
        side.select("key_hash", F.lit(i).alias("side")) for i, side in enumerate(sides)
    ]
    n_left, n_right = (
        F.count_if(F.col("side") == i).cast("double") + 1 for i in (0, 1)
    )
    num_buckets = F.least(
        n_left * n_right / max_task_rows(spark), F.lit(4 * shuffle_partitions(spark))
    )
    left_salts = F.ceil(F.least(F.sqrt(num_buckets * n_left / n_right), num_buckets))
    skewed_keys_df = materialize(
        DataFrame.union(*tagged_dfs)
        .groupBy("key_hash")
        .agg(
            (n_left * n_right).alias("pairs"),
            F.array(left_salts, F.ceil(num_buckets / left_salts)).alias("stripes"),
        )
        .filter(F.col("pairs") > max_task_rows(spark))
        .orderBy(F.desc("pairs"))
        .limit(_MAX_SKEWED_KEYS)
        .drop("pairs")
    )

    def salt_side(index: int) -> DataFrame:
        salt_counts = [F.coalesce(F.col("stripes")[i], F.lit(1)) for i in (0, 1)]
        return (
            sides[index]
            .join(F.broadcast(skewed_keys_df), "key_hash", "left")
            .withColumn(
                f"stripe_{index}",
                F.pmod(F.xxhash64(spread_by[index]), salt_counts[index]),
            )
            .withColumn(
                f"stripe_{1 - index}",
                F.explode(F.sequence(F.lit(0), salt_counts[1 - index] - 1)),
            )
            .drop("key_hash", "stripes")
        )

    salt_columns = ["stripe_0", "stripe_1"]
    return (
        salt_side(0)
        .join(salt_side(1).hint("merge"), [*keys, *salt_columns])
        .drop(*salt_columns)
    )


def _size_in_bytes(df: DataFrame) -> int:
    row_size = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            row_size += F.zeroifnull(F.octet_length(F.col(name).cast("string")))
    return df.agg(F.zeroifnull(F.sum(row_size))).first()[0]


def _with_salt_counts(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Add the number of salt values per key, ``pieces``, to both sides of the join.

    Skewed keys are matched by their hash, which handles null keys and has a fixed width.
    """
    key_hash = F.xxhash64(*keys).alias("key_hash")
    skewed_keys_df = materialize(
        df.groupBy(key_hash)
        .agg(F.ceil(F.count("*") / max_task_rows(df.sparkSession)).alias("pieces"))
        .filter(F.col("pieces") > 1)
        .orderBy(F.desc("pieces"))
        .limit(_MAX_SKEWED_KEYS)
    )
    return [
        side.select("*", key_hash)
        .join(F.broadcast(skewed_keys_df), "key_hash", "left")
        .fillna(1, "pieces")
        .drop("key_hash")
        for side in (df, lookup_df)
    ]


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    num_salts = F.col("pieces")
    salted_df = df.withColumn("piece", F.pmod(F.xxhash64(*spread_by), num_salts)).drop(
        "pieces"
    )
    replicated_df = lookup_df.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("pieces")
    return salted_df.join(replicated_df.hint("merge"), [*keys, "piece"], how).drop(
        "piece"
    )
