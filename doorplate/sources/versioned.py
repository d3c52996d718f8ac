"""Snapshot and batch-partitioned Parquet tables that can be updated while being read."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.sources.filesystem import FileSystem
from doorplate.sources.tables import literal_table, read_stored

_PAGE_ROWS = 2048
_KEY_RANGES = 64


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Return the row with the highest ``version_column`` for each key, dropping that column."""
    columns = df.drop(version_column).columns
    values = F.struct(*(name for name in columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(F.max_by(values, version_column).alias("values"))
    return latest_df.select(*keys, "values.*").select(*columns)


@dataclass(frozen=True)
class SnapshotTable:
    """A table that writes each update as a full snapshot in a new version folder.

    A version becomes visible only when complete, so a failed write leaves the previous one
    readable. The latest two versions are retained for active readers. Older versions are deleted
    if this instance wrote them, and moved to ``_superseded`` otherwise.
    """

    spark: SparkSession
    root: str
    schema: str
    _written: set[str] = field(default_factory=set, init=False)

    def current_folder(self) -> str | None:
        versions = FileSystem(self.spark, self.root).entries(self.root)
        return versions[-1].path if versions else None

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if none exists."""
        if folder := self.current_folder():
            return self.spark.read.schema(self.schema).parquet(folder)
        return literal_table(self.spark, [], self.schema)

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a staging folder and publish it as the latest version on success."""
        fs = FileSystem(self.spark, self.root)
        versions = fs.entries(self.root)
        next_version = int(versions[-1].name.removeprefix("v")) + 1 if versions else 1
        name = f"v{next_version:010d}"
        with fs.staging(self.root) as staging_dir:
            yield staging_dir
            fs.publish(staging_dir, f"{self.root}/{name}")
        self._written.add(name)
        for version in versions[:-1]:
            expire = fs.remove_own if version.name in self._written else fs.supersede
            expire(version.path)

    def replace(self, df: DataFrame) -> None:
        with self.new_version() as folder:
            df.write.parquet(folder)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same keys. This operation is idempotent."""
        existing_df = self.read().withColumn("is_new", F.lit(False))
        combined_df = existing_df.unionByName(df.withColumn("is_new", F.lit(True)))
        self.replace(get_latest_rows(combined_df, keys, "is_new"))


@dataclass(frozen=True)
class BatchTable:
    """A table with one partition per streaming micro-batch.

    A batch replayed after a restart overwrites its own partition, so retries create no duplicates.
    If ``key`` is set, files are sorted by that column and use small Parquet pages, so filters on
    it can skip most non-matching rows.
    """

    spark: SparkSession
    root: str
    schema: str
    partition_by: tuple[str, ...] = ()
    key: str | None = None

    def append(self, df: DataFrame, batch_id: int) -> None:
        fs = FileSystem(self.spark, self.root)
        writer = df.write
        if self.key:
            writer = df.sortWithinPartitions(*self.partition_by, self.key).write
            writer = writer.option("parquet.page.row.count.limit", _PAGE_ROWS)
        with fs.staging(self.root) as staging_dir:
            writer.partitionBy(*self.partition_by).parquet(staging_dir)
            fs.publish(staging_dir, f"{self.root}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch_id`` that added them."""
        return read_stored(self.spark, self.root, f"{self.schema}, batch_id bigint")

    def earlier_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return rows from earlier batches whose keys fall within this batch's key ranges.

        The filter is pushed down to the Parquet reader. It uses the minimum and maximum key in
        each of at most ``_KEY_RANGES`` equal-width buckets, plus a predicate for null keys.
        """
        if batch_id == 0:
            return literal_table(self.spark, [], f"{self.schema}, batch_id bigint")
        key = F.col(self.key)
        min_key, max_key = batch_df.agg(
            F.zeroifnull(F.min(key)), F.zeroifnull(F.max(key))
        ).first()
        bucket = F.expr(
            f"{self.key} div {(max_key - min_key) // (_KEY_RANGES - 1) + 1}"
        )
        ranges = batch_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        filters = (
            key.isNull() if idx is None else key.between(*bounds)
            for idx, *bounds in ranges
        )
        earlier_df = self.read().filter(F.col("batch_id") < batch_id)
        return earlier_df.filter(reduce(or_, filters, F.lit(False)))
