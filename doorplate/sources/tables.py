"""Parquet I/O for the register's ingested tables and for tables partitioned by release."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorplate import schemas
from doorplate.functions.release_ids import require_release_id
from doorplate.sources.filesystem import FileSystem

TABLE_SCHEMAS = {
    "addresses": schemas.ADDRESSES_SCHEMA,
    "streets": schemas.STREETS_SCHEMA,
    "registry": schemas.REGISTRY_SCHEMA,
    "control_points": schemas.CONTROL_POINTS_SCHEMA,
    "dump_files": schemas.DUMP_FILES_SCHEMA,
    "dump_lines": schemas.DUMP_LINES_SCHEMA,
    "stats_archives": schemas.STATS_ARCHIVES_SCHEMA,
}

_RELEASE_FOLDER = "release_id="

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a register table in ``data_dir``, which may be a file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read a register table. With ``missing_ok``, return an empty DataFrame if it is missing."""
    path = table_path(data_dir, name)
    schema = TABLE_SCHEMAS[name]
    if missing_ok:
        return read_stored(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named register tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the plan as a local relation, avoiding scan tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def filter_releases(df: DataFrame, release_ids: Iterable[str]) -> DataFrame:
    """Filter to the given releases. The predicate prunes partitions and Parquet row groups."""
    return df.where(F.col("release_id").isin(list(release_ids)))


def release_folder(root: str, release_id: str) -> str:
    """Return the path of a release's partition."""
    return f"{root}/{_RELEASE_FOLDER}{require_release_id(release_id)}"


def list_stored_releases(spark: SparkSession, root: str) -> list[str]:
    """List the release IDs in a table partitioned by release, oldest first."""
    names = [entry.name for entry in FileSystem(spark, root).entries(root)]
    return [
        name.removeprefix(_RELEASE_FOLDER) for name in names if _RELEASE_FOLDER in name
    ]


def write_release(
    df: DataFrame, root: str, release_id: str, compression: str = "snappy"
) -> None:
    """Write or replace one release partition, even if the DataFrame is empty."""
    fs = FileSystem(df.sparkSession, root)
    destination = release_folder(root, release_id)
    with fs.staging(root) as staging_dir:
        df.drop("release_id").write.parquet(staging_dir, compression=compression)
        fs.publish(staging_dir, destination)


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily enable concurrent file writers for ``folders`` output partitions per task.

    By default, each task buffers and sorts all its rows by partition. With concurrent writers, it
    sorts only the rows remaining once it exceeds ``folders`` partitions or hits ``_MAX_OPEN_FILES``.
    """
    previous = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(
        _OPEN_FILES_SETTING, max(int(previous), min(folders + 1, _MAX_OPEN_FILES))
    )
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous)


def write_releases(
    df: DataFrame,
    root: str,
    release_ids: Sequence[str],
    subfolders: Sequence[str] = (),
    compression: str = "snappy",
) -> None:
    """Write or replace multiple release partitions in a single pass."""
    with FileSystem(df.sparkSession, root).staging(root) as staging_dir:
        writer = df.write.partitionBy("release_id", *subfolders)
        with unsorted_writes(df.sparkSession, len(release_ids)):
            writer.parquet(staging_dir, compression=compression)
        publish_releases(df.sparkSession, staging_dir, root, release_ids)


def publish_releases(
    spark: SparkSession, staging_dir: str, root: str, release_ids: Sequence[str]
) -> None:
    """Move the given release partitions from staging into a table, leaving the others unchanged.

    Unlike a dynamic partition overwrite, this also clears any release partition or subpartition
    that no longer has rows.
    """
    fs = FileSystem(spark, root)
    staged_releases = list_stored_releases(spark, staging_dir)
    for release_id in release_ids:
        if release_id in staged_releases:
            fs.publish(
                release_folder(staging_dir, release_id),
                release_folder(root, release_id),
            )
        else:
            fs.supersede(release_folder(root, release_id))


def read_release(spark: SparkSession, root: str, release_id: str) -> DataFrame:
    """Read one release partition with all of its stored columns."""
    df = spark.read.parquet(release_folder(root, release_id))
    return df.select(F.lit(release_id).alias("release_id"), "*")


def read_stored(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read a table with the given schema, or return an empty DataFrame if it is not yet written.

    The explicit schema prevents partition values such as release IDs from being inferred as
    numbers, and yields nulls for columns that are missing from some releases.
    """
    if not FileSystem(spark, root).entries(root):
        return literal_table(spark, [], schema)
    return (
        spark.read.schema(schema)
        .parquet(root)
        .select(*StructType.fromDDL(schema).names)
    )
