"""Ingest a release's two CSV dumps into Parquet tables partitioned by release."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.functions.release_ids import require_release_id
from doorplate.functions.text import parse_integer
from doorplate.plans.layout import OutputLayout
from doorplate.schemas import ADDRESS_DUMP_COLUMNS, STREET_ID
from doorplate.sources.csv_input import ACCEPTED, CsvFile, Dialect, infer_types
from doorplate.sources.delivery import (
    ADDRESSES,
    DUMP_KINDS,
    STREETS,
    DumpKind,
    list_complete_releases,
    list_delivered_releases,
    open_dump,
)
from doorplate.sources.filesystem import FileSystem
from doorplate.sources.tables import read_stored, release_folder, write_release

_STREET_TEXT_COLUMNS = (
    "release_id",
    "codice_comune",
    "codice_istat",
    "odonimo",
    "localita",
)
_STREET_NUMERIC_COLUMNS = (STREET_ID, "totale_accessi")

# Known dump columns. A release may be missing some of these or include extra ones.
_INGESTED_SCHEMAS = {
    ADDRESSES: ", ".join(
        f"{name} string" for name in ("release_id", *ADDRESS_DUMP_COLUMNS)
    ),
    STREETS: """release_id string, row_ord bigint, codice_comune string, codice_istat string,
        progressivo_nazionale bigint, odonimo string, localita string, totale_accessi bigint""",
}


def cast_street_columns(df: DataFrame) -> DataFrame:
    """Cast numeric street columns, keep codes and names as strings, and infer the other types."""
    numeric_columns = [name for name in _STREET_NUMERIC_COLUMNS if name in df.columns]
    casts = {name: parse_integer(F.col(name)) for name in numeric_columns}
    return infer_types(df.withColumns(casts), keep=_STREET_TEXT_COLUMNS)


def ingest_release(
    spark: SparkSession,
    release_id: str,
    input_dir: str,
    output_dir: str,
    *,
    kinds: Sequence[DumpKind] = DUMP_KINDS,
    dialect: Dialect = Dialect(),
    compression: str = "snappy",
) -> None:
    """Ingest the release's dumps, or only the given ``kinds``, overwriting any earlier copy.

    Both dumps and their required columns are validated before anything is written. All source
    columns are kept (address columns as strings), and ``row_ord`` records the file order. Malformed
    lines go to a separate table. ``compression`` may be ``"uncompressed"``.
    """
    require_release_id(release_id)
    dumps = {
        kind: open_dump(spark, input_dir, kind, release_id, dialect)
        for kind in DUMP_KINDS
    }
    for kind in kinds:
        ingest_dump(dumps[kind], kind, release_id, output_dir, compression)


def ingest_dump(
    dump: CsvFile,
    kind: DumpKind,
    release_id: str,
    output_dir: str,
    compression: str = "snappy",
) -> None:
    """Ingest one dump in a single scan by staging its accepted and rejected lines together.

    Accepted addresses are then published as is. Streets and rejected lines are read back from the
    staged Parquet to apply their final column types and names.
    """
    spark = dump.spark
    layout = OutputLayout(output_dir)
    lines = dump.classified()
    root = layout.table(kind.table)
    schema = lines.drop(ACCEPTED).schema
    fs = FileSystem(spark, root)
    with fs.staging(root) as staging:
        lines.write.partitionBy(ACCEPTED).parquet(staging, compression=compression)
        accepted_dir, rejected_dir = (
            f"{staging}/{ACCEPTED}={flag}" for flag in ("true", "false")
        )

        def read_staged(path: str) -> DataFrame:
            return spark.read.schema(schema).parquet(*filter(fs.exists, [path]))

        rejected = dump.rejected(read_staged(rejected_dir))
        write_release(rejected, layout.rejected(kind.table), release_id, compression)
        if kind == STREETS:
            write_release(
                cast_street_columns(read_staged(accepted_dir)),
                root,
                release_id,
                compression,
            )
        elif fs.exists(accepted_dir):
            fs.publish(accepted_dir, release_folder(root, release_id))
        else:
            write_release(read_staged(accepted_dir), root, release_id, compression)


def ingest_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    kinds: Sequence[DumpKind] = DUMP_KINDS,
    dialect: Dialect = Dialect(),
    compression: str = "snappy",
) -> None:
    """Ingest every complete release in a delivery directory."""
    options = {"kinds": kinds, "dialect": dialect, "compression": compression}
    for release_id in list_complete_releases(spark, input_dir, dialect):
        ingest_release(spark, release_id, input_dir, output_dir, **options)


def ingest_unpaired(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    kind: DumpKind,
    dialect: Dialect = Dialect(),
) -> None:
    """Ingest every dump of one kind in a directory, even if its release lacks the other dump."""
    for release_id in list_delivered_releases(spark, input_dir, kind):
        dump = open_dump(spark, input_dir, kind, release_id, dialect)
        ingest_dump(dump, kind, release_id, output_dir)


def read_ingested_rows(
    spark: SparkSession, output_dir: str, kind: DumpKind
) -> DataFrame:
    """Read all releases of an ingested table with its known schema; missing columns are null."""
    return read_stored(
        spark, OutputLayout(output_dir).table(kind.table), _INGESTED_SCHEMAS[kind]
    )


def count_ingested_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count the accepted and rejected lines of each non-empty ingested dump."""
    layout = OutputLayout(output_dir)
    line_dfs = [
        read_stored(spark, root, "release_id string").withColumns(
            {
                "kind": F.lit(kind.table),
                "accepted": F.lit(root == layout.table(kind.table)),
            }
        )
        for kind in DUMP_KINDS
        for root in (layout.table(kind.table), layout.rejected(kind.table))
    ]
    return (
        reduce(DataFrame.union, line_dfs)
        .groupBy("release_id", "kind")
        .agg(
            F.count_if("accepted").alias("accepted_lines"),
            F.count_if(~F.col("accepted")).alias("rejected_lines"),
        )
    )
