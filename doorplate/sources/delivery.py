"""Read the delivery folder: two CSV dumps per release and the municipality registry."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate import schemas
from doorplate.errors import DeliveryError
from doorplate.functions.release_ids import (
    ADDRESS_DUMP,
    STREET_DUMP,
    ReleaseFile,
    is_release_id,
)
from doorplate.sources.csv_input import CsvFile, Dialect, infer_types, open_csv
from doorplate.sources.filesystem import FileSystem
from doorplate.sources.tables import literal_table


@dataclass(frozen=True)
class DumpKind:
    """The target table, file name and required columns of an address or street dump."""

    table: str
    file: ReleaseFile
    required: tuple[str, ...]


ADDRESSES = DumpKind(
    "addresses",
    ADDRESS_DUMP,
    ("CODICE_COMUNE", "CODICE_ISTAT", "COORD_X_COMUNE", "COORD_Y_COMUNE"),
)
STREETS = DumpKind("streets", STREET_DUMP, ("CODICE_COMUNE", "CODICE_ISTAT"))
DUMP_KINDS = (ADDRESSES, STREETS)

REGISTRY_REQUIRED_COLUMNS = ("CODISTAT", "DENOMINAZIONE_IT", "SIGLAPROVINCIA")
_REGISTRY_TEXT_COLUMNS = ("codistat", "denominazione_it", "siglaprovincia", "idregione")


def open_dump(
    spark: SparkSession,
    folder: str,
    kind: DumpKind,
    release_id: str,
    dialect: Dialect = Dialect(),
) -> CsvFile:
    """Open a release's dump, failing if it is missing, empty or lacks a required column."""
    dump = open_csv(spark, f"{folder}/{kind.file.name(release_id)}", dialect)
    return dump.require_columns(kind.required)


def list_complete_releases(
    spark: SparkSession, folder: str, dialect: Dialect = Dialect()
) -> list[str]:
    """List releases that have both dumps with all required columns, oldest first."""

    def is_complete(release_id: str) -> bool:
        try:
            return all(
                open_dump(spark, folder, kind, release_id, dialect)
                for kind in DUMP_KINDS
            )
        except DeliveryError:
            return False

    return [
        release
        for release in list_delivered_releases(spark, folder, ADDRESSES)
        if is_complete(release)
    ]


def list_delivered_releases(
    spark: SparkSession, folder: str, kind: DumpKind
) -> list[str]:
    """List releases that have a dump of the given kind in the folder, oldest first."""
    releases = [
        kind.file.release(entry.name)
        for entry in FileSystem(spark, folder).entries(folder)
    ]
    return [release for release in releases if release and is_release_id(release)]


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one ``file_name`` row per visible entry, or no rows if the folder is missing."""
    names = [(entry.name,) for entry in FileSystem(spark, folder).entries(folder)]
    return literal_table(spark, names, "file_name string")


def read_delivery(
    spark: SparkSession, folder: str, dialect: Dialect = Dialect()
) -> tuple[DataFrame, DataFrame]:
    """Read a delivery folder into DataFrames with the ``dump_files`` and ``dump_lines`` schemas.

    Files that do not match a dump naming pattern are listed but not opened.
    """
    headers = []
    line_dfs = [literal_table(spark, [], schemas.DUMP_LINES_SCHEMA)]
    for entry in FileSystem(spark, folder).entries(folder):
        if any(kind.file.release(entry.name) for kind in DUMP_KINDS):
            dump = open_csv(spark, entry.path, dialect)
            headers.append((entry.name, dump.separator, dump.header or None))
            line_dfs.append(dump.lines().withColumn("file_name", F.lit(entry.name)))
        else:
            headers.append((entry.name, None, None))
    return literal_table(spark, headers, schemas.DUMP_FILES_SCHEMA), reduce(
        DataFrame.unionByName, line_dfs
    )


def read_registry(
    spark: SparkSession,
    path: str,
    dialect: Dialect = Dialect(),
    code_width: int | None = None,
) -> DataFrame:
    """Read the municipality registry from a CSV file with a header or from ``*.parquet``.

    Codes and names remain strings; the types of other CSV columns are inferred. A malformed
    record raises an error, since skipping it would drop a municipality from the ranking.
    ``code_width`` pads the statistical codes to restore lost leading zeros.
    """
    if path.rstrip("/").endswith(".parquet"):
        registry_df = spark.read.schema(schemas.REGISTRY_SCHEMA).parquet(path)
    else:
        csv_file = open_csv(spark, path, dialect).require_columns(
            REGISTRY_REQUIRED_COLUMNS
        )
        registry_df = infer_types(
            csv_file.strict_records(), keep=_REGISTRY_TEXT_COLUMNS
        )
    if code_width:
        width = F.greatest(F.length("codistat"), F.lit(code_width))
        registry_df = registry_df.withColumn(
            "codistat", F.lpad("codistat", width, F.lit("0"))
        )
    return registry_df
