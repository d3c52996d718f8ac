"""Read and write the published CSV files: the municipality report, ranking and release diff.

Each is a single sorted file with a header. This works because they contain aggregates with at most
a few rows per municipality. Tables that scale with the number of addresses are stored as Parquet.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.functions.release_ids import RELEASE_ID_PATTERN
from doorplate.sources.filesystem import FileSystem
from doorplate.sources.tables import literal_table


@dataclass(frozen=True)
class CsvFormat:
    """The file name template, schema and line ending of a published CSV file.

    ``name_template`` has one ``%s`` for each of the ``name_columns``, which hold release IDs.
    ``columns`` maps header names to data types. DataFrames use the same names in lowercase.
    """

    name_template: str
    name_columns: tuple[str, ...]
    columns: Mapping[str, str]
    line_end: str = "\n"

    def name(self, *release_ids: str) -> str:
        return self.name_template % release_ids

    @property
    def pattern(self) -> str:
        return re.escape(self.name_template).replace("%s", f"({RELEASE_ID_PATTERN})")


# Downstream consumers depend on these file names, headers and line endings.
REPORT_CSV = CsvFormat(
    "report_comuni_%s.csv",
    ("release_id",),
    {
        "CODICE_COMUNE": "string",
        "num_strade": "bigint",
        "num_civici": "bigint",
        "num_civici_con_coord": "bigint",
        "CODICE_ISTAT": "string",
    },
)
RANKING_CSV = CsvFormat(
    "comuni_con_civici_georeferenziati_%s.csv",
    ("release_id",),
    {
        "comune": "string",
        "provincia": "string",
        "CODISTAT": "string",
        "CODICE_ISTAT": "string",
        "civici_georeferenziati": "bigint",
    },
)
DIFF_CSV = CsvFormat(
    "diff_%s_vs_%s.csv",
    ("new_release", "old_release"),
    {"metrica": "string", "vecchia": "bigint", "nuova": "bigint", "delta": "bigint"},
    line_end="\r\n",
)


def stage_csv(
    df: DataFrame,
    fmt: CsvFormat,
    order_by: Sequence[Column],
    names: Sequence[str],
    folder: str,
) -> dict[str, str]:
    """Write the named files under a new ``folder`` in one Spark job; return the paths by name.

    Files with no matching rows contain only the header.
    """
    fs = FileSystem(df.sparkSession, folder)
    (
        df.withColumn("file", F.format_string(fmt.name_template, *fmt.name_columns))
        .repartition("file")
        .sortWithinPartitions("file", *order_by)
        .select("file", *(F.col(name.lower()).alias(name) for name in fmt.columns))
        .write.partitionBy("file")
        .csv(
            folder,
            header=True,
            lineSep=fmt.line_end,
            escape='"',
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )
    staged_paths = {}
    for name in names:
        if parts := fs.entries(f"{folder}/file={name}"):
            [part] = parts
            staged_paths[name] = part.path
        else:
            staged_paths[name] = f"{folder}/{name}"
            fs.write_text(staged_paths[name], ",".join(fmt.columns) + fmt.line_end)
    return staged_paths


def write_csv(
    df: DataFrame,
    fmt: CsvFormat,
    order_by: Sequence[Column],
    names: Sequence[str],
    folder: str,
) -> None:
    """Publish the named files to ``folder``, replacing any existing versions."""
    fs = FileSystem(df.sparkSession, folder)
    with fs.staging(folder) as staging_dir:
        for name, path in stage_csv(df, fmt, order_by, names, staging_dir).items():
            fs.publish(path, f"{folder}/{name}")


def read_csv(spark: SparkSession, fmt: CsvFormat, folder: str) -> DataFrame:
    """Read all files of one format in a folder, adding release IDs parsed from the file names."""
    entries = FileSystem(spark, folder).entries(folder)
    paths = [entry.path for entry in entries if re.fullmatch(fmt.pattern, entry.name)]
    schema = ", ".join(f"{name.lower()} {dtype}" for name, dtype in fmt.columns.items())
    if not paths:
        release_schema = ", ".join(f"{name} string" for name in fmt.name_columns)
        return literal_table(spark, [], f"{release_schema}, {schema}")
    df = spark.read.csv(
        paths, schema, header=True, escape='"', multiLine=True, mode="FAILFAST"
    )
    release_columns = [
        F.regexp_extract("_metadata.file_name", fmt.pattern, group).alias(name)
        for group, name in enumerate(fmt.name_columns, start=1)
    ]
    return df.select(*release_columns, "*")
