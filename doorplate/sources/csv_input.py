"""Read large input CSV files line by line in parallel, tracking the original line order.

An input may also be a folder of the same name containing part files split at line boundaries.
Part file names are numbered, and only the first part has a header.
"""

import csv
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from doorplate.errors import DeliveryError
from doorplate.functions.csv_records import SEPARATORS, parse_fields, field_value
from doorplate.sources.filesystem import FileEntry, FileSystem
from doorplate.sources.multiline import join_quoted_lines
from doorplate.sources.scratch import materialize
from doorplate.sources.tables import literal_table

ACCEPTED = "line_accepted"

# Columns added during ingestion. A source column with a conflicting name gets a suffix.
_ADDED_COLUMNS = ("row_ord", "release_id", "loaded_at", ACCEPTED)

_MALFORMED = "_malformed_record"

# line_ord = file block index * _LINES_PER_BLOCK + row position within the read task.
_LINES_PER_BLOCK = 2**33
_MAX_BLOCKS = 2**29

# Candidate types for inference, narrowest first, with the pattern their values must match.
# Values with a leading zero are treated as codes and remain strings.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?(?:0|[1-9][0-9]*)",
    "double": r"[+-]?(?:0|[1-9][0-9]{0,14})(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)?",
    "boolean": r"(?i:true|false)",
}


@dataclass(frozen=True)
class Dialect:
    """CSV parsing options. The separator defaults to the most frequent one in the header.

    ``multiline`` allows line breaks in quoted fields. It is off by default because a single
    unbalanced quote would also corrupt subsequent records.
    """

    separator: str | None = None
    encoding: str = "UTF-8"
    multiline: bool = False

    def __post_init__(self) -> None:
        if self.separator and (len(self.separator) > 1 or self.separator in '"\r\n'):
            raise DeliveryError(f"{self.separator!r} cannot separate fields")


@dataclass(frozen=True)
class CsvFile:
    """A CSV file whose header has been read and whose records are read on demand."""

    spark: SparkSession
    path: str
    pieces: Sequence[FileEntry]
    header: str
    separator: str
    encoding: str
    multiline: bool

    @property
    def header_names(self) -> list[str]:
        return next(csv.reader([self.header], delimiter=self.separator)) or [""]

    def require_columns(self, required: Sequence[str]) -> "CsvFile":
        """Validate that the header contains the required columns and return ``self``."""
        if not self.header:
            raise DeliveryError(f"{self.path} is empty")
        if missing := [name for name in required if name not in self.header_names]:
            raise DeliveryError(f"{self.path} lacks the columns {', '.join(missing)}")
        return self

    def lines(self) -> DataFrame:
        """Return ``line_ord`` and ``line_text`` for each record after the header.

        ``line_ord`` increases in file order. It is derived from the input split's offset, so it
        needs no sort or counting pass and is deterministic across task retries.
        """
        if not self.pieces:
            return literal_table(self.spark, [], "line_ord bigint, line_text string")
        block_bytes = sum(part.size for part in self.pieces) // _MAX_BLOCKS + 1
        first_part, *other_parts = self.pieces
        # Read the first part separately so that the header gets line_ord 0.
        lines_df = self._numbered([first_part], block_bytes).filter(
            F.col("line_ord") > 0
        )
        if other_parts:
            ends = accumulate(part.size // block_bytes + 1 for part in self.pieces)
            offsets = [
                (part.name, end * _LINES_PER_BLOCK)
                for part, end in zip(other_parts, ends)
            ]
            lines_df = lines_df.unionByName(
                self._numbered(other_parts, block_bytes)
                .join(
                    literal_table(self.spark, offsets, "piece string, start bigint"),
                    "piece",
                )
                .withColumn("line_ord", F.col("start") + F.col("line_ord"))
                .drop("start")
            )
        lines_df = lines_df.select("line_ord", "line_text")
        return join_quoted_lines(lines_df) if self.multiline else lines_df

    def classified(self) -> DataFrame:
        """Parse non-empty lines into ``row_ord``, string columns and a ``line_accepted`` flag.

        Lines with invalid quoting or a different field count from the header are rejected. Their
        raw text goes in the first column so that accepted and rejected rows share one schema.
        """
        column_names = _normalize_column_names(self.header_names)
        line = F.col("line_text")
        is_accepted = F.array_size("fields").eqNullSafe(len(column_names))
        return (
            self.lines()
            .filter(line != "")
            .withColumn("fields", parse_fields(line, F.lit(self.separator)))
            .select(
                "line_ord",
                F.when(is_accepted, field_value("fields", 0)).otherwise(line),
                *(
                    field_value("fields", index)
                    for index in range(1, len(column_names))
                ),
                is_accepted,
            )
            .toDF("row_ord", *column_names, ACCEPTED)
        )

    def records(self) -> DataFrame:
        """Return well-formed records as ``row_ord`` plus string columns with lowercase names."""
        return self.classified().filter(ACCEPTED).drop(ACCEPTED)

    def rejected(self, rejected_df: DataFrame | None = None) -> DataFrame:
        """Return the file name, ordinal and raw text of each rejected line.

        Pass already classified rejects as ``rejected_df`` to avoid reading the file again.
        """
        rejected_df = (
            self.classified().filter(f"NOT {ACCEPTED}")
            if rejected_df is None
            else rejected_df
        )
        columns = (
            F.lit(self.path.rpartition("/")[2]),
            "row_ord",
            _quoted_column(rejected_df.columns[1]),
        )
        return rejected_df.select(*columns).toDF("file_name", "line_ord", "line_text")

    def strict_records(self) -> DataFrame:
        """Read a small file, allowing multiline records and failing on any malformed record.

        Multiline CSV is not splittable, so a single task reads the file.
        """
        names = _normalize_column_names(self.header_names)
        schema = StructType(
            [StructField(name, StringType()) for name in (*names, _MALFORMED)]
        )
        reader = self.spark.read.options(
            header=True,
            sep=self.separator,
            encoding=self.encoding,
            escape='"',
            multiLine=True,
        )
        df = materialize(
            reader.csv(self.path, schema, columnNameOfCorruptRecord=_MALFORMED)
        )
        if record := df.dropna(subset=_MALFORMED).first():
            raise DeliveryError(
                f"{self.path} has a malformed record: {record[_MALFORMED]}"
            )
        return df.drop(_MALFORMED)

    def _numbered(self, parts: Sequence[FileEntry], block_bytes: int) -> DataFrame:
        block = F.expr(f"_metadata.file_block_start div {block_bytes}")
        position = F.monotonically_increasing_id() % _LINES_PER_BLOCK
        part_name = F.url_decode(
            F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
        )
        paths = [part.path for part in parts]
        line_sep = "\n" if self.multiline else None
        return self.spark.read.text(paths, lineSep=line_sep).select(
            part_name.alias("piece"),
            (block * _LINES_PER_BLOCK + position).alias("line_ord"),
            _decode_text(self.encoding).alias("line_text"),
        )


def open_csv(spark: SparkSession, path: str, dialect: Dialect = Dialect()) -> CsvFile:
    """Locate a CSV file and read its header, which is an empty string for an empty file."""
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        raise DeliveryError(f"{path} is missing")
    parts = [part for part in fs.entries(path) if part.size > 0]
    parts.sort(key=lambda part: (len(part.name), part.name))
    first_line = fs.first_line(parts[0].path) if parts else b""
    header = first_line.decode(dialect.encoding, errors="replace").removeprefix(
        "\ufeff"
    )
    separator = dialect.separator or max(SEPARATORS, key=header.count)
    return CsvFile(
        spark, path, parts, header, separator, dialect.encoding, dialect.multiline
    )


def infer_types(df: DataFrame, keep: Collection[str]) -> DataFrame:
    """Cast each string column not in ``keep`` to the narrowest type that fits all its values.

    All rows are checked in a single pass, so no values are lost in the cast.
    """
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keep
    ]
    candidates = [(name, dtype) for name in string_columns for dtype in _TYPE_PATTERNS]
    if not candidates:
        return df
    results = df.agg(
        *(F.bool_and(_fits_type(name, dtype)) for name, dtype in candidates)
    ).first()
    casts: dict[str, Column] = {}
    for (name, dtype), is_castable in zip(candidates, results, strict=True):
        if is_castable:
            casts.setdefault(name, _quoted_column(name).cast(dtype))
    return df.withColumns(casts)


def _fits_type(name: str, dtype: str) -> Column:
    column = _quoted_column(name)
    is_castable = (
        column.rlike(rf"\A{_TYPE_PATTERNS[dtype]}\z")
        & column.try_cast(dtype).isNotNull()
    )
    return F.when(column.isNotNull(), is_castable)


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference so that dots in the name are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def _decode_text(encoding: str) -> Column:
    text = F.col("value")
    return (
        text if encoding.upper() == "UTF-8" else F.decode(text.cast("binary"), encoding)
    )


def _normalize_column_names(header_names: Sequence[str]) -> list[str]:
    """Return unique lowercase column names, handling empty, duplicate and reserved names."""
    names: list[str] = []
    for position, header_name in enumerate(header_names, start=1):
        name = header_name.lower() or f"column_{position}"
        while name in names or name in _ADDED_COLUMNS:
            name = f"{name}_{position}"
        names.append(name)
    return names
