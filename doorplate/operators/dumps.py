"""Validate and parse dump deliveries, represented as a files table and a lines table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions.csv_records import parse_fields, field_value, header_names
from doorplate.functions.release_ids import release_date, release_from_filename
from doorplate.operators.joins import join_lookup
from doorplate.sources.delivery import ADDRESSES, DUMP_KINDS, DumpKind

_LINE_COUNT_COLUMNS = ("accepted_lines", "skipped_lines", "rejected_lines")


def _match_file_kind(kind: DumpKind) -> Column:
    release_id = release_from_filename(kind.file)
    missing_columns = F.array_except(F.lit(list(kind.required)), "names")
    return F.when(
        release_date(release_id).isNotNull(),
        F.struct(
            F.lit(kind.table).alias("kind"),
            release_id.alias("release_id"),
            F.array_size(missing_columns).eqNullSafe(0).alias("has_columns"),
        ),
    )


def classify_files(dump_files: DataFrame) -> DataFrame:
    """Add each file's header ``names``, ``kind``, ``release_id`` and ``status``.

    A dump is ``ready`` if it and the other dump of its release both have their required columns.
    """
    files = (
        dump_files.withColumn(
            "names", header_names(F.col("header_text"), F.col("field_sep"))
        )
        .withColumn("dump", F.coalesce(*map(_match_file_kind, DUMP_KINDS)))
        .select(*dump_files.columns, "names", "dump.*")
    )
    valid_dump_count = F.count_if("has_columns").over(Window.partitionBy("release_id"))
    status = (
        F.when(F.col("kind").isNull(), "ignored")
        .when(F.coalesce("header_text", F.lit("")) == "", "empty")
        .when(~F.col("has_columns"), "missing_columns")
        .when(valid_dump_count < len(DUMP_KINDS), "unpaired")
        .otherwise("ready")
    )
    return files.withColumn("status", status)


def _parse_lines_by_file(
    dump_lines: DataFrame, files: DataFrame, *file_columns: Column
) -> DataFrame:
    """Parse the files' lines into ``fields``, adding an ``accepted`` flag and ``file_columns``."""
    column_count = F.array_size("names").alias("width")
    layouts = files.select(
        "file_name", "release_id", "field_sep", column_count, *file_columns
    )
    return (
        join_lookup(dump_lines, layouts, ["file_name"], spread_by=["line_ord"])
        .withColumn("fields", parse_fields(F.col("line_text"), F.col("field_sep")))
        .withColumn("accepted", F.equal_null(F.array_size("fields"), "width"))
    )


def validate_dumps(dump_files: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """Report each file's status and how many lines ingestion would accept, skip and reject."""
    files = classify_files(dump_files)
    is_readable = ~F.col("status").isin("ignored", "empty")
    outcome = (
        F.when(F.col("line_text") == "", "skipped_lines")
        .when(F.col("accepted"), "accepted_lines")
        .otherwise("rejected_lines")
    )
    line_counts = (
        _parse_lines_by_file(dump_lines, files.filter(is_readable))
        .withColumn("outcome", outcome)
        .groupBy("file_name")
        .agg(
            *(
                F.count_if(F.col("outcome") == name).alias(name)
                for name in _LINE_COUNT_COLUMNS
            )
        )
    )
    return files.join(line_counts, "file_name", "left").select(
        "file_name",
        "kind",
        "release_id",
        "status",
        *(
            F.when(is_readable, F.zeroifnull(name)).alias(name)
            for name in _LINE_COUNT_COLUMNS
        ),
    )


def parse_address_lines(
    dump_files: DataFrame, dump_lines: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Parse the non-empty lines of valid address dumps and extract the requested ``columns``.

    Values are null if the line is not ``accepted`` or the column is missing from its file.
    """
    is_valid_address_dump = (F.col("kind") == ADDRESSES.table) & F.col("has_columns")
    files = classify_files(dump_files).filter(is_valid_address_dump)
    field_indexes = [
        (F.array_position("names", name.upper()) - 1).cast("int").alias(f"{name}_at")
        for name in columns
    ]
    values = [field_value("fields", f"{name}_at").alias(name) for name in columns]
    return (
        _parse_lines_by_file(
            dump_lines.filter(F.col("line_text") != ""), files, *field_indexes
        )
        .withColumn("fields", F.when(F.col("accepted"), F.col("fields")))
        .select("line_ord", "file_name", "release_id", "accepted", "line_text", *values)
    )
