"""Serialize flat statistics to nested JSON archive documents and parse them back."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.release_ids import (
    ADDRESS_TABLE,
    ARCHIVE_FILE,
    STREET_TABLE,
    release_from_filename,
)
from doorplate.schemas import (
    DISTRIBUTION_STATS,
    DISTRIBUTIONS,
    METRICS,
    STATS_DOCUMENT_SCHEMA,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_provenance(
    stats: DataFrame,
    processed_at: datetime | None = None,
    chunk_size: int | None = None,
) -> DataFrame:
    """Add both input table names, the processing timestamp and the caller's chunk size.

    The time defaults to now in UTC. The chunk size is metadata only; Spark sizes its own batches.
    """
    timestamp = processed_at or datetime.now(UTC).replace(tzinfo=None)
    return stats.withColumns(
        {
            "file_indirizzi": ADDRESS_TABLE.name_column(),
            "file_strade": STREET_TABLE.name_column(),
            "data_elaborazione": F.lit(timestamp.isoformat(timespec="microseconds")),
            "chunk_size_usato": F.lit(chunk_size).cast("bigint"),
        }
    )


def serialize_stats(stats_with_provenance: DataFrame) -> DataFrame:
    """Return each release's archive ``file_name`` and pretty-printed JSON ``doc_text``."""
    distributions = [
        F.struct(
            *(F.col(f"{prefix}_{stat}").alias(stat) for stat in DISTRIBUTION_STATS)
        ).alias(key)
        for prefix, key in DISTRIBUTIONS.items()
    ]
    input_files = [
        F.col("file_indirizzi").alias("indirizzi"),
        F.col("file_strade").alias("strade"),
    ]
    document = F.struct(
        F.col("release_id").alias("data_rilascio"),
        "data_elaborazione",
        "chunk_size_usato",
        F.struct(*input_files).alias("file_input"),
        F.struct(*METRICS, *distributions).alias("statistiche"),
    )
    text = F.to_json(document, {"pretty": "true", "ignoreNullFields": "false"})
    return stats_with_provenance.select(
        ARCHIVE_FILE.name_column().alias("file_name"), text.alias("doc_text")
    )


def _is_single_json_object(text: Column) -> Column:
    """Check that ``text`` is exactly one JSON object.

    Spark's parser ignores content after a complete value, so a sentinel is appended to detect it.
    """
    with_sentinel = F.concat(F.lit("["), text, F.lit(',{"marker":"end"}]'))
    values = F.from_json(
        with_sentinel, "array<struct<marker: string>>", _STRICT_JSON_OPTIONS
    )
    return (
        (F.array_size(values) == 2)
        & F.get(values, 0).isNotNull()
        & (F.get(values, 1)["marker"] == "end")
    )


def parse_stats(documents: DataFrame) -> DataFrame:
    """Parse archives into a flat, typed table, skipping files without an archive file name.

    ``status`` is ``unreadable`` for anything but one JSON object, ``incomplete`` if a total is
    missing or not an integer, and otherwise ``ok``. A field of the wrong type is parsed as null.
    """
    text = F.col("doc_text")
    document = F.when(
        _is_single_json_object(text),
        F.from_json(text, STATS_DOCUMENT_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    parsed = documents.select(
        release_from_filename(ARCHIVE_FILE).alias("release_id"),
        F.explode(F.array(document)).alias("doc"),
    ).dropna(subset="release_id")
    totals = [F.col(f"doc.statistiche.{metric}") for metric in METRICS]
    status = (
        F.when(F.col("doc").isNull(), "unreadable")
        .when(F.exists(F.array(*totals), F.isnull), "incomplete")
        .otherwise("ok")
    )
    return parsed.select(
        "release_id",
        status.alias("status"),
        "doc.data_elaborazione",
        F.col("doc.file_input.indirizzi").alias("file_indirizzi"),
        F.col("doc.file_input.strade").alias("file_strade"),
        *totals,
        *(
            F.col(f"doc.statistiche.{key}.{stat}").alias(f"{prefix}_{stat}")
            for prefix, key in DISTRIBUTIONS.items()
            for stat in DISTRIBUTION_STATS
        ),
    )


def parse_valid_stats(documents: DataFrame) -> DataFrame:
    """Return flat statistics for the archives that contain all five totals."""
    return parse_stats(documents).filter(F.col("status") == "ok").drop("status")
