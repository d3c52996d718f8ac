"""Catalog the known releases and select the baseline to compare each release with."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.release_ids import (
    ADDRESS_DUMP,
    ARCHIVE_FILE,
    STREET_DUMP,
    ReleaseFile,
    release_from_filename,
)
from doorplate.operators.timeline import distinct_releases, build_release_calendar


def list_releases(listing: DataFrame, file_type: ReleaseFile) -> DataFrame:
    """Extract the ``release_id`` from each ``file_name`` that matches the given file type."""
    return listing.select(release_from_filename(file_type).alias("release_id")).dropna()


def release_catalog(
    archives: DataFrame, dumps: DataFrame, *loaded_tables: DataFrame
) -> DataFrame:
    """Return one row per archived, delivered or loaded release, with a flag for each source."""
    sources = {
        "is_archived": list_releases(archives, ARCHIVE_FILE),
        "has_address_dump": list_releases(dumps, ADDRESS_DUMP),
        "has_street_dump": list_releases(dumps, STREET_DUMP),
    }
    release_flags = distinct_releases(*loaded_tables).withColumn(
        "flag", F.lit("is_loaded")
    )
    for flag, releases in sources.items():
        release_flags = release_flags.union(releases.withColumn("flag", F.lit(flag)))
    flag_cols = [
        F.bool_or(F.col("flag") == flag).alias(flag) for flag in (*sources, "is_loaded")
    ]
    return release_flags.groupBy("release_id").agg(*flag_cols)


def previous_releases(releases: DataFrame) -> DataFrame:
    """Return each release's latest earlier and latest other release; see ``previous_release``."""
    is_latest = F.col("release_id") == F.col("newest_id")
    return build_release_calendar(releases).select(
        "release_id",
        F.col("previous_id").alias("latest_earlier"),
        F.when(is_latest, F.col("previous_id"))
        .otherwise(F.col("newest_id"))
        .alias("latest_other"),
    )


def previous_release(
    known_ids: Iterable[str], current: str, earlier_only: bool = True
) -> str | None:
    """Return the latest earlier release, or the latest other one if ``earlier_only`` is false.

    The two differ only when an old release is backfilled after newer ones.
    """
    candidates = (
        other
        for other in known_ids
        if other < current or (other > current and not earlier_only)
    )
    return max(candidates, default=None)
