"""Streaming jobs that run until all available files in a data directory have been processed.

When rerun with the same ``output_dir``, each job processes only the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from doorplate.schemas import COORDINATE_COLUMNS
from doorplate.sources.scratch import new_scratch_path
from doorplate.sources.tables import read_table
from doorplate.streaming.base import stream_table
from doorplate.streaming.counts import (
    HourlyLoadMetricsJob,
    ComparisonJob,
    RankingJob,
    ReportJob,
)
from doorplate.streaming.georef_changes import GeorefChangesJob
from doorplate.streaming.ingest import DumpIngestJob
from doorplate.streaming.matching import AddressStreetJoinJob, AddressDeduplicationJob


def _read_streams(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [stream_table(spark, data_dir, name) for name in names]


def stream_dump_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest address dump lines as they arrive, quarantining malformed lines."""
    job = DumpIngestJob(spark, output_dir or new_scratch_path(spark, "dump-ingest"))
    lines = job.catch_up(
        stream_table(spark, data_dir, "dump_lines"),
        read_table(spark, data_dir, "dump_files"),
    )
    return lines.select(
        "line_ord",
        "release_id",
        "accepted",
        "codice_comune",
        "codice_istat",
        *COORDINATE_COLUMNS
    )


def stream_municipality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the municipality report incrementally as rows arrive."""
    job = ReportJob(spark, output_dir or new_scratch_path(spark, "live-report"))
    return job.catch_up(*_read_streams(spark, data_dir, "streets", "addresses"))


def stream_release_diffs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the national totals and their comparisons, handling late-arriving releases."""
    job = ComparisonJob(
        spark, output_dir or new_scratch_path(spark, "live-comparisons")
    )
    return job.catch_up(*_read_streams(spark, data_dir, "streets", "addresses"))


def stream_georef_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top 20 municipalities by georeferenced address count for each release."""
    job = RankingJob(spark, output_dir or new_scratch_path(spark, "live-ranking"))
    return job.catch_up(
        stream_table(spark, data_dir, "addresses"),
        read_table(spark, data_dir, "registry"),
    )


def stream_distinct_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered address rows and count the remaining rows per municipality."""
    job = AddressDeduplicationJob(
        spark, output_dir or new_scratch_path(spark, "distinct-addresses")
    )
    return job.catch_up(stream_table(spark, data_dir, "addresses"))


def stream_georef_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track when each address gains or loses coordinates, handling out-of-order releases."""
    job = GeorefChangesJob(
        spark, output_dir or new_scratch_path(spark, "georef-changes")
    )
    return job.catch_up(stream_table(spark, data_dir, "addresses"))


def stream_load_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor address load volume and data quality in hourly windows."""
    job = HourlyLoadMetricsJob(
        spark, output_dir or new_scratch_path(spark, "hourly-loads")
    )
    return job.catch_up(stream_table(spark, data_dir, "addresses"))


def stream_address_street_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join addresses to street rows from the same delivery, regardless of arrival order."""
    job = AddressStreetJoinJob(
        spark, output_dir or new_scratch_path(spark, "address-street-pairs")
    )
    return job.catch_up(*_read_streams(spark, data_dir, "addresses", "streets"))
