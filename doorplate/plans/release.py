"""End-to-end pipeline for one delivered release."""

from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from doorplate.operators.catalog import previous_release
from doorplate.operators.comparison import consecutive_diffs
from doorplate.operators.documents import parse_valid_stats
from doorplate.plans.compare import Comparison, compare_releases, load_archives
from doorplate.plans.ingest import ingest_release, count_ingested_lines
from doorplate.plans.layout import OutputLayout
from doorplate.plans.publisher import Publisher
from doorplate.sources.archives import list_archived_releases, read_documents
from doorplate.sources.csv_input import Dialect
from doorplate.sources.delivery import (
    ADDRESSES,
    STREETS,
    list_complete_releases,
    read_registry,
)
from doorplate.sources.tables import filter_releases, read_release


@dataclass(frozen=True)
class ProcessedRelease:
    """The result of processing a release. Metrics are read from its outputs on demand."""

    spark: SparkSession
    layout: OutputLayout
    release_id: str
    old_release: str | None

    @property
    def lines(self) -> DataFrame:
        """Accepted and rejected line counts for each dump."""
        return filter_releases(
            count_ingested_lines(self.spark, self.layout.root), [self.release_id]
        )

    @property
    def stats(self) -> DataFrame:
        """The release's statistics as a single row."""
        return load_archives(self.spark, self.layout.archives, [self.release_id])

    @property
    def comparison(self) -> Comparison | None:
        """Totals and means of this release and its baseline, or ``None`` without a baseline."""
        if self.old_release is None:
            return None
        return compare_releases(
            self.spark, self.old_release, self.release_id, self.layout.archives
        )


def process_release(
    spark: SparkSession,
    release_id: str,
    input_dir: str,
    output_dir: str,
    registry_path: str | None = None,
    *,
    dialect: Dialect = Dialect(),
    compression: str = "snappy",
    registry_dialect: Dialect = Dialect(),
    registry_code_width: int | None = None,
    earlier_only: bool = True,
    processed_at: datetime | None = None,
    chunk_size: int | None = None,
) -> ProcessedRelease:
    """Ingest a release's CSV dumps and publish its report, statistics, ranking and diff.

    The release id, both dumps and the registry are validated before anything is written. The
    ranking is skipped without a registry. The diff baseline is the latest earlier release archived
    in ``output_dir``, or the latest other release if ``earlier_only`` is false; the diff is skipped
    if there is none. Rerunning a release overwrites only its own outputs.

    Set ``registry_code_width`` to zero-pad registry statistical codes that lack leading zeros.
    """
    registry = None
    if registry_path:
        registry = read_registry(
            spark, registry_path, registry_dialect, registry_code_width
        )
    ingest_release(
        spark,
        release_id,
        input_dir,
        output_dir,
        dialect=dialect,
        compression=compression,
    )

    layout = OutputLayout(output_dir)
    streets = read_release(spark, layout.table(STREETS.table), release_id)
    addresses = read_release(spark, layout.table(ADDRESSES.table), release_id)
    old_release = previous_release(
        list_archived_releases(spark, layout.archives), release_id, earlier_only
    )
    publisher = Publisher(
        streets, addresses, layout, registry, processed_at, chunk_size
    )
    publisher.publish(publisher.outputs_of(release_id, old_release))
    return ProcessedRelease(spark, layout, release_id, old_release)


def process_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    registry_path: str | None = None,
    *,
    dialect: Dialect = Dialect(),
    **options: Any,
) -> DataFrame:
    """Run ``process_release`` with the given options on every complete release in date order.

    Returns the totals of every archived release alongside those of its predecessor, if any.
    """
    for release_id in list_complete_releases(spark, input_dir, dialect):
        process_release(
            spark,
            release_id,
            input_dir,
            output_dir,
            registry_path,
            dialect=dialect,
            **options,
        )
    return consecutive_diffs(
        parse_valid_stats(read_documents(spark, OutputLayout(output_dir).archives))
    )
