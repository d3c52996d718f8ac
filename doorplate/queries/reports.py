"""Per-release outputs: municipality report, national statistics and ranking."""

from pyspark.sql import DataFrame, SparkSession

from doorplate.operators import ranking, report, summary
from doorplate.plans import backfill, late_rows, publish
from doorplate.sources.delivery import read_registry
from doorplate.sources.scratch import new_scratch_path
from doorplate.sources.tables import read_table, read_tables, table_path


def municipality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release_id: str | None = None,
) -> DataFrame:
    """Write a CSV per release of street, address and georeferenced counts by municipality."""
    tables = read_tables(spark, data_dir, "streets", "addresses")
    counts = publish.count_releases(*tables, [release_id] if release_id else None)
    return publish.publish_reports(
        counts, output_dir or new_scratch_path(spark, "reports")
    )


def release_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release_id: str | None = None,
    chunk_size: int | None = None,
) -> DataFrame:
    """Compute national totals and distributions; archive a JSON document per release."""
    output_dir = output_dir or new_scratch_path(spark, "archives")
    tables = read_tables(spark, data_dir, "streets", "addresses")
    counts = publish.count_releases(*tables, [release_id] if release_id else None)
    return publish.publish_archives(counts, output_dir, chunk_size=chunk_size)


def georef_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_path: str | None = None,
    release_id: str | None = None,
) -> DataFrame:
    """Rank municipalities by georeferenced addresses; write a CSV per release.

    ``registry_path`` optionally points to a CSV file to use instead of the registry table.
    """
    return publish.publish_rankings(
        read_table(spark, data_dir, "addresses"),
        read_registry(spark, registry_path or table_path(data_dir, "registry")),
        output_dir or new_scratch_path(spark, "rankings"),
        [release_id] if release_id else None,
    )


def backfill_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all releases in arrival order; return the comparisons that were not superseded."""
    tables = read_tables(spark, data_dir, "streets", "addresses")
    return backfill.backfill_releases(
        *tables, output_dir or new_scratch_path(spark, "backfill")
    )


def reprocess_late_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish reports from on-time rows, apply late-arriving rows and return the changes."""
    output_dir = output_dir or new_scratch_path(spark, "late-rows")
    tables = read_tables(spark, data_dir, "streets", "addresses")
    flagged_tables = late_rows.mark_late_rows(*tables)
    on_time_counts = publish.count_releases(
        *(df.filter("NOT is_late") for df in flagged_tables)
    )
    publish.publish_reports(on_time_counts, output_dir)
    publish.publish_archives(on_time_counts, output_dir)
    late_tables = [df.filter("is_late") for df in flagged_tables]
    return late_rows.apply_late_rows(*tables, late_tables, output_dir)


def release_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each release's raw rows and those excluded from the statistics for a missing code."""
    return report.release_row_counts(
        *read_tables(spark, data_dir, "streets", "addresses")
    )


def coverage_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of addresses, and of municipalities, with any coordinates per release."""
    counts = report.count_by_municipality(
        *read_tables(spark, data_dir, "streets", "addresses")
    )
    return summary.coverage_percent(summary.compute_release_totals(counts))


def municipality_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each release's municipalities and whether they have streets, addresses or both."""
    return report.build_municipality_universe(
        *read_tables(spark, data_dir, "streets", "addresses")
    )


def georef_ranking_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranking with one row per code, using the name valid as of the release date."""
    return ranking.build_ranking_as_of(
        *read_tables(spark, data_dir, "addresses", "registry")
    )


def report_ranking_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the report with the ranking, accounting for every difference in their counts."""
    return ranking.reconcile_with_report(
        *read_tables(spark, data_dir, "addresses", "registry")
    )
