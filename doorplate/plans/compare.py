"""Compare any two archived releases."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from doorplate.errors import ArchiveError
from doorplate.operators.comparison import diff_order, mean_comparison, release_diff
from doorplate.operators.documents import parse_stats, parse_valid_stats
from doorplate.operators.timeline import RELEASE_PAIR, collect_release_ids
from doorplate.plans.layout import OutputLayout
from doorplate.sources.archives import read_documents
from doorplate.sources.csv_output import DIFF_CSV, read_csv, write_csv
from doorplate.sources.tables import literal_table


class Comparison(NamedTuple):
    """The five totals of two releases with their deltas, and the two means of each release."""

    diff: DataFrame
    means: DataFrame


def load_archives(
    spark: SparkSession, archive_dir: str, releases: Collection[str]
) -> DataFrame:
    """Return one row of statistics per requested release, with no lineage to the source files.

    Raises ``ArchiveError`` if an archive is missing, unreadable or lacks a total.
    """
    stats = parse_stats(read_documents(spark, archive_dir, releases))
    rows = stats.collect()
    status_by_release = {row.release_id: row.status for row in rows}
    for release in releases:
        if (status := status_by_release.get(release, "missing")) != "ok":
            raise ArchiveError(
                f"the archive of release {release} in {archive_dir} is {status}"
            )
    return literal_table(spark, rows, stats.schema.toDDL())


def compare_releases(
    spark: SparkSession, old: str, new: str, archive_dir: str
) -> Comparison:
    """Compare two archived releases without writing anything."""
    stats = load_archives(spark, archive_dir, [old, new])
    return Comparison(
        release_diff(stats, [(old, new)]), mean_comparison(stats, [(old, new)])
    )


def publish_comparison(
    spark: SparkSession, old: str, new: str, archive_dir: str, comparison_dir: str
) -> Comparison:
    """Compare two archived releases and write ``diff_<new>_vs_<old>.csv``."""
    comparison = compare_releases(spark, old, new, archive_dir)
    write_csv(
        comparison.diff,
        DIFF_CSV,
        diff_order(),
        [DIFF_CSV.name(new, old)],
        comparison_dir,
    )
    return comparison


def publish_latest_diff(
    spark: SparkSession, archive_dir: str, comparison_dir: str
) -> DataFrame:
    """Write and return the diff of the two latest valid archives; empty if there are fewer."""
    valid_stats = parse_valid_stats(read_documents(spark, archive_dir))
    latest_releases = collect_release_ids(valid_stats)[-2:]
    if len(latest_releases) < 2:
        return release_diff(valid_stats, [])
    return publish_comparison(spark, *latest_releases, archive_dir, comparison_dir).diff


def read_stored_diffs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all diff CSVs in an output directory."""
    diffs = read_csv(spark, DIFF_CSV, OutputLayout(output_dir).comparisons)
    return diffs.select(*RELEASE_PAIR, *DIFF_CSV.columns)
