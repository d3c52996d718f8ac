"""Jobs that each publish one kind of output, for one or all releases in a single scan."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from doorplate.functions.release_ids import require_release_id
from doorplate.operators.documents import (
    with_provenance,
    serialize_stats,
    parse_valid_stats,
)
from doorplate.operators.ranking import georef_ranking, ranking_order
from doorplate.operators.report import (
    drop_null_keys,
    fill_defaults,
    count_by_municipality,
    report_order,
)
from doorplate.operators.summary import release_stats
from doorplate.operators.timeline import collect_release_ids
from doorplate.plans.layout import OutputLayout
from doorplate.sources.archives import read_documents, write_documents
from doorplate.sources.csv_output import (
    RANKING_CSV,
    REPORT_CSV,
    read_csv,
    stage_csv,
    write_csv,
)
from doorplate.sources.filesystem import FileSystem
from doorplate.sources.scratch import materialize
from doorplate.sources.tables import literal_table, filter_releases


def count_releases(
    streets: DataFrame, addresses: DataFrame, releases: Sequence[str] | None = None
) -> DataFrame:
    """Materialize municipality counts for the given releases (default: all) for downstream reuse.

    Every requested release appears in the result, even if it has no rows in either table.
    """
    if releases is None:
        return materialize(count_by_municipality(streets, addresses))
    release_rows = [(require_release_id(release),) for release in releases]
    placeholders = literal_table(
        streets.sparkSession, release_rows, "release_id string"
    )
    counts = count_by_municipality(
        *(filter_releases(df, releases) for df in (streets, addresses))
    )
    return materialize(
        fill_defaults(counts.unionByName(placeholders, allowMissingColumns=True))
    )


def publish_reports(counts: DataFrame, output_dir: str) -> DataFrame:
    """Write one report CSV per release in ``counts`` and return the report rows."""
    report = drop_null_keys(counts)
    filenames = [REPORT_CSV.name(release) for release in collect_release_ids(counts)]
    write_csv(
        report, REPORT_CSV, report_order(), filenames, OutputLayout(output_dir).reports
    )
    return report


def save_report(counts: DataFrame, release_id: str, path: str) -> None:
    """Write one release's report to a CSV file at ``path``."""
    fs = FileSystem(counts.sparkSession, path)
    filename = REPORT_CSV.name(release_id)
    report = drop_null_keys(filter_releases(counts, [release_id]))
    path = fs.qualified(path)
    with fs.staging(path.rpartition("/")[0]) as staging:
        fs.publish(
            stage_csv(report, REPORT_CSV, report_order(), [filename], staging)[
                filename
            ],
            path,
        )


def read_published_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all report CSVs in an output directory."""
    reports = read_csv(spark, REPORT_CSV, OutputLayout(output_dir).reports)
    return reports.fillna("", ["codice_comune", "codice_istat"])


def publish_archives(
    counts: DataFrame,
    output_dir: str,
    processed_at: datetime | None = None,
    chunk_size: int | None = None,
) -> DataFrame:
    """Archive the statistics of each release in ``counts``, then read them back and return them."""
    archive_dir = OutputLayout(output_dir).archives
    stats = with_provenance(release_stats(counts), processed_at, chunk_size)
    written_releases = write_documents(serialize_stats(stats), archive_dir)
    archived = parse_valid_stats(
        read_documents(counts.sparkSession, archive_dir, written_releases)
    )
    return archived.select(*stats.drop("chunk_size_usato").columns)


def publish_rankings(
    addresses: DataFrame,
    registry: DataFrame,
    output_dir: str,
    releases: Sequence[str] | None = None,
) -> DataFrame:
    """Write one ranking CSV per given release (default: all) and return the ranking rows."""
    releases = collect_release_ids(addresses) if releases is None else releases
    filenames = [RANKING_CSV.name(require_release_id(release)) for release in releases]
    ranking = materialize(
        georef_ranking(filter_releases(addresses, releases), registry)
    )
    write_csv(
        ranking,
        RANKING_CSV,
        ranking_order(),
        filenames,
        OutputLayout(output_dir).reports,
    )
    return ranking
