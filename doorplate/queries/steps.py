"""Intermediate results of each step of the release job, for tracing a metric back to its source."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.functions import coordinates, release_ids, text
from doorplate.operators import (
    comparison,
    documents,
    ranking,
    report,
    summary,
    timeline,
)
from doorplate.plans import publish
from doorplate.schemas import (
    COORDINATE_COLUMNS,
    DISTRIBUTION_STATS,
    METRICS,
    MUNICIPALITY_KEY,
)
from doorplate.sources.delivery import DUMP_KINDS
from doorplate.sources.scratch import materialize, new_scratch_path
from doorplate.sources.tables import (
    read_stored,
    read_table,
    read_tables,
    write_releases,
)


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.count_by_municipality(
        *read_tables(spark, data_dir, "streets", "addresses")
    )


def _select_distribution(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    stat_columns = [
        F.col(f"{prefix}_{name}").alias(name) for name in DISTRIBUTION_STATS
    ]
    return summary.release_stats(_counts(spark, data_dir)).select(
        "release_id", *stat_columns
    )


def parquet_scan(
    spark: SparkSession, data_dir: str, release_id: str | None = None
) -> DataFrame:
    """Read the address columns used by the release job, optionally filtered to one release."""
    addresses = read_table(spark, data_dir, "addresses")
    addresses = (
        addresses.filter(F.col("release_id") == release_id) if release_id else addresses
    )
    return addresses.select(
        "row_ord", *MUNICIPALITY_KEY, "codice_istat", *COORDINATE_COLUMNS
    )


def parquet_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the streets as uncompressed Parquet partitioned by release, and read them back."""
    streets = read_table(spark, data_dir, "streets")
    table_dir = f"{output_dir or new_scratch_path(spark, 'tables')}/streets"
    write_releases(
        streets,
        table_dir,
        timeline.collect_release_ids(streets),
        compression="uncompressed",
    )
    return read_stored(spark, table_dir, streets.schema.toDDL())


def normalize_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize coordinates as the ranking does: trim them and replace nulls with empty strings."""
    trimmed = [text.normalize_blank(name).alias(name) for name in COORDINATE_COLUMNS]
    return read_table(spark, data_dir, "addresses").select("row_ord", *trimmed)


def coords_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that the report counts as having coordinates."""
    return parquet_scan(spark, data_dir).filter(coordinates.coords_present())


def coords_nonblank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that the ranking counts as georeferenced."""
    return parquet_scan(spark, data_dir).filter(coordinates.coords_nonblank())


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop addresses with a null municipality code, which the report excludes."""
    return report.drop_null_keys(parquet_scan(spark, data_dir))


def street_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count street rows per release and municipality."""
    streets = report.drop_null_keys(read_table(spark, data_dir, "streets"))
    return report.count_streets(streets).drop("codice_istat")


def first_stat_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistical code from each municipality's first street row, even if it is null."""
    streets = report.drop_null_keys(read_table(spark, data_dir, "streets"))
    return report.count_streets(streets).drop("num_strade")


def address_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count address rows per release and municipality."""
    return report.count_addresses(drop_null_keys(spark, data_dir)).drop(
        "num_civici_con_coord"
    )


def coord_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count address rows with coordinates per release and municipality."""
    return report.count_addresses(drop_null_keys(spark, data_dir)).drop("num_civici")


def attach_stat_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer-join street and address counts with the streets' statistical code, leaving nulls."""
    tables = read_tables(spark, data_dir, "streets", "addresses")
    streets, addresses = map(report.drop_null_keys, tables)
    return report.merge_counts(
        report.count_streets(streets), report.count_addresses(addresses)
    )


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer-join street and address counts, leaving nulls where either side has no match."""
    return attach_stat_code(spark, data_dir).drop("codice_istat")


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows with null counts and codes replaced by their defaults."""
    return report.fill_defaults(attach_stat_code(spark, data_dir))


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the report rows of all releases into their published order."""
    return fill_defaults(spark, data_dir).orderBy("release_id", *report.report_order())


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each release's report as CSV, and read the files back."""
    output_dir = output_dir or new_scratch_path(spark, "reports")
    counts = publish.count_releases(
        *read_tables(spark, data_dir, "streets", "addresses")
    )
    publish.publish_reports(counts, output_dir)
    return publish.read_published_reports(spark, output_dir)


def release_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count address rows per release, including those without a municipality code."""
    addresses = read_table(spark, data_dir, "addresses")
    return addresses.groupBy("release_id").agg(F.count("*").alias("address_rows"))


def release_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five national totals for each release."""
    return summary.compute_release_totals(_counts(spark, data_dir))


def georef_municipality_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each release's municipalities that have at least one address with coordinates."""
    return release_totals(spark, data_dir).select(
        "release_id", "comuni_con_civici_georef"
    )


def positive_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the positive street and address counts used to compute the two distributions."""
    counts = [
        summary.positive_count(name).alias(name)
        for name in ("num_strade", "num_civici")
    ]
    return (
        _counts(spark, data_dir)
        .unpivot(list(MUNICIPALITY_KEY), counts, "measure", "size")
        .dropna()
    )


def street_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, minimum and maximum number of streets per municipality."""
    return _select_distribution(spark, data_dir, "strade")


def address_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, minimum and maximum number of addresses per municipality."""
    return _select_distribution(spark, data_dir, "civici")


def cast_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics in the archive's types: integer counts, double means and medians."""
    return summary.release_stats(_counts(spark, data_dir))


def stamp_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the processing timestamp and input file names to the statistics."""
    return documents.with_provenance(cast_outputs(spark, data_dir))


def stats_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file name and serialized JSON of each release's archive."""
    return documents.serialize_stats(stamp_provenance(spark, data_dir))


def stats_archive_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive each release's statistics, and read the totals back from the files."""
    output_dir = output_dir or new_scratch_path(spark, "archives")
    archived_stats = publish.publish_archives(_counts(spark, data_dir), output_dir)
    return archived_stats.select("release_id", *METRICS)


def georef_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count georeferenced addresses by release, municipality and statistical code; keep null keys."""
    addresses = read_table(spark, data_dir, "addresses")
    return ranking.count_georeferenced(addresses, "codice_comune", "codice_istat")


def join_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the georeferenced counts to every matching registry row."""
    registry = read_table(spark, data_dir, "registry")
    return ranking.join_registry(georef_counts(spark, data_dir), registry)


def ranking_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ranking columns under their published names."""
    return ranking.ranking_columns(join_registry(spark, data_dir))


def sort_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the ranking rows of all releases into their published order."""
    return ranking_columns(spark, data_dir).orderBy(
        "release_id", *ranking.ranking_order()
    )


def release_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per delivered file and parse the release ID from its name (null if no match)."""
    release = F.coalesce(
        *(release_ids.release_from_filename(kind.file) for kind in DUMP_KINDS)
    )
    lines_by_file = read_table(spark, data_dir, "dump_lines").groupBy("file_name")
    return lines_by_file.agg(F.count("*").alias("lines")).withColumn(
        "release_id", release
    )


def stats_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the statistics from the JSON documents of both archived and loaded releases."""
    json_docs = read_table(spark, data_dir, "stats_archives").union(
        stats_document(spark, data_dir)
    )
    return documents.parse_stats(json_docs).drop("data_elaborazione")


def unpivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each loaded release's totals to one row per metric."""
    return comparison.unpivot_metrics(release_totals(spark, data_dir))


def pair_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each loaded release's totals with those of the previous release."""
    metrics = materialize(unpivot_metrics(spark, data_dir))
    return comparison.pair_releases(
        metrics, list(pairwise(timeline.collect_release_ids(metrics)))
    )


def metric_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed delta of each total between consecutive loaded releases."""
    diffs = comparison.consecutive_diffs(release_totals(spark, data_dir))
    return diffs.dropna(subset="old_release")
