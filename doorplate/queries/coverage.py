"""Queries on georeferencing coverage by territory and its trend across releases."""

from pyspark.sql import DataFrame, SparkSession

from doorplate.operators import coverage, progress, ranking, segments
from doorplate.plans import extracts
from doorplate.sources.scratch import new_scratch_path
from doorplate.sources.tables import read_table, read_tables


def territory_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up coverage to province, region and national level."""
    return coverage.territory_rollup(
        *read_tables(spark, data_dir, "addresses", "registry")
    )


def province_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three municipalities per province by georeferenced address count."""
    return ranking.top_n_per_province(
        *read_tables(spark, data_dir, "addresses", "registry")
    )


def georef_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank municipalities by addresses missing coordinates, with the achievable coverage."""
    return coverage.geocoding_backlog(read_table(spark, data_dir, "addresses"))


def coverage_by_size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coverage across municipality size classes."""
    return coverage.by_size_class(read_table(spark, data_dir, "addresses"))


def street_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage at street level."""
    return coverage.coverage_by_street(
        *read_tables(spark, data_dir, "streets", "addresses")
    )


def municipality_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the national release comparison by municipality."""
    return progress.diff_municipality_counts(
        *read_tables(spark, data_dir, "streets", "addresses")
    )


def georef_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count municipality transitions between no, partial and full coverage."""
    return progress.count_status_transitions(read_table(spark, data_dir, "addresses"))


def top_georef_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's top ten municipalities by georeferenced addresses gained, and lost."""
    return progress.find_top_movers(read_table(spark, data_dir, "addresses"))


def georef_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each municipality's coverage began and reached 50% and 90%; count withdrawals."""
    return progress.compute_coverage_milestones(
        read_table(spark, data_dir, "addresses")
    )


def coverage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each municipality's coverage six months ahead from its trend."""
    return progress.forecast_coverage(read_table(spark, data_dir, "addresses"))


def georef_gain_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on earlier releases, predict gains in the latest one and write the evaluation results."""
    addresses = read_table(spark, data_dir, "addresses")
    return extracts.evaluate_gain_model(
        addresses, output_dir or new_scratch_path(spark, "gain-model")
    )


def municipality_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities into at most five segments by coverage history."""
    return segments.cluster_municipalities(read_table(spark, data_dir, "addresses"))
