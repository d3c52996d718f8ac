"""Release-level queries: delivery and archive status, and trends in the archived statistics."""

from pyspark.sql import DataFrame, SparkSession

from doorplate.functions.release_ids import ARCHIVE_FILE
from doorplate.operators import catalog, comparison, dumps
from doorplate.operators.documents import parse_valid_stats
from doorplate.sources.tables import read_table, read_tables


def validate_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered files' names, required columns, pairing and lines before ingestion."""
    return dumps.validate_dumps(
        *read_tables(spark, data_dir, "dump_files", "dump_lines")
    )


def release_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List known releases with their delivery, load and archive status. Input tables are optional."""
    table_names = ("stats_archives", "dump_files", "streets", "addresses")
    tables = [
        read_table(spark, data_dir, name, missing_ok=True) for name in table_names
    ]
    return catalog.release_catalog(*tables)


def previous_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived release's predecessor and the latest release other than itself."""
    archives = read_table(spark, data_dir, "stats_archives")
    return catalog.previous_releases(catalog.list_releases(archives, ARCHIVE_FILE))


def release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deltas and growth rates of the national totals between consecutive archives."""
    return comparison.release_history(
        parse_valid_stats(read_table(spark, data_dir, "stats_archives"))
    )


def mean_comparison(
    spark: SparkSession, data_dir: str, old_and_new: tuple[str, str] | None = None
) -> DataFrame:
    """Compare mean streets and addresses per municipality in consecutive archives or a given pair."""
    stats = parse_valid_stats(read_table(spark, data_dir, "stats_archives"))
    return comparison.mean_comparison(stats, [old_and_new] if old_and_new else None)
