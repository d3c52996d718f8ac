"""Change tracking for individual addresses, streets and municipalities across releases."""

from pyspark.sql import DataFrame, SparkSession

from doorplate.functions.release_ids import require_release_id
from doorplate.operators import history, identity
from doorplate.plans import extracts, master
from doorplate.sources.scratch import new_scratch_path
from doorplate.sources.tables import read_table


def address_release_diff(
    spark: SparkSession, data_dir: str, old: str | None = None, new: str | None = None
) -> DataFrame:
    """Return addresses added, removed or changed between consecutive releases or a given pair."""
    release_pair = (
        [require_release_id(release or "") for release in (old, new)]
        if old or new
        else None
    )
    return history.address_changes(
        read_table(spark, data_dir, "addresses"), release_pair
    )


def street_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streets added, removed, moved, renamed or respelled between consecutive releases."""
    return history.street_changes(read_table(spark, data_dir, "streets"))


def address_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table from the snapshots, with a validity interval per address version."""
    addresses = read_table(spark, data_dir, "addresses")
    return extracts.store_version_history(
        addresses, output_dir or new_scratch_path(spark, "history")
    )


def merge_current_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each release into a stored address master table, in arrival order."""
    addresses = read_table(spark, data_dir, "addresses")
    return master.merge_releases(
        addresses, output_dir or new_scratch_path(spark, "master")
    )


def refresh_changed_municipalities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh extracts, writing only municipalities whose addresses changed."""
    addresses = read_table(spark, data_dir, "addresses")
    return extracts.refresh_municipalities(
        addresses, output_dir or new_scratch_path(spark, "refresh")
    )


def recover_lost_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known coordinates of addresses that no longer have any."""
    return history.recover_coordinates(read_table(spark, data_dir, "addresses"))


def coordinate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that moved by more than ten metres between consecutive releases."""
    return history.coordinate_shifts(read_table(spark, data_dir, "addresses"))


def georef_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coordinate retention for the cohort of addresses first georeferenced in each release."""
    return history.georef_cohorts(read_table(spark, data_dir, "addresses"))


def municipality_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve retired municipality codes to their current code through successive mergers."""
    return identity.municipality_lineage(read_table(spark, data_dir, "streets"))


def address_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each address a stable identifier across reissued IDs and renumberings."""
    return identity.address_identity_groups(read_table(spark, data_dir, "addresses"))
