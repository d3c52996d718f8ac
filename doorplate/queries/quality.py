"""Data quality: invalid codes, referential integrity, duplicates, typos and delivery anomalies."""

from pyspark.sql import DataFrame, SparkSession

from doorplate.operators import progress, quality, registry, street_entities, typos
from doorplate.plans import extracts
from doorplate.schemas import ADDRESS_ID, COORDINATE_COLUMNS
from doorplate.sources.scratch import new_scratch_path
from doorplate.sources.tables import read_table, read_tables


def registry_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the registry for missing, duplicate, differently padded and unused statistical codes."""
    return registry.audit_registry_matches(
        *read_tables(spark, data_dir, "addresses", "registry")
    )


def stat_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipalities whose rows have conflicting statistical codes."""
    return quality.find_stat_code_conflicts(
        *read_tables(spark, data_dir, "streets", "addresses")
    )


def repair_municipality_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the municipality of addresses whose code is missing or malformed."""
    return quality.repair_municipality_codes(
        *read_tables(spark, data_dir, "addresses", "streets")
    )


def delivery_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect releases in which a municipality's address data is missing, truncated or inflated."""
    return progress.detect_delivery_anomalies(read_table(spark, data_dir, "addresses"))


def address_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each release's string columns to detect export errors and data drift."""
    return quality.profile_columns(read_table(spark, data_dir, "addresses"))


def deduplicate_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one row per release and address ID; write the duplicates separately."""
    addresses = read_table(spark, data_dir, "addresses")
    output_dir = output_dir or new_scratch_path(spark, "deduplicated")
    deduplicated = extracts.deduplicate_addresses(addresses, output_dir)
    return deduplicated.select(
        "row_ord",
        "release_id",
        ADDRESS_ID,
        "codice_comune",
        *COORDINATE_COLUMNS,
        "copies",
        "conflicting"
    )


def publish_clean_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release_id: str | None = None,
) -> DataFrame:
    """Write one row per address with a valid code and its best coordinates; quarantine the rest."""
    tables = read_tables(spark, data_dir, "addresses", "streets")
    output_dir = output_dir or new_scratch_path(spark, "clean")
    return extracts.publish_clean_release(*tables, output_dir, release_id).select(
        "row_ord",
        "release_id",
        ADDRESS_ID,
        "codice_comune",
        "position_source",
        "lon",
        "lat",
    )


def address_street_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that are inconsistent with the street dump of the same release."""
    return quality.check_street_integrity(
        *read_tables(spark, data_dir, "addresses", "streets")
    )


def duplicate_house_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find house numbers registered under multiple address IDs within a release."""
    return quality.find_duplicate_house_numbers(
        read_table(spark, data_dir, "addresses")
    )


def similar_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find street names within a municipality that differ by a single edit."""
    return typos.find_similar_street_names(read_table(spark, data_dir, "streets"))


def resolve_street_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match records that refer to the same street despite spelling variations."""
    tables = read_tables(spark, data_dir, "streets", "addresses")
    return street_entities.resolve_street_entities(*tables)
