"""Jobs that write derived address tables for downstream consumers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.functions.release_ids import require_release_id
from doorplate.operators.cleaning import clean_addresses
from doorplate.operators.estimates import distinct_ids, id_sketches
from doorplate.operators.gain_model import predict_gains, evaluate_predictions
from doorplate.operators.history import (
    address_points,
    changed_municipalities,
    version_history,
)
from doorplate.operators.joins import join_lookup
from doorplate.operators.quality import flag_duplicates
from doorplate.operators.registry import get_current_provinces
from doorplate.operators.timeline import collect_release_ids
from doorplate.schemas import MUNICIPALITY_KEY
from doorplate.sources.filesystem import FileSystem
from doorplate.sources.scratch import materialize
from doorplate.sources.tables import (
    filter_releases,
    publish_releases,
    read_stored,
    unsorted_writes,
    write_releases,
)
from doorplate.sources.versioned import SnapshotTable

UNKNOWN_PROVINCE = "unknown"

_POINTS_SCHEMA = """
    release_id string, provincia string, progressivo_accesso bigint, codice_istat string,
    odonimo string, civico string, esponente string, lon double, lat double
"""


def _read_back(df: DataFrame, root: str) -> DataFrame:
    """Read the table at ``root`` using the schema of ``df``, with all fields nullable."""
    return read_stored(df.sparkSession, root, df.schema.toNullable().toDDL())


def _split_and_store(
    df: DataFrame,
    condition: Column,
    output_dir: str,
    tables: tuple[str, str],
    releases: list[str],
) -> DataFrame:
    """Write matching rows to the first table and the rest to the second; return the matches."""
    spark = df.sparkSession
    target = F.when(condition, tables[0]).otherwise(tables[1])
    with FileSystem(spark, output_dir).staging(output_dir) as staging:
        writer = df.withColumn("table", target).write.partitionBy("table", "release_id")
        with unsorted_writes(spark, len(tables) * len(releases)):
            writer.parquet(staging)
        for name in tables:
            publish_releases(
                spark, f"{staging}/table={name}", f"{output_dir}/{name}", releases
            )
    return filter_releases(_read_back(df, f"{output_dir}/{tables[0]}"), releases)


def deduplicate_addresses(addresses: DataFrame, output_dir: str) -> DataFrame:
    """Write one row per release and address id to ``kept_addresses`` and return those rows.

    Duplicates go to ``dropped_addresses``, where ``kept_row_ord`` references the retained row.
    Both tables are written in a single pass.
    """
    tables = ("kept_addresses", "dropped_addresses")
    is_kept = F.col("row_ord") == F.col("kept_row_ord")
    flagged = flag_duplicates(addresses)
    return _split_and_store(
        flagged, is_kept, output_dir, tables, collect_release_ids(addresses)
    )


def publish_clean_release(
    addresses: DataFrame,
    streets: DataFrame,
    output_dir: str,
    release_id: str | None = None,
) -> DataFrame:
    """Write the valid rows of one or all releases to ``clean_addresses`` and return them.

    Invalid rows go to ``quarantined_addresses`` with a ``reason``. Both tables are written in a
    single pass, overwriting the partitions of these releases.
    """
    releases = (
        [require_release_id(release_id)]
        if release_id
        else collect_release_ids(addresses)
    )
    tables = ("clean_addresses", "quarantined_addresses")
    validated = clean_addresses(addresses, streets, releases)
    return _split_and_store(
        validated, F.col("reason").isNull(), output_dir, tables, releases
    )


def store_version_history(addresses: DataFrame, output_dir: str) -> DataFrame:
    """Write the validity intervals of all addresses to ``address_history`` and return them."""
    history = version_history(addresses)
    schema = history.schema.toNullable().toDDL()
    table = SnapshotTable(
        addresses.sparkSession, f"{output_dir}/address_history", schema
    )
    table.replace(history)
    return table.read()


def refresh_municipalities(addresses: DataFrame, output_dir: str) -> DataFrame:
    """Write each release's incremental updates for per-municipality extracts; return the changes.

    ``refreshed_addresses`` gets all rows of the municipalities to create or replace, and
    ``deleted_municipalities`` gets the codes to delete.
    """
    changes = materialize(changed_municipalities(addresses))
    releases = collect_release_ids(addresses)[1:]
    actions = changes.withColumnRenamed("new_release", "release_id")
    is_delete = F.col("refresh") == "delete"
    upserts = join_lookup(
        addresses,
        actions.filter(~is_delete).select(*MUNICIPALITY_KEY),
        MUNICIPALITY_KEY,
        "semi",
    )
    write_releases(
        filter_releases(upserts, releases),
        f"{output_dir}/refreshed_addresses",
        releases,
    )
    deleted_keys = actions.filter(is_delete).select(*MUNICIPALITY_KEY)
    write_releases(deleted_keys, f"{output_dir}/deleted_municipalities", releases)
    return changes


def export_address_points(
    addresses: DataFrame, registry: DataFrame, output_dir: str
) -> DataFrame:
    """Write valid points to ``address_points``, partitioned by release and province; return them.

    Only the releases in ``addresses`` are overwritten. The rebalance hint produces one file for a
    small province and splits a large one across several tasks.
    """
    points = address_points(addresses, "codice_istat", "odonimo", "civico", "esponente")
    provinces = get_current_provinces(registry)
    enriched = (
        join_lookup(
            points, provinces, ["codice_istat"], "left", spread_by=points.columns
        )
        .fillna(UNKNOWN_PROVINCE, "provincia")
        .hint("rebalance", "release_id", "provincia")
    )
    releases = collect_release_ids(addresses)
    write_releases(
        enriched, f"{output_dir}/address_points", releases, subfolders=["provincia"]
    )
    return filter_releases(
        read_exported_points(addresses.sparkSession, output_dir), releases
    )


def read_exported_points(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all exported points, with the release and province partition columns as strings."""
    # An empty string cannot be stored as a partition value, so it reads back as null.
    return read_stored(spark, f"{output_dir}/address_points", _POINTS_SCHEMA).fillna(
        "", "provincia"
    )


def estimate_distinct_addresses(addresses: DataFrame, output_dir: str) -> DataFrame:
    """Estimate per-release and cumulative distinct address ids from the ``id_sketches`` table.

    ``addresses`` must be a file scan, as each sketch tracks its source files. Only releases whose
    files have changed are recomputed. A release removed from the table keeps its sketch.
    """
    root = f"{output_dir}/id_sketches"
    modified_at = F.unix_millis("_metadata.file_modification_time")
    file_hash = F.xxhash64("_metadata.file_path", "_metadata.file_size", modified_at)

    def build_sketches(df: DataFrame) -> DataFrame:
        return id_sketches(df, F.collect_set(file_hash).alias("files"))

    manifest = (
        _read_back(build_sketches(addresses), root)
        .select("release_id", "files")
        .collect()
    )
    if manifest:
        current_hashes = {
            row[0] for row in addresses.select(file_hash).distinct().collect()
        }
        new_hashes = current_hashes.difference(*(row.files for row in manifest))
        stale_releases = [
            row.release_id
            for row in manifest
            if not current_hashes.issuperset(row.files)
        ]
        addresses = filter_releases(
            addresses,
            stale_releases
            + collect_release_ids(addresses.filter(file_hash.isin(new_hashes))),
        )
    sketches = materialize(build_sketches(addresses))
    write_releases(sketches, root, collect_release_ids(sketches))
    return distinct_ids(_read_back(sketches, root))


def evaluate_gain_model(addresses: DataFrame, output_dir: str) -> DataFrame:
    """Predict the latest release's gains and write JSON metrics to ``gain_model_quality``."""
    predictions = predict_gains(addresses)
    fs = FileSystem(addresses.sparkSession, output_dir)
    with fs.staging(output_dir) as staging:
        evaluate_predictions(predictions).write.json(staging, ignoreNullFields=False)
        fs.publish(staging, f"{output_dir}/gain_model_quality")
    return predictions
