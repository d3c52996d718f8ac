"""Maintain a master table with one row per address across all releases."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.functions.release_ids import require_release_id
from doorplate.operators.spreading import transform_by_key
from doorplate.operators.timeline import collect_arrival_order
from doorplate.schemas import ADDRESS_ID, ADDRESS_STATE_COLUMNS
from doorplate.sources.filesystem import FileSystem
from doorplate.sources.tables import filter_releases
from doorplate.sources.versioned import SnapshotTable

_SCHEMA = """
    progressivo_accesso bigint, codice_comune string, progressivo_nazionale bigint, civico string,
    esponente string, coord_x_comune string, coord_y_comune string, first_release string,
    last_release string, releases_seen bigint, is_active boolean
"""

# Stored inside each table version, so it is always consistent with that version's data.
_MERGED_RELEASES = "_releases.json"


def get_master_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Return the master table in an output directory."""
    return SnapshotTable(spark, f"{output_dir}/master_addresses", _SCHEMA)


def merge_release(addresses: DataFrame, release_id: str, output_dir: str) -> None:
    """Upsert one release into the master table; a no-op if it is already merged.

    Each address keeps the values from its latest release, regardless of merge order. Addresses
    missing from the latest release are soft-deleted by setting ``is_active`` to false.
    """
    _merge(get_master_table(addresses.sparkSession, output_dir), addresses, release_id)


def merge_releases(addresses: DataFrame, output_dir: str) -> DataFrame:
    """Merge all releases in arrival order and return the master table."""
    table = get_master_table(addresses.sparkSession, output_dir)
    for release_id in collect_arrival_order(addresses):
        _merge(table, addresses, release_id)
    return table.read()


def _merge(table: SnapshotTable, addresses: DataFrame, release_id: str) -> None:
    fs = FileSystem(table.spark, table.root)
    current_dir = table.current_folder()
    merged_ids = (
        json.loads(fs.read_text(f"{current_dir}/{_MERGED_RELEASES}"))
        if current_dir
        else []
    )
    if require_release_id(release_id) in merged_ids:
        return
    merged_ids = sorted([*merged_ids, release_id])
    incoming = filter_releases(addresses, [release_id]).filter(
        F.col(ADDRESS_ID).isNotNull()
    )
    with table.new_version() as version_dir:
        _upsert(table.read(), incoming, newest_release=merged_ids[-1]).write.parquet(
            version_dir
        )
        fs.write_text(f"{version_dir}/{_MERGED_RELEASES}", json.dumps(merged_ids))


def _upsert(master: DataFrame, incoming: DataFrame, newest_release: str) -> DataFrame:
    """Select each id's first incoming row and merge it with the master row in one aggregation."""
    updates = incoming.select(
        ADDRESS_ID,
        *ADDRESS_STATE_COLUMNS,
        "row_ord",
        *(
            F.col("release_id").alias(name)
            for name in ("first_release", "last_release")
        ),
    )
    row_priority = F.struct("last_release", F.bitwise_not("row_ord"))
    release_count = F.zeroifnull(F.max("releases_seen")) + F.least(
        F.count("row_ord"), F.lit(1)
    )

    def merge_by_id(df: DataFrame) -> DataFrame:
        return df.groupBy(ADDRESS_ID).agg(
            F.max_by(F.struct(*ADDRESS_STATE_COLUMNS), row_priority).alias("state"),
            F.min("first_release").alias("first_release"),
            F.max("last_release").alias("last_release"),
            release_count.alias("releases_seen"),
        )

    return (
        transform_by_key(
            master.unionByName(updates, allowMissingColumns=True),
            [ADDRESS_ID],
            merge_by_id,
        )
        .select(ADDRESS_ID, "state.*", "first_release", "last_release", "releases_seen")
        .withColumn("is_active", F.col("last_release") == newest_release)
    )
