"""Track coordinate gains and losses per address across releases that may arrive out of order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from doorplate.functions.coordinates import coords_nonblank
from doorplate.operators.ordering import deduplicate_by_id
from doorplate.schemas import ADDRESS_ID
from doorplate.sources.versioned import BatchTable, get_latest_rows
from doorplate.streaming.base import StreamingJob

_OBSERVATIONS_SCHEMA = (
    "release_id string, progressivo_accesso bigint, row_ord bigint, located boolean"
)
_CHANGES_SCHEMA = """
    progressivo_accesso bigint, gains int, losses int, last_change string, is_located boolean
"""


class GeorefChangesJob(StreamingJob):
    """Tracks how often each address gained and lost its coordinates. Input: addresses.

    Releases can arrive out of order, so the job stores its observations in ``sightings``: one
    fixed-size row per address, release and batch, sorted by address. Each batch reads only the
    observations in its id ranges and appends results for its own ids. Reads return the latest
    result for each id.
    """

    @property
    def sightings(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/sightings", _OBSERVATIONS_SCHEMA, key=ADDRESS_ID
        )

    @property
    def _changes(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/changes", _CHANGES_SCHEMA)

    def writer(self, addresses: DataFrame) -> DataStreamWriter:
        has_coords = coords_nonblank().alias("located")
        observations = addresses.select("release_id", ADDRESS_ID, "row_ord", has_coords)
        return observations.writeStream.foreachBatch(self._store)

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        self.sightings.append(
            deduplicate_by_id(batch, ADDRESS_ID, ["row_ord", "located"]), batch_id
        )
        new_rows = self.sightings.read().filter(F.col("batch_id") == batch_id)
        history = new_rows.unionByName(self.sightings.earlier_rows(new_rows, batch_id))
        self._changes.append(_changes(history, batch_id), batch_id)

    def result(self) -> DataFrame:
        latest = get_latest_rows(self._changes.read(), [ADDRESS_ID], "batch_id")
        return latest.filter(F.col("gains") + F.col("losses") > 0)


def _changes(observations: DataFrame, batch_id: int) -> DataFrame:
    """Count gains and losses for the batch's ids, skipping ids whose ``located`` flag never varies.

    If a correction cancels all of an id's gains and losses, the id is emitted with zero counts.
    """
    address_window = Window.partitionBy(ADDRESS_ID).orderBy("release_id", "row_ord")
    has_coords = F.col("located")
    release_status = F.col("counted")
    is_first_in_release = (
        ~F.lag("release_id").over(address_window).eqNullSafe(F.col("release_id"))
    )
    preceding_window = address_window.rowsBetween(Window.unboundedPreceding, -1)
    status_changed = F.col("turned")
    return (
        observations.withColumn("counted", F.when(is_first_in_release, has_coords))
        .withColumn(
            "turned",
            release_status
            != F.last(release_status, ignorenulls=True).over(preceding_window),
        )
        .groupBy(ADDRESS_ID)
        .agg(
            F.count_if(status_changed & has_coords).cast("int").alias("gains"),
            F.count_if(status_changed & ~has_coords).cast("int").alias("losses"),
            F.max(F.when(status_changed, F.col("release_id"))).alias("last_change"),
            F.max_by(
                has_coords, F.when(release_status.isNotNull(), F.col("release_id"))
            ).alias("is_located"),
            (
                (F.max("batch_id") == batch_id)
                & (F.min(has_coords) != F.max(has_coords))
            ).alias("is_due"),
        )
        .filter("is_due")
        .drop("is_due")
    )
