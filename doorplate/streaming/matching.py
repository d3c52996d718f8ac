"""Streaming jobs that deduplicate or join incoming rows against all earlier rows of their release.

Without a watermark, Spark's built-in deduplication and stream-stream join would keep every address
in the state store indefinitely and send all rows of a hot key to one task. These jobs store history
in Parquet instead, partitioned by release and sorted by id. Each micro-batch reads only the
releases and id ranges it touches, and uses the same skew-resistant operators as the batch jobs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from doorplate.functions.fingerprints import FINGERPRINT, fingerprint
from doorplate.operators.joins import join_skewed_many_to_many
from doorplate.operators.report import count_addresses, drop_null_keys
from doorplate.operators.timeline import collect_release_ids
from doorplate.schemas import (
    ADDRESS_CONTENT_COLUMNS,
    ADDRESS_ID,
    MUNICIPALITY_KEY,
    STREET_ID,
)
from doorplate.sources.tables import filter_releases
from doorplate.sources.versioned import BatchTable
from doorplate.streaming.base import StreamingJob

_DISTINCT_ADDRESSES_SCHEMA = """
    release_id string, codice_comune string, codice_istat string, progressivo_nazionale bigint,
    odonimo string, localita string, progressivo_accesso bigint, civico string, esponente string,
    coord_x_comune string, coord_y_comune string, fingerprint_high bigint, fingerprint_low bigint
"""
_ARRIVALS_SCHEMA = """
    row_ord bigint, progressivo_nazionale bigint, codice_comune string, loaded_at timestamp,
    odonimo string, side string, release_id string
"""
_PAIRS_SCHEMA = """
    address_row_ord bigint, street_row_ord bigint, release_id string, odonimo string,
    same_municipality boolean
"""

_JOIN_WINDOW_MICROSECONDS = 24 * 3600 * 10**6


class AddressDeduplicationJob(StreamingJob):
    """Deduplicates address rows across batches, appending each distinct row once. Input: addresses."""

    @property
    def rows(self) -> BatchTable:
        path = f"{self.folder}/distinct_addresses"
        return BatchTable(
            self.spark, path, _DISTINCT_ADDRESSES_SCHEMA, ("release_id",), ADDRESS_ID
        )

    def writer(self, addresses: DataFrame) -> DataStreamWriter:
        content = addresses.select("release_id", *ADDRESS_CONTENT_COLUMNS)
        return content.writeStream.foreachBatch(self._store)

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        new_rows = batch.distinct().withColumns(fingerprint(batch.columns))
        if batch_id > 0:
            existing = filter_releases(
                self.rows.earlier_rows(batch, batch_id), collect_release_ids(batch)
            )
            new_rows = new_rows.join(existing, list(FINGERPRINT), "anti")
        self.rows.append(new_rows, batch_id)

    def result(self) -> DataFrame:
        """Count distinct rows, in total and with coordinates, per release and municipality."""
        counts = count_addresses(drop_null_keys(self.rows.read()))
        return counts.toDF(*MUNICIPALITY_KEY, "distinct_civici", "distinct_con_coord")


class AddressStreetJoinJob(StreamingJob):
    """Joins addresses to streets on release and street id when loaded within 24 hours of each other.

    Inputs: addresses, streets. Each pair is appended by the batch in which its second row arrives.
    """

    @property
    def _arrivals(self) -> BatchTable:
        path = f"{self.folder}/arrivals"
        return BatchTable(
            self.spark, path, _ARRIVALS_SCHEMA, ("side", "release_id"), STREET_ID
        )

    @property
    def _pairs(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/pairs", _PAIRS_SCHEMA, ("release_id",)
        )

    def writer(self, addresses: DataFrame, streets: DataFrame) -> DataStreamWriter:
        common_columns = ["row_ord", *MUNICIPALITY_KEY, STREET_ID, "loaded_at"]
        combined = streets.select(
            *common_columns, "odonimo", F.lit("street").alias("side")
        ).unionByName(
            addresses.select(*common_columns, F.lit("address").alias("side")),
            allowMissingColumns=True,
        )
        return combined.filter(F.col(STREET_ID).isNotNull()).writeStream.foreachBatch(
            self._store
        )

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        self._arrivals.append(batch, batch_id)
        new_rows = self._arrivals.read().filter(F.col("batch_id") == batch_id)
        is_street = F.col("side") == "street"
        addresses = new_rows.filter(~is_street)
        streets = new_rows.filter(is_street)

        def read_history(probe_rows: DataFrame) -> DataFrame:
            history = self._arrivals.earlier_rows(probe_rows, batch_id)
            return filter_releases(history, collect_release_ids(probe_rows))

        if batch_id == 0:
            pairs = _join_within_window(addresses, streets)
        else:
            pairs = _join_within_window(
                addresses, streets.union(read_history(addresses).filter(is_street))
            )
            pairs = pairs.union(
                _join_within_window(read_history(streets).filter(~is_street), streets)
            )
        self._pairs.append(pairs, batch_id)

    def result(self) -> DataFrame:
        return self._pairs.read().drop("batch_id")


def _join_within_window(addresses: DataFrame, streets: DataFrame) -> DataFrame:
    """Range join on id, release and day bucket, replicating street rows to both adjacent days."""
    join_keys = [STREET_ID, "release_id"]
    day_bucket = F.floor(F.unix_micros("loaded_at") / _JOIN_WINDOW_MICROSECONDS)
    value_columns = ("row_ord", "codice_comune", "loaded_at", "odonimo")
    left = addresses.select(*join_keys, day_bucket.alias("day"), *value_columns[:-1])
    right = streets.select(
        *join_keys,
        F.explode(F.sequence(day_bucket - 1, day_bucket + 1)).alias("day"),
        *(F.col(name).alias(f"street_{name}") for name in value_columns),
    )
    time_diff_micros = F.abs(
        F.unix_micros("loaded_at") - F.unix_micros("street_loaded_at")
    )
    same_municipality = F.col("codice_comune") == F.col("street_codice_comune")
    return (
        join_skewed_many_to_many(
            left, right, [*join_keys, "day"], ("row_ord", "street_row_ord")
        )
        .filter(time_diff_micros <= _JOIN_WINDOW_MICROSECONDS)
        .select(
            F.col("row_ord").alias("address_row_ord"),
            "street_row_ord",
            "release_id",
            F.col("street_odonimo").alias("odonimo"),
            same_municipality.eqNullSafe(True).alias("same_municipality"),
        )
    )
