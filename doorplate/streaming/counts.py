"""Streaming aggregations: municipality report, national totals, ranking and hourly load metrics.

Rows are pre-aggregated map-side, and the state store has one entry per release and
municipality, or per release and hour. State size does not grow with the number of addresses.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from doorplate.functions.coordinates import coords_present
from doorplate.operators.comparison import consecutive_diffs
from doorplate.operators.ranking import count_georeferenced, top_n_national
from doorplate.operators.report import drop_null_keys, fill_defaults
from doorplate.operators.summary import compute_release_totals
from doorplate.schemas import METRICS, MUNICIPALITY_KEY
from doorplate.sources.scratch import materialize
from doorplate.sources.versioned import BatchTable, SnapshotTable, get_latest_rows
from doorplate.streaming.base import StreamingJob

_REPORT_SCHEMA = """
    release_id string, codice_comune string, num_strade bigint, num_civici bigint,
    num_civici_con_coord bigint, codice_istat string
"""
_TOTALS_SCHEMA = ", ".join(
    ["release_id string", *(f"{metric} bigint" for metric in METRICS)]
)
_COMPARISONS_SCHEMA = """
    old_release string, new_release string, metrica string, vecchia bigint, nuova bigint,
    delta bigint
"""
_RANKING_SCHEMA = """
    release_id string, place int, codice_istat string, comune string, civici_georeferenziati bigint
"""
_HOURLY_LOADS_SCHEMA = """
    release_id string, window_start timestamp, address_rows bigint, uncoded_rows bigint,
    located_rows bigint, municipalities bigint
"""


def _running_counts(streets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Union both streams and count rows per release and municipality in a single aggregation."""
    combined = streets.select(*MUNICIPALITY_KEY, "codice_istat", "row_ord").unionByName(
        addresses.select(*MUNICIPALITY_KEY, coords_present().alias("located")),
        allowMissingColumns=True,
    )
    return fill_defaults(
        combined.groupBy("codice_comune", "release_id").agg(
            F.count("row_ord").alias("num_strade"),
            F.count("located").alias("num_civici"),
            F.count_if("located").alias("num_civici_con_coord"),
            F.min_by("codice_istat", "row_ord").alias("codice_istat"),
        )
    )


class ReportJob(StreamingJob):
    """Upserts the changed rows of the municipality report. Inputs: streets, addresses."""

    @cached_property
    def _report(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.folder}/report", _REPORT_SCHEMA)

    def writer(self, streets: DataFrame, addresses: DataFrame) -> DataStreamWriter:
        counts = _running_counts(drop_null_keys(streets), drop_null_keys(addresses))
        return counts.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, updates: DataFrame, _batch_id: int) -> None:
        self._report.upsert(updates, MUNICIPALITY_KEY)

    def result(self) -> DataFrame:
        return self._report.read()


class ComparisonJob(StreamingJob):
    """Maintains release totals and diffs between consecutive releases. Inputs: streets, addresses.

    Diffs are recomputed after each batch, so a late-arriving release is compared in release order.
    """

    @cached_property
    def totals(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.folder}/totals", _TOTALS_SCHEMA)

    @cached_property
    def _comparisons(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.folder}/comparisons", _COMPARISONS_SCHEMA
        )

    def writer(self, streets: DataFrame, addresses: DataFrame) -> DataStreamWriter:
        counts = _running_counts(streets, addresses).drop("codice_istat")
        return counts.writeStream.outputMode("complete").foreachBatch(self._store)

    def _store(self, counts: DataFrame, _batch_id: int) -> None:
        self.totals.replace(compute_release_totals(counts))
        self._comparisons.replace(consecutive_diffs(self.totals.read()))

    def result(self) -> DataFrame:
        return self._comparisons.read()


class RankingJob(StreamingJob):
    """Publishes each release's top 20 after every batch. Inputs: addresses, static registry."""

    @cached_property
    def _ranking(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.folder}/ranking", _RANKING_SCHEMA)

    def writer(self, addresses: DataFrame, registry: DataFrame) -> DataStreamWriter:
        def write_ranking(counts: DataFrame, _batch_id: int) -> None:
            # State is committed only if the batch is fully evaluated, and a join may skip one side.
            self._ranking.replace(top_n_national(materialize(counts), registry))

        counts = count_georeferenced(addresses, "codice_istat")
        return counts.writeStream.outputMode("complete").foreachBatch(write_ranking)

    def result(self) -> DataFrame:
        return self._ranking.read()


class HourlyLoadMetricsJob(StreamingJob):
    """Tracks load volume and data quality metrics per release and UTC hour. Input: addresses.

    Each batch appends only the windows it updated. Reads return the latest row for each window.
    """

    @property
    def _hours(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/hours", _HOURLY_LOADS_SCHEMA)

    def writer(self, addresses: DataFrame) -> DataStreamWriter:
        counts = addresses.groupBy("release_id", F.window("loaded_at", "1 hour")).agg(
            F.count("*").alias("address_rows"),
            F.count_if(F.col("codice_comune").isNull()).alias("uncoded_rows"),
            F.count_if(coords_present()).alias("located_rows"),
            # Streaming does not support count_distinct, so keep each window's codes in state.
            F.size(F.collect_set("codice_comune"))
            .cast("bigint")
            .alias("municipalities"),
        )
        hourly_metrics = counts.withColumn("window_start", F.col("window.start")).drop(
            "window"
        )
        return hourly_metrics.writeStream.outputMode("update").foreachBatch(
            self._hours.append
        )

    def result(self) -> DataFrame:
        return get_latest_rows(
            self._hours.read(), ["release_id", "window_start"], "batch_id"
        )
