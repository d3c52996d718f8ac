"""Line hash counts, stored as LSM-style levels of Parquet runs sorted by hash.

All runs in a store use the same bucketing, so Spark merges them with each other and with a batch
without shuffling them. Runs are immutable, and a versioned manifest lists the active ones.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.settings import shuffle_partitions
from doorplate.sources.filesystem import FileSystem

_ENTRY_SCHEMA = "line_hash binary, n_docs bigint, keep_id bigint"


class SortedRuns:
    """Stores the document count and maximum document id for each ``line_hash``.

    New runs start at level 0. When a level has ``fan_in`` runs, they are compacted into one run at
    the next level, which keeps write amplification logarithmic. The bucket count is fixed to the
    number of shuffle partitions when the store is first written.
    """

    def __init__(self, spark: SparkSession, root: str, fan_in: int = 3):
        if fan_in < 2:
            raise ValueError("compaction needs at least two runs")
        self._spark, self._fan_in = spark, fan_in
        self._files = FileSystem(spark, root)
        self._root = self._files.qualified(root)
        state = {"buckets": shuffle_partitions(spark), "levels": [[]], "batches": []}
        if manifests := self._files.entries(f"{self._root}/manifests"):
            state = json.loads(self._files.read_text(manifests[-1].path))
        self.buckets: int = state["buckets"]
        self.levels: list[list[str]] = state["levels"]
        self.batches: list[str] = state["batches"]

    def runs(self) -> list[DataFrame]:
        """Return one DataFrame per active run."""
        return [self._read(run_id) for level in self.levels for run_id in level]

    def merged(self) -> DataFrame:
        """Aggregate all runs into one entry per hash."""
        return _merge_runs(
            self.runs() or [self._spark.read.schema(_ENTRY_SCHEMA).parquet()]
        )

    def append(self, entries: DataFrame, batch_id: str) -> None:
        """Atomically add a batch's entries as a new run and compact any full levels."""
        levels = [list(level) for level in self.levels]
        obsolete = []
        levels[0].append(self._write(entries))
        for i, level in enumerate(levels):
            if len(level) >= self._fan_in:
                if i + 1 == len(levels):
                    levels.append([])
                levels[i + 1].append(
                    self._write(_merge_runs([self._read(run_id) for run_id in level]))
                )
                obsolete += level
                level.clear()
        batches = [*self.batches, batch_id]
        state = {"buckets": self.buckets, "levels": levels, "batches": batches}
        self._files.publish_text(
            f"{self._root}/manifests/{len(batches):010d}", json.dumps(state)
        )
        self.levels, self.batches = levels, batches
        for run_id in obsolete:
            self._files.supersede(f"{self._root}/runs/{run_id}")

    def _write(self, entries: DataFrame) -> str:
        run_id = uuid4().hex
        writer = entries.repartition(self.buckets, "line_hash").write
        writer = writer.bucketBy(self.buckets, "line_hash").sortBy("line_hash")
        with self._table_name() as table:
            writer.saveAsTable(
                table, format="parquet", path=f"{self._root}/runs/{run_id}"
            )
        return run_id

    def _read(self, run_id: str) -> DataFrame:
        location = f"{self._root}/runs/{run_id}".replace("'", r"\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet CLUSTERED BY (line_hash)"
                f" SORTED BY (line_hash) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only for catalog tables. Dropping an external table keeps its files.
        """
        name = f"sorted_run_{uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def _merge_runs(runs: list[DataFrame]) -> DataFrame:
    # Spark 4.1 treats a union of unfiltered bucketed scans as bucketed, but concatenates their
    # partitions. A no-op filter on each scan makes it align the buckets.
    aligned = reduce(DataFrame.union, (run.filter("n_docs > 0") for run in runs))
    return aligned.groupBy("line_hash").agg(
        F.sum("n_docs").alias("n_docs"), F.max("keep_id").alias("keep_id")
    )
