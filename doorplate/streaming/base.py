"""Shared file source and base class for the streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from doorplate.sources.filesystem import FileSystem
from doorplate.sources.tables import TABLE_SCHEMAS, table_path


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Read a register table as a file stream with an explicit schema."""
    path = table_path(data_dir, name)
    if FileSystem(spark, path).is_file(path):
        # The file source rejects a single-file path but accepts a glob that matches it.
        path = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # The default maxFileAge would skip files more than a week older than the newest file.
    return reader.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
    ).parquet(path)


@dataclass(frozen=True)
class StreamingJob(ABC):
    """Base class for streaming jobs that store their checkpoint and results under ``folder``."""

    spark: SparkSession
    folder: str

    @abstractmethod
    def writer(self, *inputs: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results written so far."""

    def start(self, *inputs: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or run once if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*inputs).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, *inputs: DataFrame) -> DataFrame:
        """Process the files that have arrived since the last run and return the stored result."""
        self.start(*inputs).awaitTermination()
        return self.result()
