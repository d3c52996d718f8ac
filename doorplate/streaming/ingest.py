"""Streaming ingestion of address dump lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from doorplate.operators.dumps import parse_address_lines
from doorplate.schemas import ADDRESS_DUMP_COLUMNS
from doorplate.sources.tables import read_stored
from doorplate.streaming.base import StreamingJob

_SCHEMA = ", ".join(
    [
        "line_ord bigint, file_name string, release_id string, accepted boolean, line_text string",
        *(f"{name} string" for name in ADDRESS_DUMP_COLUMNS),
    ]
)


class DumpIngestJob(StreamingJob):
    """Appends address lines to Parquet, partitioned by release. Inputs: dump lines, static dump files.

    Valid rows are written to ``lines/accepted=true``. Malformed lines are quarantined with their
    raw text in ``lines/accepted=false``. Both partitions share one file sink, so each line is
    parsed once and committed to exactly one of them.
    """

    def writer(self, dump_lines: DataFrame, dump_files: DataFrame) -> DataStreamWriter:
        return (
            parse_address_lines(dump_files, dump_lines, ADDRESS_DUMP_COLUMNS)
            .withColumn("line_text", F.when(~F.col("accepted"), F.col("line_text")))
            .writeStream.format("parquet")
            .partitionBy("accepted", "release_id")
            .option("path", f"{self.folder}/lines")
        )

    def result(self) -> DataFrame:
        return read_stored(self.spark, f"{self.folder}/lines", _SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the malformed lines with their source file name and raw text."""
        return (
            self.result()
            .filter("NOT accepted")
            .select("line_ord", "file_name", "line_text")
        )
