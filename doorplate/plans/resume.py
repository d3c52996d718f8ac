"""Resumable publishing of multiple releases, safe to interrupt and restart at any point."""

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.operators.catalog import previous_release
from doorplate.operators.documents import parse_valid_stats
from doorplate.operators.timeline import collect_release_ids
from doorplate.plans.layout import OutputLayout
from doorplate.plans.publisher import Output, Publisher
from doorplate.sources.archives import read_documents
from doorplate.sources.csv_output import (
    DIFF_CSV,
    RANKING_CSV,
    REPORT_CSV,
    CsvFormat,
    read_csv,
)
from doorplate.sources.filesystem import FileSystem
from doorplate.sources.tables import literal_table

_COMPLETION_MARKER_SCHEMA = "release_id string, finished_by string"


def publish_missing_outputs(
    streets: DataFrame,
    addresses: DataFrame,
    registry: DataFrame | None,
    output_dir: str,
    run_name: str,
    on_published: Callable[[Output], None] | None = None,
) -> None:
    """Publish the missing outputs of each release in the input tables, in date order.

    Progress is inferred from the output directory alone: files get their final names only when
    they are complete, and an archive must also be readable. Once a release has all its outputs,
    a completion marker records the ``run_name`` that finished it. ``on_published`` is called for
    each newly published file.
    """
    spark = streets.sparkSession
    layout = OutputLayout(output_dir)
    fs = FileSystem(spark, output_dir)
    publisher = Publisher(streets, addresses, layout, registry)
    release_ids = collect_release_ids(streets, addresses)
    archived_ids = collect_release_ids(
        parse_valid_stats(read_documents(spark, layout.archives))
    )

    def is_published(output: Output) -> bool:
        if output.kind == "archive":
            return output.release_id in archived_ids
        return fs.exists(output.path(layout))

    def write_completion_marker(release_id: str) -> None:
        path = f"{layout.receipts}/finished_{release_id}.json"
        if not fs.exists(path):
            marker = {"release_id": release_id, "finished_by": run_name}
            fs.publish_text(path, json.dumps(marker))

    missing_outputs: dict[str, list[Output]] = {}
    for release in release_ids:
        outputs = publisher.outputs_of(
            release, previous_release([*release_ids, *archived_ids], release)
        )
        missing_outputs[release] = [
            output for output in outputs if not is_published(output)
        ]
        if outputs[-1].kind == "diff" and is_published(outputs[-1]):
            publisher.supersede_other_diffs(outputs[-1])
        if not missing_outputs[release]:
            write_completion_marker(release)

    def record_progress(output: Output) -> None:
        if output == missing_outputs[output.release_id][-1]:
            write_completion_marker(output.release_id)
        if on_published:
            on_published(output)

    publisher.publish(
        [output for outputs in missing_outputs.values() for output in outputs],
        record_progress,
    )


def read_finished_releases(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the output counts of each completed release and the name of the run that finished it."""
    layout = OutputLayout(output_dir)

    def count_csv_rows(csv_format: CsvFormat, directory: str, alias: str) -> DataFrame:
        release = F.col(csv_format.name_columns[0]).alias("release_id")
        return (
            read_csv(spark, csv_format, directory)
            .groupBy(release)
            .agg(F.count("*").alias(alias))
        )

    archives = parse_valid_stats(read_documents(spark, layout.archives))
    output_counts = [
        count_csv_rows(REPORT_CSV, layout.reports, "report_rows"),
        archives.select("release_id", F.col("tot_civici").alias("archived_civici")),
        count_csv_rows(RANKING_CSV, layout.reports, "ranking_rows"),
        count_csv_rows(DIFF_CSV, layout.comparisons, "diff_rows"),
    ]
    if FileSystem(spark, output_dir).entries(layout.receipts):
        markers = spark.read.schema(_COMPLETION_MARKER_SCHEMA).json(layout.receipts)
    else:
        markers = literal_table(spark, [], _COMPLETION_MARKER_SCHEMA)
    joined = reduce(
        lambda left, right: left.join(right, "release_id", "left"),
        output_counts,
        markers,
    )
    return joined.fillna(0).select(*joined.drop("finished_by").columns, "finished_by")
