"""Read and write the archive folder, which holds one JSON statistics document per release."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate import schemas
from doorplate.functions.release_ids import ARCHIVE_FILE
from doorplate.sources.filesystem import FileEntry, FileSystem
from doorplate.sources.tables import literal_table


def _list_archive_files(spark: SparkSession, folder: str) -> dict[str, FileEntry]:
    entries = FileSystem(spark, folder).entries(folder)
    return {
        release: entry
        for entry in entries
        if (release := ARCHIVE_FILE.release(entry.name))
    }


def list_archived_releases(spark: SparkSession, folder: str) -> list[str]:
    """Return the archived release IDs, oldest first, or an empty list if the folder is missing."""
    return sorted(_list_archive_files(spark, folder))


def read_documents(
    spark: SparkSession, folder: str, release_ids: Collection[str] | None = None
) -> DataFrame:
    """Read documents as ``file_name`` and ``doc_text`` rows, optionally filtered by release."""
    selected_files = [
        entry
        for release_id, entry in _list_archive_files(spark, folder).items()
        if release_ids is None or release_id in release_ids
    ]
    # Spark skips empty files, but an empty archive is corrupt and must appear in the result.
    empty_file_rows = [(entry.name, "") for entry in selected_files if entry.size == 0]
    documents_df = literal_table(spark, empty_file_rows, schemas.STATS_ARCHIVES_SCHEMA)
    if paths := [entry.path for entry in selected_files if entry.size > 0]:
        text_df = spark.read.text(paths, wholetext=True)
        documents_df = documents_df.union(
            text_df.select(F.col("_metadata.file_name"), "value")
        )
    return documents_df


def stage_documents(documents_df: DataFrame, folder: str) -> dict[str, str]:
    """Write each ``doc_text`` as a file under a new ``folder``; return the paths by file name."""
    fs = FileSystem(documents_df.sparkSession, folder)
    documents_df.select("file_name", "doc_text").write.partitionBy("file_name").text(
        folder
    )
    return {
        entry.name.removeprefix("file_name="): fs.entries(entry.path)[0].path
        for entry in fs.entries(folder)
    }


def write_documents(documents_df: DataFrame, folder: str) -> list[str]:
    """Publish the documents, replacing any existing versions, and return their release IDs."""
    fs = FileSystem(documents_df.sparkSession, folder)
    with fs.staging(folder) as staging_dir:
        staged_paths = stage_documents(documents_df, staging_dir)
        for name, path in staged_paths.items():
            fs.publish(path, f"{folder}/{name}")
    return [ARCHIVE_FILE.release(name) for name in staged_paths]
