"""File operations and atomic publishing on any Hadoop-compatible file system.

Outputs are written to a hidden staging folder and published with a single rename, so the final
path never holds partial output. Replaced outputs are retained in a sibling ``_superseded``
folder, which Spark's readers ignore.

The rename overwrites an existing file, but an existing folder must be moved first. In both cases
the old output is backed up in ``_replacing``. It is restored if the rename fails, or by the next
writer after a crash.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

SUPERSEDED = "_superseded"
_REPLACING = "_replacing"


class FileEntry(NamedTuple):
    """A file or folder in a listing."""

    name: str
    path: str
    size: int


class FileSystem:
    """A wrapper for Hadoop file operations that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def entries(self, path: str) -> list[FileEntry]:
        """List a folder's visible entries, sorted by name.

        A file path returns the file itself, and a missing path returns an empty list.
        """
        if not self.exists(path):
            return []
        entries = []
        for status in self._fs.listStatus(self._path(path)):
            location = status.getPath().toString()
            entries.append(
                FileEntry(location.rpartition("/")[2], location, status.getLen())
            )
        return sorted(
            entry for entry in entries if not entry.name.startswith(("_", "."))
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, path: str) -> bytes:
        """Read only the first line of a plain or compressed text file, without the line ending."""
        hadoop, location = self._hadoop, self._path(path)
        codec = hadoop.io.compress.CompressionCodecFactory(self._fs.getConf()).getCodec(
            location
        )
        stream = self._fs.open(location)
        line = hadoop.io.Text()
        try:
            content = codec.createInputStream(stream) if codec else stream
            hadoop.util.LineReader(content).readLine(line)
            return bytes(line.copyBytes())
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish(self, source: str, destination: str) -> None:
        """Move a staged file or folder to its final path, superseding any existing output."""
        parent, _, name = destination.rpartition("/")
        self._settle(parent)
        if not self.exists(destination):
            self._move(source, destination)
            return
        back_up = (
            self._copy
            if self.is_file(destination) and self.is_file(source)
            else self._move
        )
        back_up(destination, f"{parent}/{_REPLACING}/{name}")
        try:
            self._move(source, destination)
        finally:
            self._settle(parent)

    def publish_text(self, destination: str, text: str) -> None:
        """Publish a small UTF-8 file."""
        destination = self.qualified(destination)
        with self.staging(destination.rpartition("/")[0]) as staging_dir:
            self.write_text(f"{staging_dir}/text", text)
            self.publish(f"{staging_dir}/text", destination)

    def supersede(self, path: str) -> None:
        """Move an output, if it exists, to ``_superseded``."""
        if self.exists(path):
            self._move(path, _superseded_path(path))

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a new hidden staging path under ``parent``; delete unpublished contents on exit."""
        self._settle(parent)
        staging_dir = f"{parent}/_staging-{uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self.remove_own(staging_dir)

    def remove_own(self, folder: str) -> None:
        """Recursively delete a folder. Use only for folders the caller created in this run."""
        self._fs.delete(self._path(folder), True)

    def _settle(self, parent: str) -> None:
        """Supersede pending backups whose replacement was published, and restore the rest."""
        for entry in self.entries(f"{parent}/{_REPLACING}"):
            target = f"{parent}/{entry.name}"
            self._move(
                entry.path, _superseded_path(target) if self.exists(target) else target
            )

    def _copy(self, source: str, destination: str) -> None:
        copy_args = self._fs, self._path(source), self._fs, self._path(destination)
        self._hadoop.fs.FileUtil.copy(*copy_args, False, self._fs.getConf())

    def _move(self, source: str, destination: str) -> None:
        source_path = self._path(source)
        destination_path = self._path(destination)
        self._fs.mkdirs(destination_path.getParent())
        if self._fs.rename(source_path, destination_path):
            return
        if not self.is_file(destination):
            raise OSError(f"could not move {source} to {destination}")
        # HDFS requires the OVERWRITE option to rename onto an existing file.
        options = self._gateway.new_array(self._hadoop.fs.Options.Rename, 1)
        options[0] = self._hadoop.fs.Options.Rename.OVERWRITE
        context = self._hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(source_path, destination_path, options)


def _superseded_path(path: str) -> str:
    folder, _, name = path.rpartition("/")
    return f"{folder}/{SUPERSEDED}/{name}.{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
