"""Token ids in raw binary shards, with a minimal perfect hash index from document id to position.

A store is a directory on a file system accessible to both Spark and PyArrow. All numbers are
little-endian.

``shards/<name>.ids``
    Raw unsigned token ids in ascending ``doc_id`` order: 16-bit if the vocabulary allows, otherwise
    32-bit. Training jobs can memory-map these files.
``index/<name>.mph``
    One index partition: a 32-bit pilot for each of its n documents, then n slots. A slot holds a
    fingerprint of ``doc_id`` and the document's shard, offset within the shard and token count.
``manifest.json``
    The token id dtype, and the names and sizes of the shards and index partitions, in order.

Each task attempt writes to unique file names, and the manifest lists only files from attempts that
Spark accepted, so executor loss and speculative execution cannot corrupt a store.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, pairwise
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from doorplate.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    broadcast_by_value,
    iter_batch_slices,
    valid_utf8_text,
)
from doorplate.llm.perfect_hash import (
    compute_buckets,
    find_pilots,
    lookup_slots,
    hash_keys,
    compute_slots,
)
from doorplate.llm.tokenizing import DocumentTokenizer
from doorplate.settings import max_task_rows, shuffle_partitions
from doorplate.sources.filesystem import FileSystem
from doorplate.sources.scratch import materialize

_PILOT_DTYPE = np.dtype("<i4")
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")]
)
_POSITION_COLUMNS = ("shard", "offset", "n_tokens")
_POSITION_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens bigint"
_PART_SCHEMA = "part int, file string, n bigint"
_FINGERPRINT_SEED = -1
# The seed of Spark's xxhash64, which assigns documents to index partitions.
_PART_SEED = 42
_TOKENS_PER_BATCH = 1 << 20


def write_store(
    docs: DataFrame, root: str, tokenizer: DocumentTokenizer
) -> "TokenStore":
    """Tokenize each row's full ``text`` and publish the store, replacing any existing one.

    Null or empty text is stored as just the end token. Rows with a null ``doc_id`` are dropped, and
    duplicate ids keep the row whose text sorts first. Other columns are ignored, and empty input
    gives an empty store. Only one row per file is collected to the driver.
    """
    spark = docs.sparkSession
    texts = (
        docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
        .filter(F.col("doc_id").isNotNull())
        .repartitionByRange(shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    id_type = "<u2" if tokenizer.largest_id < 2**16 else "<u4"
    fs = FileSystem(spark, root)
    root = fs.qualified(root)
    with fs.staging(root.rpartition("/")[0]) as staging:
        write_shard = partial(
            _write_shard, staging, broadcast_by_value(spark, tokenizer), id_type
        )
        positions = materialize(
            texts.mapInArrow(write_shard, f"{_POSITION_SCHEMA}, file string")
        )
        shards = (
            positions.groupBy("shard", "file")
            .agg(F.sum("n_tokens"), F.count("*"))
            .collect()
        )
        num_docs = sum(count for *_, count in shards)
        num_partitions = max(
            shuffle_partitions(spark), -(-num_docs // max_task_rows(spark))
        )
        index = (
            _with_index_partition(positions.drop("file"), num_partitions)
            .groupBy("part")
            .applyInArrow(
                lambda table: _write_index_partition(staging, table), _PART_SCHEMA
            )
            .collect()
        )
        manifest = {
            "id_type": id_type,
            "shards": _manifest_entries(shards, shuffle_partitions(spark)),
            "index": _manifest_entries(index, num_partitions),
        }
        fs.write_text(f"{staging}/manifest.json", json.dumps(manifest))
        fs.publish(staging, root)
    return TokenStore(root, **manifest)


@dataclass
class TokenStore:
    """Reader for a published store. ``shards`` and ``index`` hold each file's name and size."""

    root: str
    id_type: str
    shards: list[tuple[str | None, int]]
    index: list[tuple[str | None, int]]

    @classmethod
    def open(cls, root: str) -> "TokenStore":
        """Open the store at a URI or absolute path. Does not require Spark."""
        with _open_reader(f"{root}/manifest.json") as source:
            return cls(root, **json.loads(source.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Reads only a pilot, a slot and the payload."""
        key_hash = (
            xxh64_intdigest(int(doc_id).to_bytes(8, "little", signed=True), _PART_SEED)
            >> 1
        )
        name, size = self.index[key_hash % len(self.index)]
        if not size:
            return None
        key = np.array([doc_id], np.int64)
        with _open_reader(f"{self.root}/{name}") as source:
            pilot = _read(source, _PILOT_DTYPE, 1, compute_buckets(key, size)[0])
            [slot] = _read(
                source,
                _SLOT_DTYPE,
                1,
                compute_slots(key, pilot, size)[0],
                size * _PILOT_DTYPE.itemsize,
            )
        if slot["fingerprint"] != hash_keys(key, _FINGERPRINT_SEED)[0]:
            return None
        with _open_reader(f"{self.root}/{self.shards[slot['shard']][0]}") as source:
            return _read(
                source, np.dtype(self.id_type), slot["n_tokens"], slot["offset"]
            )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up the ``doc_id`` values of ``keys`` in the index and return each match once.

        Each row has ``doc_id``, ``start`` (the global token offset), ``n_tokens``, and ``ids`` as
        little-endian unsigned 32-bit integers. Only keys and positions are shuffled.
        """
        broadcast_store = broadcast_by_value(keys.sparkSession, self)
        distinct_keys = keys.select(F.col("doc_id").cast("bigint")).dropna().distinct()
        return (
            _with_index_partition(distinct_keys, len(self.index))
            .repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(
                lambda batches: broadcast_store.value._locate(batches), _POSITION_SCHEMA
            )
            .repartition(
                len(self.shards), "shard", F.floor(F.col("offset") / _TOKENS_PER_BATCH)
            )
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                lambda batches: broadcast_store.value._load(batches),
                "doc_id bigint, start bigint, n_tokens bigint, ids binary",
            )
        )

    @cached_property
    def _shard_starts(self) -> np.ndarray:
        return lengths_to_offsets([size for _, size in self.shards])

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_name = None
        for rows in chain.from_iterable(
            _runs(batch, batch["part"]) for batch in batches
        ):
            name, size = self.index[rows["part"][0].as_py()]
            if not size:
                continue
            if name != loaded_name:
                with _open_reader(f"{self.root}/{name}") as source:
                    loaded_name, pilots = name, _read(source, _PILOT_DTYPE, size, 0)
                    slots = _read(source, _SLOT_DTYPE, size, 0, pilots.nbytes)
            keys = rows["doc_id"].to_numpy()
            candidates = slots[lookup_slots(keys, pilots)]
            is_stored = candidates["fingerprint"] == hash_keys(keys, _FINGERPRINT_SEED)
            position = {
                field: candidates[field][is_stored] for field in _POSITION_COLUMNS
            }
            yield pa.record_batch({"doc_id": keys[is_stored], **position})

    def _load(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type = np.dtype(self.id_type)
        for shard_rows in chain.from_iterable(
            _runs(batch, batch["shard"]) for batch in batches
        ):
            shard = shard_rows["shard"][0].as_py()
            with _open_reader(f"{self.root}/{self.shards[shard][0]}") as source:
                for rows in _runs(
                    shard_rows, shard_rows["offset"].to_numpy() // _TOKENS_PER_BATCH
                ):
                    offsets, lengths = (
                        rows["offset"].to_numpy(),
                        rows["n_tokens"].to_numpy(),
                    )
                    buffer_offsets = offsets - offsets[0]
                    buffer = _read(
                        source, id_type, buffer_offsets[-1] + lengths[-1], offsets[0]
                    )
                    ids = [
                        buffer[i : i + n]
                        for i, n in zip(buffer_offsets, lengths, strict=True)
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": rows["doc_id"],
                            "start": self._shard_starts[shard] + offsets,
                            "n_tokens": lengths,
                            "ids": to_binary_array(
                                np.concatenate(ids, dtype="<u4"),
                                lengths_to_offsets(lengths),
                            ),
                        }
                    )


def _write_shard(
    folder: str, tokenizer: Broadcast, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a task's sorted documents as one shard and yield their positions."""
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    name = f"shards/{shard:06d}-{uuid4().hex}.ids"
    tokens_written = 0
    last_key = None
    with _open_writer(f"{folder}/{name}") as sink:
        for batch in chain([first_batch], batches):
            for batch_slice in iter_batch_slices(batch["text"]):
                keys = batch["doc_id"][batch_slice].to_numpy()
                rows = batch[batch_slice].filter(
                    np.append(keys[0] != last_key, keys[1:] != keys[:-1])
                )
                ids, offsets = tokenizer.value(rows["text"])
                sink.write(ids.astype(id_type))
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "shard": np.full(len(rows), shard, np.int32),
                        "offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "file": pa.repeat(name, len(rows)),
                    }
                )
                tokens_written, last_key = tokens_written + len(ids), keys[-1]


def _write_index_partition(folder: str, positions: pa.Table) -> pa.Table:
    """Write one index partition and return its manifest entry."""
    keys = positions["doc_id"].to_numpy()
    pilots = find_pilots(np.sort(keys))
    slots = np.empty(len(keys), _SLOT_DTYPE)
    slot_indices = lookup_slots(keys, pilots)
    slots["fingerprint"][slot_indices] = hash_keys(keys, _FINGERPRINT_SEED)
    for field in _POSITION_COLUMNS:
        slots[field][slot_indices] = positions[field].to_numpy()
    name = f"index/{positions['part'][0].as_py():06d}-{uuid4().hex}.mph"
    with _open_writer(f"{folder}/{name}") as sink:
        sink.write(pilots.tobytes() + slots.tobytes())
    return pa.table({"part": positions["part"][:1], "file": [name], "n": [len(keys)]})


def _with_index_partition(df: DataFrame, num_partitions: int) -> DataFrame:
    partition_id = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) % num_partitions
    return df.withColumn("part", partition_id.cast("int"))


def _manifest_entries(
    file_stats: list[tuple], num_partitions: int
) -> list[tuple[str | None, int]]:
    """Return (file name, size) for each partition in order, or (None, 0) if it is empty."""
    files = {partition_id: (name, size) for partition_id, name, size, *_ in file_stats}
    return [
        files.get(partition_id, (None, 0)) for partition_id in range(num_partitions)
    ]


def _runs(
    batch: pa.RecordBatch, sorted_keys: pa.Array | np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous slices with equal keys. Keys must be in ascending order."""
    starts = np.unique(sorted_keys, return_index=True)[1].tolist()
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _read(
    source: pa.NativeFile, dtype: np.dtype, count: int, start: int, base_offset: int = 0
) -> np.ndarray:
    """Read ``count`` items from index ``start`` of the array stored at byte ``base_offset``."""
    data = source.read_at(
        int(count) * dtype.itemsize, base_offset + int(start) * dtype.itemsize
    )
    return np.frombuffer(data, dtype, int(count))


def _resolve_filesystem(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a location.

    Spark does not percent-encode spaces and other special characters in URIs, but Arrow requires it.
    """
    is_path = location.startswith("/")
    return arrow_fs.FileSystem.from_uri(
        location if is_path else quote(location, safe="/:@")
    )


def _open_reader(location: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(location)
    return fs.open_input_file(path)


def _open_writer(location: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(location)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path)
