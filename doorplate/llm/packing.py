"""Bin-pack documents into training sequences, splitting only those longer than a sequence.

Spark counts the chunks by length, and a single packing plan for the corpus is built from those
counts. Spark then assigns each chunk to a sequence by its rank among chunks of the same length.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorplate.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    broadcast_by_value,
    iter_batch_slices,
    valid_utf8_text,
)
from doorplate.llm.packing_plan import Placement, plan_packing
from doorplate.llm.tokenizing import DocumentTokenizer
from doorplate.settings import shuffle_partitions
from doorplate.sources.scratch import materialize
from doorplate.sources.tables import literal_table

CAPACITY = 4096

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_ASSIGNMENT_SCHEMA = (
    "length bigint, lot int, from_rank bigint, to_rank bigint, seated_before bigint,"
    " first_sequence bigint, per_sequence bigint, first_offset bigint"
)


def chunk_documents(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document into chunks of ``capacity`` tokens. The last chunk may be shorter.

    Each output row has ``doc_id``, the chunk index ``piece``, its ``start`` in the document, its
    ``length`` and its token ``ids`` as little-endian uint32. Null or empty text yields only the end
    token. Each input row is a document, even with a null or duplicate id. Other columns are ignored.
    """
    broadcast_tokenizer = broadcast_by_value(docs.sparkSession, tokenizer)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                ids, offsets = broadcast_tokenizer.value(batch["text"][batch_slice])
                chunks_per_doc = -(-np.diff(offsets) // capacity)
                doc_index = np.repeat(np.arange(len(chunks_per_doc)), chunks_per_doc)
                chunk_index = (
                    np.arange(len(doc_index))
                    - lengths_to_offsets(chunks_per_doc)[doc_index]
                )
                bounds = np.append(
                    offsets[doc_index] + chunk_index * capacity, len(ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][batch_slice].take(doc_index),
                        "piece": chunk_index.astype(np.int32),
                        "start": chunk_index * capacity,
                        "length": np.diff(bounds),
                        "ids": to_binary_array(ids, bounds),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    return texts.mapInArrow(tokenize_and_chunk, _PIECE_SCHEMA)


def pack_sequences(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    small_fraction: float = 0.25,
    max_groups: int = 512,
) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to rows that have a ``length``.

    Chunks up to ``small_fraction`` of the capacity count as small; the rest are rounded to at most
    ``max_groups`` sizes. Every row, including duplicates, gets its own position, with ties on
    length broken by row hash. Rows whose length is null or outside 1 to ``capacity`` get nulls.
    All columns are preserved, except that existing ``sequence_id`` and ``offset`` are replaced.

    The collected and broadcast data is bounded by the capacity and the number of partitions.
    """
    spark = chunks.sparkSession
    is_valid_length = F.col("length").between(1, capacity)
    chunks = chunks.drop("sequence_id", "offset")
    row = F.struct("*")
    hashable_cols = [row[name] for name, dtype in chunks.dtypes if "map<" not in dtype]
    rows = materialize(
        chunks.select(
            F.when(is_valid_length, F.col("length"))
            .otherwise(0)
            .cast("bigint")
            .alias("length"),
            F.xxhash64(*hashable_cols).alias("draw"),
            row.alias("row"),
        )
    )
    rows = _with_salt(rows)
    salt_buckets = sorted(
        rows.filter("length > 0").groupBy("length", "lot").count().collect()
    )
    counts = Counter()
    for length, _, count in salt_buckets:
        counts[length] += count
    assignments = _iter_assignments(
        plan_packing(counts, capacity, small_fraction, max_groups), salt_buckets
    )
    assignments = F.broadcast(literal_table(spark, assignments, _ASSIGNMENT_SCHEMA))

    bucket_window = Window.partitionBy("length", "lot").orderBy("draw")
    ranked = rows.withColumn("rank", F.row_number().over(bucket_window) - 1)
    join_condition = [
        ranked["length"] == assignments["length"],
        ranked["lot"] == assignments["lot"],
        F.col("rank").between(F.col("from_rank"), F.col("to_rank")),
    ]
    index_in_placement = "(seated_before + rank - from_rank)"
    return ranked.join(assignments, join_condition, "left").select(
        "row.*",
        F.expr(f"first_sequence + {index_in_placement} div per_sequence").alias(
            "sequence_id"
        ),
        F.expr(
            f"first_offset + {index_in_placement} % per_sequence * row.length"
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids``, with chunk ``doc_ids`` and ``offsets`` for masking."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.filter(F.col("sequence_id").isNotNull()).groupBy("sequence_id")
    return sequences.agg(
        F.sum("length").alias("length"), chunks.alias("pieces")
    ).select(
        "sequence_id",
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def _with_salt(df: DataFrame) -> DataFrame:
    """Add a salt column, ``lot``, so that no single task ranks all chunks of a common length."""
    spark = df.sparkSession
    counts = dict(df.groupBy("length").count().collect())
    rows_per_salt = sum(counts.values()) // (4 * shuffle_partitions(spark)) + 1
    salt_factors = [
        (length, -(-count // rows_per_salt)) for length, count in counts.items()
    ]
    salt_factors = F.broadcast(
        literal_table(spark, salt_factors, "length bigint, n int")
    )
    return (
        df.join(salt_factors, "length")
        .withColumn("lot", F.pmod("draw", "n").cast("int"))
        .drop("n")
    )


def _iter_assignments(
    plan: list[Placement], salt_buckets: Iterable[tuple[int, int, int]]
) -> Iterator[tuple]:
    """Split the plan by salt bucket, mapping each rank range to a range within a placement."""
    pending = defaultdict(deque)
    for length, salt, size in salt_buckets:
        pending[length].append((salt, 0, size))
    for length, count, *position in plan:
        n_assigned = 0
        while n_assigned < count:
            salt, rank, size = pending[length].popleft()
            range_size = min(count - n_assigned, size - rank)
            yield length, salt, rank, rank + range_size - 1, n_assigned, *position
            n_assigned += range_size
            if rank + range_size < size:
                pending[length].appendleft((salt, rank + range_size, size))
