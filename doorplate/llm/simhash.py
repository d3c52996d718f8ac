"""Near-duplicate detection using SimHash (Charikar, 2002) and a self-join of binary tries.

Fingerprints are deduplicated first, then partitioned into tries of bounded size. If the unfixed
bits are split into ``max_distance + 1`` blocks, any two fingerprints within that Hamming distance
match on at least one block and share the trie keyed by its value. Oversized tries are split
recursively. Each trie is self-joined, and the resulting edges define the connected components.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from doorplate.llm.batches import lengths_to_offsets, batched_udf, iter_batch_slices
from doorplate.llm.corpus import filter_by_row_keys, row_key, text_or_empty
from doorplate.llm.hamming_trie import find_spanning_edges
from doorplate.operators.components import connected_components
from doorplate.operators.joins import join_lookup, join_skewed
from doorplate.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_VOTES_PER_STEP = 1 << 15
# Distributed graph contraction runs until at most this many edges remain.
_MAX_LOCAL_EDGES = 5_000


def simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace ``fingerprint``, the 64-bit SimHash of each row's full ``text``.

    Text is split on ASCII whitespace and only A-Z is lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, so a tie gives 0. Text with too few words forms a
    single shingle. Text that is null or has no words gets fingerprint 0.
    """
    hash_udf = batched_udf(
        docs.sparkSession, partial(_compute_fingerprints, shingle_words), "bigint"
    )
    return docs.withColumn("fingerprint", hash_udf(text_or_empty().cast("binary")))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``row_key``.

    ``component_id`` is the minimum ``doc_id`` in the connected component, and is null only if all
    its ids are null. Duplicate rows are preserved, other columns are ignored, and empty input gives
    empty output. Text is read once and never shuffled.
    """
    hashed = simhash(docs.select("doc_id", "text"), shingle_words)
    return with_components(
        hashed.select("doc_id", "fingerprint", row_key()), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per component, choosing the minimum ``doc_id`` and preserving all columns."""
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    canonical = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return filter_by_row_keys(docs, canonical)


def with_components(
    df: DataFrame, max_distance: int = MAX_DISTANCE, trie_size: int = 16_384
) -> DataFrame:
    """Add ``component_id`` to a DataFrame with ``doc_id`` and ``fingerprint`` columns.

    ``trie_size`` caps the number of fingerprints per trie and does not affect the result.
    """
    df = materialize(df.drop("component_id"))
    fingerprints = materialize(
        df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least_id"), F.count("*").alias("n")
        )
    )
    edges = _links(
        _build_candidate_groups(fingerprints, max_distance, trie_size), max_distance
    )
    components = connected_components(edges, _MAX_LOCAL_EDGES).toDF(
        "fingerprint", "component"
    )
    # Most fingerprints have one row and no edges. These singleton components need no lookup.
    duplicates = materialize(
        fingerprints.join(components.hint("merge"), "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("n") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = duplicates.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    lookup = join_skewed(
        duplicates, component_ids, ["component"], spread_by=["fingerprint"]
    )
    joined = join_skewed(
        df,
        lookup.select("fingerprint", "component_id"),
        ["fingerprint"],
        "left",
        ["doc_id"],
    )
    return joined.select(
        *df.columns, F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _build_candidate_groups(
    fingerprints: DataFrame, max_distance: int, trie_size: int
) -> DataFrame:
    """Build sorted ``leaves`` arrays so that each pair within ``max_distance`` shares an array."""
    if not 0 <= max_distance < trie_size.bit_length():
        raise ValueError("a trie must have room for 2 ** max_distance fingerprints")
    trie_keys = ["fixed", "path"]
    masks = _expand_block_masks(max_distance + 1)
    root_masks = (
        fingerprints.sparkSession.sql("SELECT 0L AS fixed").select(masks).first()[0]
    )
    df = fingerprints.select(
        "fingerprint", F.lit(root_masks).cast("array<bigint>").alias("ways")
    )
    finished = []
    while not finished or not df.isEmpty():
        df = df.dropna().select("fingerprint", F.explode("ways").alias("fixed"))
        df = df.withColumn("path", F.expr("fingerprint & fixed"))
        oversized = df.groupBy(*trie_keys).count().filter(F.col("count") > trie_size)
        df = join_lookup(
            df, oversized.select(*trie_keys, masks), trie_keys, "left", ["fingerprint"]
        )
        finished.append(df.filter(F.col("ways").isNull()))
        df = materialize(df.filter(F.col("ways").isNotNull()))
    leaves = F.sort_array(F.collect_set("fingerprint")).alias("leaves")
    tries = reduce(DataFrame.union, finished).groupBy(*trie_keys).agg(leaves)
    return tries.filter(F.size("leaves") > 1).select("leaves")


def _expand_block_masks(num_blocks: int) -> Column:
    """Assign the unfixed bits to blocks round-robin and OR each block with the ``fixed`` mask."""
    unfixed_bits = "filter(sequence(0, 63), bit -> bit_get(fixed, bit) = 0)"
    block = f"filter({unfixed_bits}, (bit, turn) -> turn % {num_blocks} = block)"
    mask = f"aggregate({block}, fixed, (mask, bit) -> mask | shiftleft(1L, bit))"
    return F.expr(f"transform(sequence(0, {num_blocks - 1}), block -> {mask})").alias(
        "ways"
    )


def _links(tries: DataFrame, max_distance: int) -> DataFrame:
    def self_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["leaves"]):
                leaves = batch["leaves"][batch_slice]
                values = leaves.flatten().to_numpy().view(np.uint64)
                edges = find_spanning_edges(
                    values, lengths_to_offsets(leaves.value_lengths()), max_distance
                )
                yield pa.record_batch(list(edges.view(np.int64)), ["src", "dst"])

    return tries.mapInArrow(self_join, "src bigint, dst bigint")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        votes = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _VOTES_PER_STEP):
            bits = np.unpackbits(hashes[start : start + _VOTES_PER_STEP].view(np.uint8))
            votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        majority[row] = 2 * votes > len(hashes)
    return pa.array(np.packbits(majority).view("<i8"))
