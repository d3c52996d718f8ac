"""Byte-level BPE encoding and decoding.

Text is split into pre-tokens with a regex. Pre-tokens already in the vocabulary are looked up with
a minimal perfect hash. The rest are merged from their bytes using a heap over a linked list.
Letter and digit classification follows the Unicode version of the installed ``regex`` library.
"""

import base64
from collections.abc import Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from doorplate.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    batched_udf,
    valid_utf8_text,
)
from doorplate.llm.perfect_hash import find_pilots, lookup_slots
from doorplate.llm.word_memo import WordCache

# Pre-tokenizer for byte-level rank files: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file with one base64 token and its rank (also its id) per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], output: str = "ids"
) -> DataFrame:
    """Encode each row's full ``text`` as token ids, without special tokens or a shuffle.

    Null or empty text yields an empty array. Equal-rank merges are applied left to right. An n-byte
    pre-token takes O(n log n) time at any length. All rows, including duplicates, and all columns
    are preserved, except that an existing ``output`` column is overwritten.
    """
    encode_udf = batched_udf(docs.sparkSession, WordCache(Encoder(ranks)), "array<int>")
    return docs.withColumn(output, encode_udf(valid_utf8_text()))


def decode(
    df: DataFrame, ranks: Mapping[bytes, int], ids: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Decode each row's ``ids`` to bytes. A partial token sequence may not be valid UTF-8.

    The result is null if the array is null or contains a null or unknown id. Rows and columns
    are preserved as in :func:`encode`.
    """
    decode_udf = batched_udf(
        df.sparkSession, partial(_decode_batch, _tokens_by_id(ranks)), "binary"
    )
    return df.withColumn(output, decode_udf(F.col(ids)))


def round_trip(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add ``ids`` and ``decoded`` as :func:`encode` and :func:`decode` do, in one Python worker."""
    round_trip_func = partial(
        _encode_and_decode, WordCache(Encoder(ranks)), _tokens_by_id(ranks)
    )
    result = batched_udf(
        docs.sparkSession, round_trip_func, "ids array<int>, decoded binary"
    )(valid_utf8_text())
    return docs.withColumns({name: result[name] for name in ("ids", "decoded")})


class Encoder:
    """Byte-level BPE encoder that converts a batch of strings to token ids."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._tokens = _tokens_by_id(ranks)
        keys = _hash_values(list(ranks))
        self._pilots = find_pilots(keys)
        self._slot_ids = np.array(list(ranks.values()))[
            np.argsort(lookup_slots(keys, self._pilots))
        ]

        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        # Merge table: left id -> right id -> merged id. The extra last entry is for _NO_TOKEN.
        self._merges: list[dict[int, int]] = [{} for _ in range(len(self._tokens) + 1)]
        for token, rank in ranks.items():
            for split_pos in range(1, len(token)):
                if token[:split_pos] in ranks and token[split_pos:] in ranks:
                    self._merges[ranks[token[:split_pos]]][
                        ranks[token[split_pos:]]
                    ] = rank

    def __call__(self, strings: list[str]) -> list[list[int]]:
        pre_tokenized = [self._pattern.findall(string) for string in strings]
        unique_pre_tokens = list(set(chain.from_iterable(pre_tokenized)))
        raw_bytes = [pre_token.encode() for pre_token in unique_pre_tokens]
        ids = {
            pre_token: self.merge(data) if token_id == _NO_TOKEN else [token_id]
            for pre_token, data, token_id in zip(
                unique_pre_tokens, raw_bytes, self.whole_tokens(raw_bytes), strict=True
            )
        }
        return [
            [token for pre_token in parts for token in ids[pre_token]]
            for parts in pre_tokenized
        ]

    def whole_tokens(self, pre_tokens: list[bytes]) -> list[int]:
        """Look up the id of each pre-token, returning -1 for those not in the vocabulary."""
        candidates = self._slot_ids[
            lookup_slots(_hash_values(pre_tokens), self._pilots)
        ]
        is_match = pc.equal(
            self._tokens.take(candidates), pa.array(pre_tokens, pa.binary())
        )
        return np.where(is_match, candidates, _NO_TOKEN).tolist()

    def merge(self, data: bytes) -> list[int]:
        """Merge adjacent token pairs, lowest rank first, until no more merges apply."""
        merges, size = self._merges, len(data)
        # The trailing sentinel also acts as the leading sentinel via index -1.
        ids = [self._byte_ids[byte] for byte in data] + [_NO_TOKEN]
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, left)
            for left in range(size - 1)
            if (rank := merges[ids[left]].get(ids[left + 1])) is not None
        ]
        heapify(heap)
        while heap:
            merged_id, left = heappop(heap)
            right = next_pos[left]
            if merges[ids[left]].get(ids[right]) != merged_id:
                continue
            ids[left], ids[right] = merged_id, _NO_TOKEN
            successor = next_pos[left] = next_pos[right]
            prev_pos[successor] = left
            if (rank := merges[merged_id].get(ids[successor])) is not None:
                heappush(heap, (rank, left))
            if (rank := merges[ids[prev_pos[left]]].get(merged_id)) is not None:
                heappush(heap, (rank, prev_pos[left]))
        return [token for token in ids if token != _NO_TOKEN]


def _hash_values(values: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _encode_and_decode(
    encoder: WordCache, tokens: pa.Array, texts: pa.Array
) -> pa.StructArray:
    ids = encoder(texts)
    return pa.StructArray.from_arrays(
        [ids, _decode_batch(tokens, ids)], ["ids", "decoded"]
    )


def _decode_batch(tokens: pa.Array, lists: pa.ListArray) -> pa.Array:
    ids = lists.flatten().fill_null(_NO_TOKEN).to_numpy()
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    row_offsets = lengths_to_offsets(lists.value_lengths().fill_null(0))
    data, byte_offsets = get_bytes_and_offsets(token_bytes)
    unknown_counts = np.diff(
        np.searchsorted(np.flatnonzero(token_bytes.is_null()), row_offsets)
    )
    is_decodable = pc.and_(lists.is_valid(), pa.array(unknown_counts == 0))
    return pc.if_else(
        is_decodable, to_binary_array(data, byte_offsets[row_offsets]), None
    )
