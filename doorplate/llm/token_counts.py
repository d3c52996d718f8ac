"""Count greedy WordPiece tokens in linear time without materializing them.

This is a count-only variant of LinMaxMatch (Song et al., 2021). Each word is matched against a
vocabulary trie. When no edge matches, a failure link continues the match without backtracking, and
a precomputed count gives the number of tokens emitted by following that link.
"""

from collections import deque
from collections.abc import Iterable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from doorplate.llm.batches import lengths_to_offsets, batched_udf, valid_utf8_text
from doorplate.llm.word_memo import WordCache

CONTINUATION_PREFIX = "##"
COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
# A word is a single punctuation mark or symbol, or a run of other non-whitespace characters.
WORD_PATTERN = r"[^\s\p{P}\p{S}]+|\S"

_WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_ROOT, _CONTINUATION_ROOT, _DEAD_END = 0, 1, -1


def read_word_pieces(path: str) -> list[str]:
    """Read a local vocabulary, with continuation pieces prefixed by ``##``.

    The file has one piece per line or is a SentencePiece ``.model``. For a model, word-initial
    pieces are those with the word-start marker, plus all single-character pieces.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    pieces = model.id_to_piece(ids)
    initial = {
        p.removeprefix(_WORD_START_MARKER)
        for p in pieces
        if p[0] == _WORD_START_MARKER or len(p) == 1
    }
    continuations = {
        CONTINUATION_PREFIX + p for p in pieces if p[0] != _WORD_START_MARKER
    }
    return sorted((initial | continuations) - {""})


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each row's full ``text``.

    A word that greedy matching cannot tokenize is unknown and counts as one token. Word length is
    unlimited. Null or empty text gives zero counts. All rows, including duplicates, and all columns
    are preserved, except that existing count columns are overwritten. No shuffle is required.
    """
    count_batch = partial(_count_batch_tokens, WordCache(LongestMatchCounter(pieces)))
    schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    counts = batched_udf(docs.sparkSession, count_batch, schema)(valid_utf8_text())
    return docs.withColumns({name: counts[name] for name in COUNT_COLUMNS})


def token_totals(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate document, word and token counts per group (e.g. source), including null keys."""
    totals = counts_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_documents"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in COUNT_COLUMNS),
    )
    return totals.withColumn("tokens_per_word", F.try_divide("n_tokens", "n_words"))


class LongestMatchCounter:
    """Counts the WordPiece tokens per word for each string in a batch."""

    def __init__(self, pieces: Iterable[str]):
        self._pattern = regex.compile(WORD_PATTERN)
        self._edges: list[dict[str, int]] = [{}, {}]
        terminals = {self._insert(piece) for piece in pieces}
        self._links = [_DEAD_END] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for char, node in self._edges[parent].items():
                failure = (
                    (_CONTINUATION_ROOT, 1)
                    if node in terminals
                    else self._fail(parent, char)
                )
                self._links[node], self._popped[node] = failure
                queue.append(node)

    def __call__(self, strings: list[str]) -> list[list[int]]:
        return [
            [self.length(word) for word in self._pattern.findall(text)]
            for text in strings
        ]

    def length(self, word: str) -> int:
        """Return the number of tokens in a word, or 0 if it is unknown."""
        edges, node, num_tokens = self._edges, _ROOT, 0
        for char in word:
            if char in edges[node]:
                node = edges[node][char]
                continue
            node, popped = self._fail(node, char)
            if node == _DEAD_END:
                return 0
            num_tokens += popped
        while node not in (_CONTINUATION_ROOT, _DEAD_END):
            node, num_tokens = self._links[node], num_tokens + self._popped[node]
        return 0 if node == _DEAD_END else num_tokens

    def _fail(self, node: int, char: str) -> tuple[int, int]:
        """Follow failure links until ``char`` matches; return the next node and tokens popped."""
        popped = 0
        while True:
            node, popped = self._links[node], popped + self._popped[node]
            if node == _DEAD_END:
                return _DEAD_END, 0
            if char in self._edges[node]:
                return self._edges[node][char], popped

    def _insert(self, piece: str) -> int:
        node = _CONTINUATION_ROOT if piece.startswith(CONTINUATION_PREFIX) else _ROOT
        for char in piece.removeprefix(CONTINUATION_PREFIX):
            node = self._edges[node].setdefault(char, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node


def _count_batch_tokens(word_lengths: WordCache, texts: pa.Array) -> pa.StructArray:
    lengths_by_text = word_lengths(texts)
    lengths = lengths_by_text.values.to_numpy()
    offsets = lengths_by_text.offsets.to_numpy()
    per_word = (np.ones_like(lengths), np.maximum(lengths, 1), lengths == 0)
    return pa.StructArray.from_arrays(
        [np.diff(lengths_to_offsets(x)[offsets]) for x in per_word], COUNT_COLUMNS
    )
