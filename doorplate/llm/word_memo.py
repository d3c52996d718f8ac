"""Per-word caching of text conversions, since most words in a corpus are repeats."""

import string
from collections.abc import Callable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorplate.llm.batches import to_binary_array, get_bytes_and_offsets

INT_LIST_TYPE = pa.list_(pa.int32())

_MEMO_BYTES = 48 << 20
_WORDS_PER_CALL = 256
_BYTES = np.arange(256)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_NON_SPACE_START = (_BYTES > 0x20) & ~np.isin(_BYTES, _MULTIBYTE_SPACE_LEAD_BYTES)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words, returning the words and each text's offset into them.

    A word starts at a space not followed by whitespace, at a comma or full stop after a letter,
    or at a newline after a visible character. No split is made if the adjacent byte is ambiguous.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_word_start = np.zeros(len(data) + 1, bool)
    for delimiter, neighbour_offset, allowed in (
        (" ", 1, _IS_NON_SPACE_START),
        (",", -1, _IS_LETTER),
        (".", -1, _IS_LETTER),
        ("\n", -1, _IS_VISIBLE),
    ):
        positions = np.flatnonzero(data[1:-1] == ord(delimiter)) + 1
        is_word_start[positions] = allowed[data[positions + neighbour_offset]]
    # Don't split at a text's last byte, because the lookahead byte belongs to the next text.
    is_word_start[offsets - 1] = False
    is_word_start[offsets] = True
    boundaries = np.flatnonzero(is_word_start)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class WordCache:
    """Converts texts to integer lists by converting each word and concatenating the results.

    ``convert`` must not depend on context across the boundaries from :func:`split_words`. It is
    only called on cache misses. The cache is cleared whenever it exceeds its size limit.
    """

    def __init__(
        self,
        convert: Callable[[list[str]], list[list[int]]],
        kind: pa.DataType = INT_LIST_TYPE,
    ):
        self._convert, self._kind = convert, kind
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = split_words(texts)
        encoded = words.dictionary_encode()
        cache_indices = self._entries(encoded.dictionary)
        word_results = self._results.take(cache_indices[encoded.indices.to_numpy()])
        if self._words.nbytes + self._results.nbytes > _MEMO_BYTES:
            self._forget()
        return pa.ListArray.from_arrays(
            word_results.offsets.take(text_offsets), word_results.values
        )

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Add any missing words to the cache and return each word's cache index."""
        matches = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        strings = new_words.cast("string").to_numpy(zero_copy_only=False).tolist()
        batches = batched(strings, _WORDS_PER_CALL)
        results = [
            pa.array(self._convert(list(batch)), self._kind) for batch in batches
        ]
        self._words, self._results = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._results, *results]),
        )
        return cache_indices

    def _forget(self) -> None:
        self._words, self._results = pa.array([], pa.binary()), pa.array([], self._kind)
