"""Tokenize text with a ``tokenizers`` file, for the operators that pack and store token ids."""

import json
import os
from functools import partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from doorplate.llm.word_memo import INT_LIST_TYPE, WordCache

# Tokenizer pipeline steps that never depend on context across WordCache's word boundaries.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class DocumentTokenizer:
    """Encodes whole documents without special tokens and appends ``end_id`` to each.

    Special token strings inside a document are encoded as plain text. If the tokenizer's config
    shows that words are encoded independently, token ids are cached per distinct word.
    """

    def __init__(self, path: str, end_id: int):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        self._convert = partial(_encode_batch, tokenizer)
        self._memo = (
            WordCache(self._convert)
            if _supports_wordwise_encoding(json.loads(tokenizer.to_str()))
            else None
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids as little-endian uint32, and the per-text offsets."""
        if self._memo:
            id_lists = self._memo(texts)
        else:
            id_lists = pa.array(self._convert(texts.to_pylist()), INT_LIST_TYPE)
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(
            id_lists.values.to_numpy().astype("<u4"), offsets[1:], self.end_id
        )
        return ids, offsets + np.arange(len(offsets))


def _encode_batch(library: Tokenizer, strings: list[str]) -> list[list[int]]:
    # Each Spark task gets one core, so disable the tokenizer's own thread pool.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Set on every call because this flag does not survive pickling.
    library.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in library.encode_batch_fast(strings, add_special_tokens=False)
    ]


def _supports_wordwise_encoding(config: dict) -> bool:
    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return stage.get(steps_key, [stage]) if stage else []

    def matches_any(step: dict, allowed: tuple[dict, ...]) -> bool:
        return any(settings.items() <= step.items() for settings in allowed)

    normalizers = get_steps(config["normalizer"], "normalizers")
    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(matches_any(step, _WORDWISE_NORMALIZERS) for step in normalizers)
        and any(
            matches_any(step, _WORDWISE_PRE_TOKENIZERS) for step in pre_tokenizers[:1]
        )
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(token["special"] for token in config["added_tokens"])
        and not config["model"].get("dropout")
    )
