"""Cached per-word encoding produces the same token IDs as encoding the full text."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doorplate.llm import word_memo
from doorplate.llm.batches import iter_batch_slices
from doorplate.llm.queries import get_tokenizer_path
from doorplate.llm.tokenizing import DocumentTokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, reference_token_ids, make_random_text

EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.text("  \n\n\t\r.,'stA1é\u0301\u00a0\u2003\x85\x1c\u0338=Σ", max_size=14)
)


def encode_to_id_lists(tokenizer, texts):
    ids, offsets = tokenizer(pa.array([text or "" for text in texts], pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:])[:-1]]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding(name):
    tokenizer = DocumentTokenizer(get_tokenizer_path(name), 2)
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    assert encode_to_id_lists(tokenizer, EDGE_CASE_TEXTS) == reference_token_ids(
        name, EDGE_CASE_TEXTS, 2
    )

    @settings(max_examples=400, deadline=None, database=None)
    @given(EDGE_CASE_TEXTS_STRATEGY)
    def assert_matches_reference(texts):
        assert encode_to_id_lists(tokenizer, texts) == [
            [*reference.encode(text).ids, 2] for text in texts
        ]

    assert_matches_reference()


def test_context_dependent_tokenizer_falls_back_to_full_text(tmp_path):
    config = json.loads(Path(get_tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixing.json"
    path.write_text(json.dumps(config))
    expected = Tokenizer.from_file(str(path)).encode("one, two.\nthree").ids
    assert encode_to_id_lists(
        DocumentTokenizer(str(path), 2), ["one, two.\nthree"]
    ) == [[*expected, 2]]


def test_cache_encodes_each_word_once_and_evicts_when_full(monkeypatch):
    cache_misses = []
    cache = word_memo.WordCache(
        lambda words: cache_misses.extend(words) or [[len(w)] for w in words]
    )
    assert cache(pa.array(["a bb bb", "", "a"])).to_pylist() == [[1, 3, 3], [], [1]]
    cache(pa.array(["a bb"]))
    assert cache_misses == ["a", " bb"]

    monkeypatch.setattr(word_memo, "_MEMO_BYTES", 1000)
    cache(pa.array([make_random_text(0, 500)]))
    cache_misses.clear()
    assert cache(pa.array(["a bb"])).to_pylist() == [[1, 3]] and cache_misses == [
        "a",
        " bb",
    ]


def test_large_batch_is_split_into_bounded_slices():
    texts = pa.array(["x" * 1_000_000] * 10 + ["", None])
    batches = [texts[batch_slice] for batch_slice in iter_batch_slices(texts)]
    assert (
        pa.concat_arrays(batches) == texts
        and max(batch.nbytes for batch in batches) < 5_000_000
    )
