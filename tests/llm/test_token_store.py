"""A token store returns the tokens written for each key, and nothing for unknown keys."""

import zlib
from itertools import accumulate

import numpy as np
import pytest

from doorplate.llm import queries
from doorplate.llm.token_store import TokenStore, write_store
from doorplate.llm.tokenizing import DocumentTokenizer
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    read_sample_texts,
    with_clashing_columns,
)

VOCABULARY_FILE = "byte_bpe_50k.json"
TEXTS = {
    -(2**63): "least",
    **dict(zip(range(-20, 999, 7), EDGE_CASE_TEXTS)),
    2**63 - 1: "z",
}


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer(queries.get_tokenizer_path(VOCABULARY_FILE), 2)


@pytest.fixture(scope="module")
def ids():
    return dict(
        zip(TEXTS, reference_token_ids(VOCABULARY_FILE, TEXTS.values(), 2), strict=True)
    )


@pytest.fixture(scope="module")
def folder(spark, tokenizer, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "a store"
    rows = [*TEXTS.items(), (None, "no key"), (2**63 - 1, "z"), (2**63 - 1, "zz")]
    docs = with_clashing_columns(make_documents(spark, rows), "shard", "part")
    write_store(docs, str(store_dir), tokenizer)
    return store_dir


def test_shards_contain_raw_token_ids_in_key_order(folder, ids):
    shard_names = [name for name, _ in TokenStore.open(str(folder)).shards if name]
    raw_ids = np.concatenate(
        [np.fromfile(folder / name, "<u2") for name in shard_names]
    )
    assert len(shard_names) > 1 and raw_ids.tolist() == [
        token for key in sorted(ids) for token in ids[key]
    ]


def test_point_lookup_works_without_spark(folder, ids):
    store = TokenStore.open(str(folder))
    assert {key: store.get(key).tolist() for key in ids} == ids
    assert all(store.get(key) is None for key in range(1000, 1200))


def test_fetch_skips_unknown_null_and_duplicate_keys(spark, folder, ids):
    keys = make_documents(
        spark, [(key, None) for key in (None, 1, 1, 50, *range(1000, 1200))]
    )
    offsets = dict(zip(ids, accumulate(map(len, ids.values()), initial=0)))
    assert collect_sorted_rows(TokenStore.open(str(folder)).fetch(keys)) == [
        (key, offsets[key], len(ids[key]), np.array(ids[key], "<u4").tobytes())
        for key in (1, 50)
    ]


def test_ignores_shard_files_from_failed_attempts(folder, ids):
    (folder / "shards" / "000000-unfinished.ids").write_bytes(b"\x01")
    assert TokenStore.open(str(folder)).get(-(2**63)).tolist() == ids[-(2**63)]


def test_large_vocab_uses_wider_id_dtype(spark, tmp_path):
    large_vocab_tokenizer = DocumentTokenizer(
        queries.get_tokenizer_path(VOCABULARY_FILE), 70_000
    )
    store = write_store(
        make_documents(spark, [(1, "a")]),
        str(tmp_path / "store"),
        large_vocab_tokenizer,
    )
    assert store.get(1).tolist() == [64, 70_000]


def test_empty_input_overwrites_existing_store(spark, tmp_path, tokenizer):
    docs = make_documents(spark, [(1, "a")])
    write_store(docs, str(tmp_path / "store"), tokenizer)
    store = write_store(make_documents(spark, []), str(tmp_path / "store"), tokenizer)
    assert store.get(1) is None and store.fetch(docs).collect() == []


def test_query_on_sample_data(spark, sample_dir):
    texts = dict(sorted(read_sample_texts(sample_dir).items()))
    ids_per_doc = reference_token_ids(VOCABULARY_FILE, texts.values(), 2)
    assert collect_sorted_rows(queries.stored_tokens(spark, sample_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, ids, start in zip(
            texts, ids_per_doc, accumulate(map(len, ids_per_doc), initial=0)
        )
    ]
