"""Tests that byte-level BPE matches tiktoken's token ids and decodes back to the input."""

from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from doorplate.llm import byte_bpe, queries
from doorplate.llm.word_memo import WordCache
from doorplate.sources.tables import literal_table
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    physical_plan,
    read_sample_texts,
    with_clashing_columns,
)

EDGE_CASE_CHARS = "  \n\t.,'stlA1é\xa0\x85\x1c"


def make_reference_encoding(ranks):
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(queries.get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_for_arbitrary_text(name):
    ranks = byte_bpe.read_ranks(queries.get_tokenizer_path(name))
    encoder = WordCache(byte_bpe.Encoder(ranks))
    reference = make_reference_encoding(ranks)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(st.text(EDGE_CASE_CHARS) | st.text(st.characters(max_codepoint=0x4FF)))
    )
    def assert_matches_reference(texts):
        ids = encoder(pa.array(texts, pa.string())).to_pylist()
        assert ids == [reference.encode_ordinary(text) for text in texts]

    assert_matches_reference()


def test_perfect_hash_resolves_vocabulary_and_rejects_unknown_tokens(ranks):
    encoder = byte_bpe.Encoder(ranks)
    assert encoder.whole_tokens(list(ranks)) == list(ranks.values())
    assert encoder.whole_tokens([b" qzxqzx", b"\xff\xfe"]) == [-1, -1]


def test_round_trip_preserves_edge_case_rows(spark, ranks):
    docs = make_documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (4, "a"), (None, "no id")]
    )
    docs = with_clashing_columns(docs, "ids", "decoded")
    result = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    reference = make_reference_encoding(ranks)
    assert len(result) == len(EDGE_CASE_TEXTS) + 2
    assert byte_bpe.round_trip(docs, ranks).collect() == result
    for row in result:
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode() and row["a.b"] == "a.b"


def test_out_of_vocabulary_ids_decode_to_null(spark, ranks):
    token_ids = [[64], None, [], [64, None], [-1], [10**6], [65, 64]]
    df = literal_table(spark, enumerate(token_ids), "n int, ids array<int>")
    decoded = [
        data
        for _, data in collect_sorted_rows(byte_bpe.decode(df, ranks), "n", "decoded")
    ]
    assert decoded == [b"a", None, b"", None, None, None, b"ba"]


def test_invalid_utf8_bytes_are_replaced(spark, ranks):
    docs = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert byte_bpe.round_trip(docs, ranks).first().decoded == "a\ufffd".encode()


def test_empty_input(spark, ranks):
    assert (
        byte_bpe.decode(
            byte_bpe.encode(make_documents(spark, []), ranks), ranks
        ).collect()
        == []
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir, ranks):
    reference = make_reference_encoding(ranks)
    expected = []
    for doc_id, text in sorted(read_sample_texts(sample_dir).items()):
        ids = reference.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    result = queries.bpe_round_trip(spark, sample_dir)
    assert collect_sorted_rows(result) == expected and "Exchange" not in physical_plan(
        result
    )
