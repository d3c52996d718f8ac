"""Packing places every chunk, without gaps or overlaps, in a near-minimal number of sequences."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorplate.llm import packing, queries
from doorplate.llm.packing_plan import plan_packing, round_up_lengths
from doorplate.llm.tokenizing import DocumentTokenizer
from doorplate.sources.tables import literal_table
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    read_sample_texts,
    with_clashing_columns,
)


def count_sequences(positions, capacity):
    """Count the sequences, asserting that each is contiguous and within capacity."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(positions):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return len(end_offsets)


def expand_placements(plan):
    return [
        (
            p.first_sequence + n // p.per_sequence,
            p.offset + n % p.per_sequence * p.length,
            p.length,
        )
        for p in plan
        for n in range(p.count)
    ]


def expected_chunks(texts, capacity):
    ids_per_doc = reference_token_ids(
        "word_bpe_49k.json", [text for _, text in texts], 1
    )
    return [
        (
            doc_id,
            start // capacity,
            start,
            np.array(ids[start : start + capacity], "<u4").tobytes(),
        )
        for (doc_id, _), ids in zip(texts, ids_per_doc, strict=True)
        for start in range(0, len(ids), capacity)
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer(queries.get_tokenizer_path("word_bpe_49k.json"), 1)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 60), max_size=200),
    st.sampled_from([0, 0.1, 0.25]),
    st.integers(1, 30),
)
def test_plan_places_every_chunk(lengths, small_fraction, num_groups):
    positions = expand_placements(
        plan_packing(Counter(lengths), 60, small_fraction, num_groups)
    )
    assert sorted(length for *_, length in positions) == sorted(lengths)
    count_sequences(positions, 60)


def test_lengths_are_rounded_up_in_equal_sized_groups():
    groups = round_up_lengths({90: 1, 80: 3, 70: 1, 60: 4}, 3)
    assert {size: list(group) for size, group in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 1), (70, 1), (60, 1)],
        60: [(60, 3)],
    }


def test_configuration_packing_beats_best_fit_on_adversarial_input():
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        count_sequences(expand_placements(plan_packing(counts, 100, 1, 1)), 100) == 1100
    )
    assert (
        count_sequences(expand_placements(plan_packing(counts, 100, 0.2, 5)), 100)
        == 900
    )


def test_plan_size_is_bounded_for_large_corpus():
    counts = {length: 10**12 // (length + 200) ** 2 for length in range(1, 4097)}
    plan = plan_packing(counts, 4096, 0.25, 512)
    num_sequences = max(p.first_sequence + p.count // p.per_sequence for p in plan)
    assert len(plan) < 30_000
    assert (
        num_sequences
        < 1.002 * sum(length * count for length, count in counts.items()) / 4096
    )


def test_handles_skew_invalid_lengths_and_column_name_collisions(spark):
    rng = random.Random(0)
    lengths = [37] * 1000 + [rng.randint(1, 100) for _ in range(2000)]
    rows = [*enumerate(lengths), (0, 37), (None, 37), (1, None), (2, 0), (3, 101)]
    chunks = literal_table(spark, rows, "doc_id bigint, length bigint")
    chunks = chunks.selectExpr("*", "map(1, 2) AS meta")
    packed = packing.pack_sequences(
        with_clashing_columns(chunks, "offset", "rank", "lot", "n", "draw"), 100
    )
    positions = collect_sorted_rows(packed, "sequence_id", "offset", "length")
    assert positions[:3] == [(None, None, None), (None, None, 0), (None, None, 101)]
    assert len(positions) == len(rows) and packed.first()["rank"] == "rank"
    best_fit_baseline = expand_placements(
        plan_packing(Counter([*lengths, 37, 37]), 100, 1, 1)
    )
    assert count_sequences(positions[3:], 100) <= 1.002 * count_sequences(
        best_fit_baseline, 100
    )


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer):
    texts = sorted([*enumerate(EDGE_CASE_TEXTS), (4, "a")])
    packed = packing.pack_sequences(
        packing.chunk_documents(make_documents(spark, texts), tokenizer, 64), 64
    )
    expected = expected_chunks(texts, 64)
    assert collect_sorted_rows(packed, "doc_id", "piece", "start", "ids") == expected
    actual = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in packing.assemble_sequences(packed).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length]
        )
    ]
    assert sorted(actual) == sorted((doc_id, ids) for doc_id, *_, ids in expected)


def test_document_at_exact_capacity_is_not_split(spark, tokenizer):
    chunks = packing.chunk_documents(
        make_documents(spark, [(1, "a " * 7), (None, "a " * 8)]), tokenizer, 8
    )
    assert collect_sorted_rows(chunks, "doc_id", "length") == [
        (None, 1),
        (None, 8),
        (1, 8),
    ]


def test_empty_input(spark, tokenizer):
    assert (
        packing.pack_sequences(
            packing.chunk_documents(make_documents(spark, []), tokenizer)
        ).collect()
        == []
    )


def test_query_on_sample_data(spark, sample_dir):
    expected = expected_chunks(sorted(read_sample_texts(sample_dir).items()), 4096)
    result = queries.packed_pieces(spark, sample_dir)
    expected_rows = [
        (*chunk, len(ids) // 4, zlib.crc32(ids)) for *chunk, ids in expected
    ]
    assert (
        collect_sorted_rows(result, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected_rows
    )
    lower_bound = sum(length for *_, length, _ in expected_rows) / 4096
    assert (
        count_sequences(
            collect_sorted_rows(result, "sequence_id", "offset", "length"), 4096
        )
        < lower_bound + 2
    )
