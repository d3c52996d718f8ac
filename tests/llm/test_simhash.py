"""Fingerprints match a reference SimHash, and the trie join matches an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from doorplate.llm import queries, simhash
from doorplate.llm.hamming_trie import HammingTries, find_spanning_edges
from doorplate.sources.tables import literal_table
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    read_sample_texts,
    with_clashing_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance=4):
    components = {doc_id: doc_id for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= max_distance:
            min_id, max_id = sorted([components[left], components[right]])
            if min_id != max_id:
                components = {
                    key: min_id if c == max_id else c for key, c in components.items()
                }
    return components


def make_clustered_fingerprints(seed, count):
    """Generate a dense cluster, a long chain of neighbours, and isolated fingerprints."""
    rng = random.Random(seed)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(count):
        chain.append(flip_bits(chain[-1], rng.choice([4, 4, 4, 4, 5])))
    cluster = [flip_bits(centre, rng.randint(0, 6)) for _ in range(count)]
    return [
        *cluster,
        *chain,
        *(rng.getrandbits(64) for _ in range(count)),
        0,
        2**64 - 1,
        2**63,
    ]


@pytest.mark.parametrize("budget", [0, 1, 4, 7])
def test_self_join_emits_each_pair_within_distance_once_per_trie(budget):
    tries = [sorted(set(make_clustered_fingerprints(seed, 150))) for seed in (1, 2)] + [
        [5],
        [5, 7],
    ]
    offsets = np.cumsum([0, *map(len, tries)])
    values = [value for trie in tries for value in trie]
    pairs = np.hstack(
        list(HammingTries(np.array(values, np.uint64), offsets).close_leaves(budget))
    )
    assert sorted(map(tuple, np.sort(pairs.T).tolist())) == [
        (left, right)
        for start, end in zip(offsets, offsets[1:])
        for left, right in combinations(range(start, end), 2)
        if (values[left] ^ values[right]).bit_count() <= budget
    ]


def test_dense_trie_yields_spanning_tree():
    edges = find_spanning_edges(
        np.arange(2048, dtype=np.uint64), np.array([0, 2048]), 4
    )
    assert edges.tolist() == [[0] * 2047, list(range(1, 2048))]


@pytest.mark.parametrize("trie_size", [2048, 40])
def test_components_are_independent_of_trie_partitioning(spark, request, trie_size):
    if trie_size == 40:
        request.getfixturevalue("large_scale")
    fingerprints = make_clustered_fingerprints(3, 300)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = literal_table(spark, enumerate(signed), "doc_id bigint, fingerprint bigint")
    result = simhash.with_components(df, trie_size=trie_size)
    expected = reference_connected_components(dict(enumerate(fingerprints)))
    assert dict(collect_sorted_rows(result, "doc_id", "component_id")) == expected


def test_edge_case_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "One two", "ONE\t\ttwo\r\n", "a b c d e", "É é"]
    docs = with_clashing_columns(make_documents(spark, enumerate(texts)), "fingerprint")
    result = simhash.simhash(docs)
    unsigned = [
        value % 2**64
        for _, value in collect_sorted_rows(result, "doc_id", "fingerprint")
    ]
    assert unsigned == [reference_simhash(text) for text in texts]


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = make_random_text(1, 3000)
    rows = [
        (5, long_text),
        (2, f"{long_text} more"),
        (2, f"{long_text} more"),
        (None, long_text),
        (None, make_random_text(2, 50)),
    ]
    docs = make_documents(
        spark, [*rows, (7, None), (8, " "), (9, make_random_text(3, 50))]
    )
    docs = with_clashing_columns(docs, "fingerprint", "component_id", "row_key")
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id") == [(None,), (2,), (7,), (9,)]


def test_empty_input(spark):
    assert simhash.find_near_duplicates(make_documents(spark, [])).collect() == []


def test_query_on_sample_data(spark, sample_dir):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    components = reference_connected_components(fingerprints)
    expected = sorted(
        (key, f"{value:016x}", components[key]) for key, value in fingerprints.items()
    )
    assert (
        collect_sorted_rows(queries.simhash_components(spark, sample_dir)) == expected
    )
