"""Tests for Merkle tree fingerprints: root hashes detect changes and subtree hashes locate them."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from doorplate.llm.fingerprints import compare_trees, with_merkle_tree, locate_edits
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    physical_plan,
    with_clashing_columns,
)


def hash_level(level, content):
    return sha256(f"{level}:{content}".encode()).hexdigest()


def reference_root_hash(text):
    sections = [""]
    for paragraph in (text or "").split("\n"):
        leaf_hashes = (
            hash_level("sentence", sentence)
            for sentence in re.split(r"(?<=[.!?] )", f"{paragraph}\n")
        )
        sections[-1] += (
            paragraph_hash := hash_level("sentences", "".join(leaf_hashes))
        )
        if paragraph_hash < "4" or not paragraph:
            sections.append("")
    return hash_level(
        "sections",
        "".join(hash_level("paragraphs", section) for section in sections if section),
    )


def collect_edits(spark, pairs):
    versions = (
        with_merkle_tree(make_documents(spark, enumerate(texts)))
        for texts in zip(*pairs)
    )
    return locate_edits(*versions).orderBy("doc_id").collect()


def test_root_hashes_match_reference_for_edge_case_rows(spark):
    docs = make_documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (4, "a"), (None, "A. B? \n")]
    )
    trees = with_merkle_tree(with_clashing_columns(docs, "tree", "hash", "x"))
    rows = collect_sorted_rows(trees, "text", "tree.root", "tree.size")
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and "Python" not in physical_plan(
        trees
    )
    assert all(
        (root, size) == (reference_root_hash(text), len(text or "") + 1)
        for text, root, size in rows
    )


def test_locates_added_and_removed_paragraphs(spark):
    lines = [f"paragraph {n}" for n in range(40)]
    edited_lines = [*lines[:5], "new", *lines[5:20], "other", *lines[21:39]]
    pairs = [
        ("\n".join(lines), "\n".join(edited_lines)),
        (None, ""),
        ("a", "b"),
        ("a\nb", "b\na"),
    ]
    edited, empty, disjoint, reordered = collect_edits(spark, pairs)
    assert (edited.same, edited.removed, edited.added) == (False, [20, 39], [5, 21])
    assert (empty.same, empty.likeness, empty.removed) == (True, 1, [])
    assert (disjoint.likeness, reordered.same, reordered.likeness) == (0, False, 1)


def test_similarity_is_length_weighted_dice_coefficient_of_paragraphs(spark):
    rng = random.Random(1)
    paragraphs = ["", "a", "bb", "ccc", "dddd", "é" * 9]
    versions = [
        [rng.choices(paragraphs, k=rng.randint(1, 15)) for _ in "ab"]
        for _ in range(200)
    ]
    edits = collect_edits(
        spark, [["\n".join(lines) for lines in pair] for pair in versions]
    )
    for (old, new), row in zip(versions, edits, strict=True):
        assert Counter(old[n] for n in row.removed) == Counter(old) - Counter(new)
        assert Counter(new[n] for n in row.added) == Counter(new) - Counter(old)
        shared_chars = sum(
            len(line) + 1 for line in (Counter(old) & Counter(new)).elements()
        )
        assert row.likeness == pytest.approx(
            2 * shared_chars / sum(len(line) + 1 for line in old + new)
        )


def test_similarity_counts_unchanged_sentences_in_edited_paragraph(spark):
    [row] = collect_edits(spark, [("One. Two. Old.", "One. Two. New.")])
    assert (row.removed, row.added, row.likeness) == ([0], [0], pytest.approx(2 / 3))


def test_insertion_preserves_later_section_hashes(spark):
    text = "\n".join(f"paragraph {n}" for n in range(100))
    trees = with_merkle_tree(
        make_documents(spark, [(1, text), (2, f"inserted\n{text}")])
    )
    (_, old_hashes), (_, new_hashes) = collect_sorted_rows(
        trees, "doc_id", "tree.sections.hash"
    )
    assert len(old_hashes) > 10 and old_hashes[1:] == new_hashes[1 - len(old_hashes) :]


def test_locates_edits_in_large_document(spark):
    old = [str(n) for n in range(100_000)]
    new = [line if n % 2 else f"{line}!" for n, line in enumerate(old)]
    [row] = collect_edits(spark, [("\n".join(old), "\n".join(new))])
    assert row.removed == row.added == list(range(0, 100_000, 2))


def test_empty_input_and_null_tree(spark):
    assert with_merkle_tree(make_documents(spark, [])).collect() == []
    trees = with_merkle_tree(make_documents(spark, [(1, "a")]))
    null_tree = F.when(F.col("doc_id") < 0, F.col("tree"))
    assert trees.select(compare_trees(F.col("tree"), null_tree)).first()[0] is None
