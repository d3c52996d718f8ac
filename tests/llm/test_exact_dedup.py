"""Tests for exact text deduplication using the extendible hash index."""

import pytest

from doorplate.llm import queries
from doorplate.llm.exact_dedup import (
    TextIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    run_duckdb_query,
    with_clashing_columns,
)

REFERENCE_SQL = queries.get_reference_sql("exact_duplicate_groups")
TEXTS = [
    *EDGE_CASE_TEXTS,
    "A",
    "a ",
    *["hot"] * 100,
    *(f"text {n % 150}" for n in range(200)),
]


def assert_matches_sql_definition(result, docs):
    assert collect_sorted_rows(result.drop("row_key")) == run_duckdb_query(
        REFERENCE_SQL, documents=docs
    )


def test_buckets_split_until_within_capacity(spark, tmp_path, large_scale):
    docs = make_documents(spark, enumerate(TEXTS))
    index = TextIndex(spark, str(tmp_path), 6)
    assert_matches_sql_definition(index.add(docs), docs)
    directory = index.directory().collect()
    assert max(bucket["keys"] for bucket in directory) <= 6
    assert len({bucket.depth for bucket in directory}) > 1
    assert sum(2.0**-bucket.depth for bucket in directory) == 1


@pytest.mark.parametrize("key_bits", [2, 7])
def test_hash_collisions_are_resolved_by_chaining(spark, tmp_path, key_bits):
    docs = make_documents(spark, enumerate(TEXTS))
    index = TextIndex(spark, str(tmp_path), 30, key_bits)
    assert_matches_sql_definition(index.add(docs), docs)
    assert index.entries().filter("link > 2").count() > 0


def test_incremental_batch_rewrites_only_affected_buckets(spark, tmp_path):
    TextIndex(spark, str(tmp_path), 16).add(make_documents(spark, enumerate(TEXTS)))
    index = TextIndex(spark, str(tmp_path), 16)
    result = index.add(make_documents(spark, [(-1, "hot"), (900, "A"), (901, "new")]))
    assert collect_sorted_rows(result, "doc_id", "keep_id", "group_size") == [
        (-1, TEXTS.index("hot") + 99, 101),
        (900, 900, 2),
        (901, 901, 1),
    ]
    assert index.entries().count() == len({text or "" for text in TEXTS}) + 1
    assert (
        index.directory().filter("generation = 2").count()
        <= 4
        < index.directory().count()
    )


def test_batches_accumulate_across_bucket_splits_and_generation_cleanup(
    spark, tmp_path
):
    index = TextIndex(spark, str(tmp_path), 40)
    rows = list(enumerate(TEXTS))
    for batch in ([], rows[:20]):
        index.add(make_documents(spark, batch))
    last_batch_rows = collect_sorted_rows(
        index.add(make_documents(spark, rows[20:])).drop("row_key")
    )
    assert (
        last_batch_rows
        == run_duckdb_query(REFERENCE_SQL, documents=make_documents(spark, rows))[20:]
    )
    assert [path.name for path in tmp_path.glob("generation-*")] == [
        "generation-000003"
    ]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
        (1, "c"),
        (3, None),
        (4, ""),
    ]
    docs = with_clashing_columns(
        make_documents(spark, rows), "key", "kept", "row_key", "bucket"
    )
    assert collect_sorted_rows(
        find_exact_duplicates(docs).filter("keep_id = 2"),
        "doc_id",
        "group_size",
        "kept",
    ) == [
        (None, 4, False),
        (1, 4, False),
        (2, 4, True),
        (2, 4, True),
    ]
    deduplicated = drop_exact_duplicates(docs)
    assert (
        deduplicated.columns == docs.columns and deduplicated.first()["kept"] == "kept"
    )
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (None, "b"),
        (1, "c"),
        (2, "a"),
        (4, ""),
    ]


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    docs = queries.read_corpus(spark, sample_dir)
    assert_matches_sql_definition(
        queries.exact_duplicate_groups(spark, sample_dir), docs
    )
