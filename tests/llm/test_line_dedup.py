"""Tests that line deduplication removes common lines regardless of how the input is batched."""

import random

import pytest

from doorplate.llm import queries
from doorplate.llm.line_dedup import LineDeduplicator, drop_common_lines
from doorplate.llm.sorted_runs import SortedRuns
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    physical_plan,
    run_duckdb_query,
    with_clashing_columns,
)

SQL_DEFINITION = queries.get_reference_sql("deduplicated_lines")
FOOTER = "All rights reserved by the makers of this page"


def make_corpus():
    rng = random.Random(4)
    lines = [f"{n:040d}" for n in range(60)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
        "short",
    ]
    lines += [
        FOOTER,
        f"\t{FOOTER.upper()} \r",
        f"\u00a0{FOOTER}",
        f"\u00a0{FOOTER.lower()}",
    ] * 3
    random_texts = (
        "\n".join(rng.choices(lines, k=rng.randint(1, 7))) for _ in range(80)
    )
    return list(
        enumerate(
            [*EDGE_CASE_TEXTS, "\n".join([FOOTER, "kept"] * 20_000), *random_texts]
        )
    )


def assert_matches_sql_definition(cleaned, docs):
    digests = cleaned.selectExpr("doc_id", "n_lines", "n_dropped", "sha2(text, 256)")
    assert collect_sorted_rows(digests) == run_duckdb_query(
        SQL_DEFINITION, documents=docs
    )


def test_handles_out_of_order_batches_with_compaction_and_restarts(
    spark, tmp_path, large_scale
):
    rows = random.Random(5).sample(make_corpus(), len(make_corpus()))
    for batch_id in (0, 1, 2, 1, 3, 4):
        deduplicator = LineDeduplicator(SortedRuns(spark, str(tmp_path), fan_in=2))
        deduplicator.add(make_documents(spark, rows[batch_id::5]), f"batch {batch_id}")
    assert [len(level) for level in deduplicator.runs.levels] == [1, 0, 1]
    docs = make_documents(spark, rows)
    assert_matches_sql_definition(deduplicator.clean(docs), docs)
    assert "Exchange" not in physical_plan(deduplicator.runs.merged())
    assert not [
        table for table in spark.catalog.listTables() if "sorted_run" in table.name
    ]


def test_known_common_line_is_not_stored_again(spark, tmp_path):
    deduplicator = LineDeduplicator(SortedRuns(spark, str(tmp_path / "it's here")))
    deduplicator.add(
        make_documents(spark, [(n, FOOTER) for n in range(10, 15)]), "first"
    )
    second_batch = make_documents(spark, [(1, f"{FOOTER}\n{'x' * 40}")])
    deduplicator.add(second_batch, "second")
    assert [run.count() for run in deduplicator.runs.runs()] == [1, 1]
    assert collect_sorted_rows(deduplicator.clean(second_batch)) == [
        (1, "x" * 40, 2, 1)
    ]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rare_line = "y" * 40
    rows = [
        *[(1, f"{FOOTER}\n{rare_line}")] * 3,
        (None, FOOTER),
        (2, f"{FOOTER}\n{FOOTER}"),
        (1, None),
    ]
    docs = with_clashing_columns(
        make_documents(spark, rows), "n_lines", "line", "numbers", "row_key"
    )
    cleaned = drop_common_lines(docs, min_docs=3, batches=2)
    assert cleaned.columns == [*docs.columns, "n_dropped"]
    assert collect_sorted_rows(cleaned, "doc_id", "text", "n_lines", "n_dropped") == [
        (None, "", 1, 1),
        (1, "", 1, 0),
        *[(1, rare_line, 2, 1)] * 3,
        (2, f"{FOOTER}\n{FOOTER}", 2, 0),
    ]


def test_empty_input_and_no_sorted_runs(spark, tmp_path):
    assert drop_common_lines(make_documents(spark, [])).collect() == []
    deduplicator = LineDeduplicator(SortedRuns(spark, str(tmp_path)))
    assert collect_sorted_rows(
        deduplicator.clean(make_documents(spark, [(1, FOOTER)]))
    ) == [(1, FOOTER, 1, 0)]


def test_rejects_compaction_fan_in_below_two(spark, tmp_path):
    with pytest.raises(ValueError, match="two runs"):
        SortedRuns(spark, str(tmp_path), fan_in=1)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = run_duckdb_query(
        SQL_DEFINITION, documents=queries.read_corpus(spark, sample_dir)
    )
    assert (
        collect_sorted_rows(queries.deduplicated_lines(spark, sample_dir)) == expected
    )
    assert any(n_dropped for _, _, n_dropped, _ in expected)
