"""Tests that each pipeline stage consumes the previous stage's output. Injected texts are synthetic."""

import pytest

import corpus_pipeline
from doorplate.llm.queries import read_corpus
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_documents, make_random_text, with_clashing_columns

LONG_TEXT = make_random_text(1, 4000)
INJECTED_DOCS = {
    5001: f"{make_random_text(2, 80)} pathetic stupid idiot, worthless disgusting trash",
    5002: make_random_text(3, 80),
    5003: make_random_text(3, 80),
    5004: LONG_TEXT,
    5005: f"{LONG_TEXT} more",
    5006: None,
}


@pytest.fixture(scope="module")
def data_dir(spark, samples, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    source_dir = str(samples / "sf0.01")
    injected_docs = make_documents(spark, [*INJECTED_DOCS.items(), (5006, None)])
    docs = read_corpus(spark, source_dir).unionByName(
        injected_docs, allowMissingColumns=True
    )
    with_clashing_columns(docs, "score", "length").write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    read_corpus(spark, source_dir, "labels").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_each_stage_filters_previous_stage_output(spark, data_dir, tmp_path):
    result = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    expected_ids_by_stage = {
        "toxicity": [5002, 5003, 5004, 5005, 5006, 5006],
        "exact_dedup": [5003, 5004, 5005, 5006],
        "simhash_near_dedup": [5003, 5004, 5006],
    }
    for stage, expected_ids in expected_ids_by_stage.items():
        stage_df = spark.read.parquet(str(tmp_path / stage))
        assert stage_df.dtypes == read_corpus(spark, data_dir).dtypes
        assert [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                stage_df.filter("doc_id > 5000"), "doc_id"
            )
        ] == expected_ids
    assert collect_sorted_rows(
        result.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(stage_df, "doc_id")
    assert stage_df.count() > 750


def test_empty_input(spark, data_dir):
    docs = make_documents(spark, [])
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert stage(spark, docs, data_dir).collect() == []
