"""The model learns term weights and pairwise interactions. All texts and insults are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorplate.llm import queries, toxicity
from doorplate.llm.factorization import Examples, FactorizationMachine
from doorplate.sources.tables import literal_table
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    physical_plan,
    make_random_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Each word is equally frequent in both classes, so only word pairs predict the label.
BIGRAM_LABELS = {
    "vile zorbs": 1,
    "vile hatred": 0,
    "lovely zorbs": 0,
    "lovely hatred": 1,
}


def make_labelled_docs(spark, phrase_labels, count, first_id=0):
    cases = [list(phrase_labels.items())[n % len(phrase_labels)] for n in range(count)]
    indexed_cases = list(enumerate(cases, first_id))
    docs = make_documents(
        spark,
        [
            (n, f"{make_random_text(n, 15)} {phrase}")
            for n, (phrase, _) in indexed_cases
        ],
    )
    return docs, literal_table(
        spark, [(n, label) for n, (_, label) in indexed_cases], LABELS_SCHEMA
    )


def compute_accuracy(predictions, labels):
    is_correct = (F.col("score") >= 0.5) == (F.col("toxic") == 1)
    return (
        predictions.join(labels, "doc_id").agg(F.avg(is_correct.cast("int"))).first()[0]
    )


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.train(
        *make_labelled_docs(spark, {"you Numbskull": 1, "you dear": 0, "well": 0}, 300)
    )


def test_margin_includes_all_pairwise_interactions():
    rng = np.random.default_rng(1)
    fm = FactorizationMachine(
        np.array([0.3]), rng.normal(size=5), rng.normal(size=(2, 5))
    )
    active_features = np.array([0, 2, 3])
    interactions = fm.factors[:, active_features].T @ fm.factors[:, active_features]
    margin = 0.3 + fm.weights[active_features].sum() + np.triu(interactions, 1).sum()
    actual = fm.probabilities(Examples(1, np.zeros(3, int), active_features))
    assert actual == pytest.approx([1 / (1 + np.exp(-margin))])


def test_factors_learn_interactions_that_linear_model_misses(spark):
    docs, labels = make_labelled_docs(spark, BIGRAM_LABELS, 200, first_id=1000)
    train_data = make_labelled_docs(spark, BIGRAM_LABELS, 400)
    assert compute_accuracy(toxicity.train(*train_data).score(docs), labels) > 0.97
    assert (
        compute_accuracy(toxicity.train(*train_data, rank=0).score(docs), labels) < 0.7
    )


def test_detects_insult_at_end_of_long_text(spark, model):
    long_text = make_random_text(7, 20_000)
    docs = make_documents(spark, [(1, long_text), (2, f"{long_text} NUMBSKULL!")])
    assert collect_sorted_rows(model.drop_toxic(docs), "doc_id") == [(1,)]


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    loaded = toxicity.ToxicityModel.load(spark, str(tmp_path / "model.json"))
    docs = make_documents(spark, [(1, "you numbskull"), (2, make_random_text(8, 50))])
    assert collect_sorted_rows(loaded.score(docs)) == collect_sorted_rows(
        model.score(docs)
    )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = make_documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (4, "a"), (None, "no id")]
    )
    docs = with_clashing_columns(docs, "score", "terms")
    scores = [row.score for row in model.score(docs).collect()]
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= score < 0.5 for score in scores
    )
    filtered = model.drop_toxic(docs)
    assert physical_plan(filtered).count(
        "ArrowEvalPython"
    ) == 1 and collect_sorted_rows(filtered) == collect_sorted_rows(docs)


def test_handles_null_duplicate_and_missing_labels(spark):
    docs = make_documents(spark, [(1, None), (2, "a"), (2, "a"), (3, "b")])
    docs = with_clashing_columns(docs, "label")
    labels = literal_table(
        spark, [(1, 0), (2, 0), (2, 1), (3, None), (None, 1), (9, 1)], LABELS_SCHEMA
    )
    assert all(
        0 < row.score < 1 for row in toxicity.train(docs, labels).score(docs).collect()
    )
    untrained = toxicity.train(
        make_documents(spark, []), literal_table(spark, [], LABELS_SCHEMA)
    )
    assert [row.score for row in untrained.score(docs).collect()] == pytest.approx(
        [1 / 3] * 4
    )


def test_empty_input(spark, model):
    assert model.score(make_documents(spark, [])).collect() == []


def test_held_out_accuracy_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.1")
    held_out = queries.toxicity_scores(spark, data_dir).filter("held_out")
    assert (
        compute_accuracy(held_out, queries.read_corpus(spark, data_dir, "labels"))
        > 0.975
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    scores = queries.toxicity_scores(spark, sample_dir)
    labels = queries.read_corpus(spark, sample_dir, "labels").join(scores, "doc_id")
    flipped = labels.selectExpr("doc_id", "if(held_out, 1 - toxic, toxic) AS toxic")
    flipped.write.parquet(str(tmp_path / "labels.parquet"))
    queries.read_corpus(spark, sample_dir).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    retrained_scores = queries.toxicity_scores(spark, str(tmp_path))
    expected = dict(collect_sorted_rows(scores, "doc_id", "score"))
    assert dict(
        collect_sorted_rows(retrained_scores, "doc_id", "score")
    ) == pytest.approx(expected)
