"""Every query handles empty tables and tables that combine all edge cases."""

import pytest

from doorplate.llm import queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    with_clashing_columns,
)

CONFLICTING_COLUMNS = (
    *(
        "ids",
        "decoded",
        "n_tokens",
        "length",
        "offset",
        "key",
        "keep_id",
        "fingerprint",
        "part",
    ),
    *("score", "label", "held_out", "line", "n_lines", "row_key", "count"),
)
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, f"{make_random_text(1, 500)}.\n" * 1000]),
    (4, "a"),
    (None, "no id"),
]


@pytest.fixture(scope="module", params=[ROWS, []], ids=["odd", "empty"])
def folder(request, spark, tmp_path_factory):
    """Write the test tables and return the data directory and its document IDs."""
    path = tmp_path_factory.mktemp("corpus")
    docs = make_documents(spark, request.param)
    labels = docs.selectExpr("doc_id", "nullif(int(doc_id % 3), 2) AS toxic")
    for name, df in (("documents", docs), ("labels", labels)):
        df = with_clashing_columns(df, *CONFLICTING_COLUMNS).selectExpr(
            "*", "map(1, 2) AS meta"
        )
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path), {doc_id for doc_id, _ in request.param}


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.word_piece_counts,
        queries.packed_pieces,
        queries.exact_duplicate_groups,
        queries.simhash_components,
        queries.stored_tokens,
        queries.toxicity_scores,
        queries.deduplicated_lines,
    ],
)
def test_every_document_gets_a_result(spark, folder, query):
    data_dir, doc_ids = folder
    expected = doc_ids - {None} if query is queries.stored_tokens else doc_ids
    assert {row.doc_id for row in query(spark, data_dir).collect()} == expected
