"""The automaton's token counts match a naive greedy WordPiece implementation."""

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from doorplate.llm import queries
from doorplate.llm.token_counts import (
    COUNT_COLUMNS,
    WORD_PATTERN,
    LongestMatchCounter,
    count_tokens,
    read_word_pieces,
    token_totals,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    physical_plan,
    read_sample_texts,
    with_clashing_columns,
)

WORDPIECE_VOCAB = ["a", "abcdx", "##b", "##c", "##cdy", "##dz", "x", "##x", ",", "it"]


def reference_wordpiece_length(word, vocab):
    start = count = 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = range(min(len(word), start + 20), start, -1)
        start = next((end for end in ends if prefix + word[start:end] in vocab), None)
        if start is None:
            return 0
        count += 1
    return count


def reference_token_counts(text, vocab):
    lengths = [
        reference_wordpiece_length(word, vocab)
        for word in regex.findall(WORD_PATTERN, text or "")
    ]
    return len(lengths), sum(length or 1 for length in lengths), lengths.count(0)


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=5)),
    st.sets(st.text("ab", min_size=1, max_size=4)),
    st.text("ab", min_size=1, max_size=12),
)
def test_count_matches_reference_for_any_vocab_and_word(
    initial_tokens, continuation_tokens, word
):
    vocab = initial_tokens | {f"##{token}" for token in continuation_tokens}
    assert LongestMatchCounter(vocab).length(word) == reference_wordpiece_length(
        word, vocab
    )


def test_failure_transition_pops_multiple_tokens():
    automaton = LongestMatchCounter(WORDPIECE_VOCAB)
    assert [automaton.length(word) for word in ("abcdz", "abcdy", "abcdx", "abcd")] == [
        4,
        3,
        1,
        0,
    ]


def test_edge_case_counts_match_reference(spark):
    docs = make_documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (4, "a"), (None, "abcdz, abcd")]
    )
    result = count_tokens(
        with_clashing_columns(docs, "n_tokens"), WORDPIECE_VOCAB
    ).collect()
    assert len(result) == len(EDGE_CASE_TEXTS) + 2
    for row in result:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_token_counts(
            row.text, WORDPIECE_VOCAB
        )


def test_totals_by_group(spark):
    counts = count_tokens(
        make_documents(spark, [(1, "abcdz q"), (1, "a"), (None, None)]), WORDPIECE_VOCAB
    )
    totals = collect_sorted_rows(token_totals(counts, ["doc_id"]))
    assert totals == [(None, 1, 0, 0, 0, None), (1, 2, 3, 6, 1, 2)]


def test_empty_input(spark):
    assert count_tokens(make_documents(spark, []), WORDPIECE_VOCAB).collect() == []


def test_reads_vocab_with_one_token_per_line(tmp_path):
    (tmp_path / "vocab.txt").write_text("\n".join(WORDPIECE_VOCAB))
    assert read_word_pieces(str(tmp_path / "vocab.txt")) == WORDPIECE_VOCAB


def test_query_on_sample_data(spark, sample_dir):
    vocab = set(read_word_pieces(queries.get_tokenizer_path("piece_bpe_32k.model")))
    texts = sorted(read_sample_texts(sample_dir).items())
    result = queries.word_piece_counts(spark, sample_dir)
    assert collect_sorted_rows(result) == [
        (doc_id, *reference_token_counts(text, vocab)) for doc_id, text in texts
    ]
    assert "Exchange" not in physical_plan(
        result
    ) and "pythonUDF1" not in physical_plan(result)
