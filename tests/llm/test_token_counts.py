"""Tests for the token-counting automaton, checked against greedy longest-match tokenisation."""

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from plumbline.llm.queries import word_piece_counts
from plumbline.llm.token_counts import WordPieces, count_tokens
from tests.llm.corpus import documents, sample, vocabulary
from tests.support import collect_sorted

pieces = st.sets(st.text("abé", max_size=4), max_size=14)


def count_greedy_tokens(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    count = 0
    while word:
        vocab, min_length = (continuation_pieces, 1) if count else (initial_pieces, 0)
        match_lengths = [
            length
            for length in range(min_length, len(word) + 1)
            if word[:length] in vocab
        ]
        if not match_lengths:
            return 0
        word, count = word[match_lengths[-1] :], count + 1
    return count


@settings(deadline=None, database=None, max_examples=500)
@given(pieces, pieces, st.text("abé", min_size=1, max_size=12), st.booleans())
def test_automaton_matches_greedy_reference(
    initial_pieces, continuation_pieces, word, has_all_letters
):
    if has_all_letters:
        initial_pieces = initial_pieces | set("abé")
        continuation_pieces = continuation_pieces | set("abé")
    assert WordPieces(initial_pieces, continuation_pieces).length(
        word.encode()
    ) == count_greedy_tokens(word, initial_pieces, continuation_pieces)


def test_sample_matches_greedy_reference(spark, sample_dir):
    model = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary("piece_bpe_32k.model")
    )
    normal_pieces = {
        model.id_to_piece(i) for i in range(3, len(model)) if not model.is_byte(i)
    }
    initial_pieces = {piece[1:] for piece in normal_pieces if piece.startswith("▁")}
    expected = []
    for row in sample("documents", "sf0.001"):
        token_counts = [
            count_greedy_tokens(word.decode(), initial_pieces, normal_pieces)
            for word in row["text"].encode().split()
        ]
        expected.append(
            (
                row["doc_id"],
                len(token_counts),
                sum(token_counts) + token_counts.count(0),
                token_counts.count(0),
            )
        )
    assert collect_sorted(word_piece_counts(spark, sample_dir)) == sorted(expected)


def test_edge_case_rows(spark):
    vocab = WordPieces(["un", "a"], ["able", "a"])
    texts = [
        None,
        "",
        " \n",
        "unable\tunknown a",
        "unable\tunknown a",
        "a" * 100_000,
        "unable " * 400_000,
    ]
    counts_df = count_tokens(
        documents(spark, texts).withColumn("n_tokens", lit("x")), vocab
    )
    assert [
        row[1:]
        for row in collect_sorted(
            counts_df, "doc_id", "n_words", "n_tokens", "n_unknown"
        )
    ] == [
        *[(0, 0, 0)] * 3,
        *[(3, 4, 1)] * 2,
        (1, 100_000, 0),
        (400_000, 800_000, 0),
    ]
    assert collect_sorted(count_tokens(documents(spark, []), vocab)) == []
