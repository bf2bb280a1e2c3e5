"""Tests for repeated-substring removal, checked against brute-force sliding-window counts."""

import hashlib
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from plumbline.llm.bwt import compute_lcp_array, find_repeat_starts, sort_suffixes
from plumbline.llm.queries import repeated_passages
from plumbline.llm.repeats import remove_repeats
from plumbline.llm.units import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    sample,
    expected_word_dedup,
    expected_byte_dedup,
)
from tests.support import collect_sorted, make_df, session_without_broadcasts

repetitive_bytes_strategy = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abab" * 5]), max_size=40
).map(b"".join)


@settings(deadline=None, database=None)
@given(repetitive_bytes_strategy, st.integers(1, 40))
def test_lcp_array_matches_brute_force_up_to_limit(text, limit):
    symbols = np.array([*(byte + 1 for byte in text), 0], np.uint16)
    suffixes = sorted(text[start:] for start in range(len(text) + 1))
    expected = [
        min(len(commonprefix(pair)), limit) for pair in zip(suffixes, suffixes[1:])
    ]
    assert compute_lcp_array(
        symbols[sort_suffixes(symbols, limit) - 1], limit
    ).tolist() == [-1, *expected, -1]


def test_weights_count_as_occurrences():
    assert find_repeat_starts(
        b"abxabycd", np.array([1, 1, 1, 1, 1, 0, 2, 0]), 2
    ).nonzero()[0].tolist() == [0, 3, 6]
    assert not find_repeat_starts(b"abxab", np.array([1, 1, 1, 0, 0]), 2).any()


def test_sample_matches_brute_force(spark, sample_dir):
    rows = sample("documents", "sf0.001")
    expected = []
    for row, (spans, kept_bytes) in zip(
        rows, expected_byte_dedup([row["text"] for row in rows], 400)
    ):
        size = len(row["text"].encode())
        expected.append(
            (
                row["doc_id"],
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    for i, (spans, kept_bytes) in enumerate(
        expected_word_dedup([row["text"] for row in rows], 51)
    ):
        expected[i] += (len(rows[i]["text"].encode()) - len(kept_bytes), len(spans))
    assert collect_sorted(repeated_passages(spark, sample_dir)) == sorted(expected)


def test_detects_repeats_over_fifty_words_but_under_400_bytes(spark, tmp_path):
    passage = " ".join(f"a{n}" for n in range(51))
    short_passage = " ".join(f"b{n}" for n in range(50))
    rows = [
        (1, f"one {passage} two"),
        (2, f"three {passage}"),
        (2, f"four {short_passage}"),
        (3, f"{short_passage} five"),
    ]
    rows += [(4, "c" * 400), (4, "c" * 400), (5, None), (None, passage)]
    make_df(spark, "doc_id long, text string", rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted(
        repeated_passages(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "n_removed_by_words",
    ) == [
        (None, 0, len(passage)),
        (1, 0, len(passage)),
        (2, 0, 0),
        (2, 0, len(passage)),
        (3, 0, 0),
        (4, 400, 0),
        (4, 400, 0),
        (5, 0, 0),
    ]


@pytest.mark.parametrize("anchor_bytes", [1 << 20, 600])
def test_skewed_anchors_do_not_change_results(spark, anchor_bytes):
    passage = generate_text(1, 40)
    long_text = generate_text(2, 20_000)
    texts = [
        f"{generate_text(seed, 12)} {passage[seed % 9 :]} {generate_text(seed + 100, 12)}"
        for seed in range(10, 70)
    ]
    texts += [generate_text(3, 60)] * 40 + [
        replace_random_words(generate_text(4, 80), seed, 2) for seed in range(20)
    ]
    texts += [
        long_text + long_text[5000:5100],
        "ab" * 33,
        "c" * 64,
        "d" * 65,
        "word " * 500,
    ]
    texts += ["ü" + "é1" * 22 + "ä", "ö" + "é1" * 21]
    texts += [
        generate_text(5, 20)[:40],
        generate_text(5, 20)[40:],
        generate_text(5, 20),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(session_without_broadcasts(spark), texts).withColumns(
        {"spans": lit(1), "_piece": lit("mine")}
    )
    cleaned = (
        remove_repeats(docs, 64, anchor_bytes=anchor_bytes).orderBy("doc_id").collect()
    )
    assert [
        (list(map(tuple, row.spans)), row.kept_bytes) for row in cleaned
    ] == expected_byte_dedup(texts, 64)
    assert {row["_piece"] for row in cleaned} == {"mine"}


@pytest.mark.parametrize("length, anchor_bytes", [(16, 1 << 20), (16, 600), (1, 600)])
def test_word_dedup_ignores_whitespace_differences(spark, length, anchor_bytes):
    passage = generate_text(1, 40)
    long_text = generate_text(2, 40_000)
    texts = [
        f"{generate_text(seed, 12)} {passage[seed % 9 :]} {generate_text(seed + 100, 12)}"
        for seed in range(10, 70)
    ]
    texts += [generate_text(3, 60)] * 40 + [
        replace_random_words(generate_text(4, 80), seed, 2) for seed in range(20)
    ]
    texts += [
        generate_text(5, 30).replace(" ", "\t\r\n\x0b\x0c" + " " * n) for n in range(30)
    ]
    texts += [
        long_text + long_text[5000:5300],
        "| " * 16,
        "= " * 17,
        "word  " * 500,
        generate_text(6, 15),
        generate_text(6, 15),
    ]
    texts += [
        f"{generate_text(7, 16)}\n{generate_text(8, 16)}",
        generate_text(7, 16),
        generate_text(8, 16),
        *EDGE_CASE_TEXTS,
        " " * 50,
    ]
    docs = documents(session_without_broadcasts(spark), texts)
    cleaned = (
        remove_repeats(docs, length, anchor_bytes=anchor_bytes, unit=Words)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (list(map(tuple, row.spans)), row.kept_bytes) for row in cleaned
    ] == expected_word_dedup(texts, length)


def test_duplicate_ids_and_spans_splitting_multibyte_characters(spark):
    rows = [(1, "repeated row"), (1, "repeated row"), (1, "another text")]
    rows += [(None, "xä0123456789é"), (3, "yÄ0123456789è")]
    cleaned = remove_repeats(
        make_df(spark, "doc_id long, text string", [*rows, (4, None)]), 10
    )
    assert collect_sorted(cleaned, "doc_id", "kept_text", "kept_bytes") == [
        (None, "xä", "xä".encode() + b"\xa9"),
        (1, "", b""),
        (1, "", b""),
        (1, "another text", b"another text"),
        (3, "yÄ", "yÄ".encode() + b"\xa8"),
        (4, "", b""),
    ]


def test_empty_table(spark):
    assert collect_sorted(remove_repeats(documents(spark, []))) == []
