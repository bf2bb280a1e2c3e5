"""Tests for text signals against a Python reference, and the label model against known accuracies and held-out labels."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from plumbline.llm.quality import LabelModel, score_quality
from plumbline.llm.queries import document_quality
from plumbline.llm.text_signals import with_signals
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, sample
from tests.support import get_query_plan, collect_sorted, sample_data_dir

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_base_metrics(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_sample_matches_reference_signals_and_held_out_labels(spark):
    scores = document_quality(spark, sample_data_dir("sf0.01"))
    assert collect_sorted(scores, *BASE_COLUMNS) == sorted(
        expected_base_metrics(row["doc_id"], row["text"]) for row in sample("documents")
    )
    predictions = dict(
        collect_sorted(scores.where("NOT base_failed"), "doc_id", "kept")
    )
    agreement = [
        predictions[row["doc_id"]] == bool(row["quality"])
        for row in sample("labels")
        if row["doc_id"] in predictions
    ]
    assert sum(agreement) >= 0.99 * len(agreement)
    assert scores.where("base_failed AND kept").isEmpty()


def test_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "x\nx\n x\n\n\nx\r\n\t\n\t",
        "spam " * 30_000,
        generate_text(0, 30_000),
    ]
    texts += [
        f"a b c d e {generate_text(1, 40)} a b c d e",
        f"a b c d e {generate_text(1, 39)} a b\nc  d e",
        "ab c d e f a bc d e f",
    ]
    docs = documents(spark, texts).withColumns(
        {"votes": lit(0), "n_words": lit("x"), "_words": lit(1)}
    )
    scores, _ = score_quality(docs.union(docs.where("doc_id = 0")))
    assert collect_sorted(scores, *BASE_COLUMNS) == [
        expected_base_metrics(0, None),
        *(expected_base_metrics(*row) for row in enumerate(texts)),
    ]
    assert collect_sorted(
        with_signals(docs.where("doc_id = 3")), "_words", "n_words"
    ) == [(1, 1)]


def test_single_negative_vote_does_not_reject_document(spark):
    duplicate_lines_text = "\n".join([generate_text(1, 100), "yes", "yes", "yes"])
    symbol_heavy_text = " ".join(f"{word}###" for word in generate_text(2, 100).split())
    scores, _ = score_quality(
        documents(
            spark,
            [
                duplicate_lines_text,
                symbol_heavy_text,
                *(generate_text(seed, 80) for seed in range(3, 30)),
            ],
        )
    )
    assert -1 in scores.where("doc_id = 0").first().votes
    assert collect_sorted(scores.where("NOT kept"), "doc_id") == [(1,)]


def test_accuracies_are_recovered_without_labels():
    rng = random.Random(0)
    accuracies = (0.95, 0.85, 0.75, 0.6)
    vote_counts = Counter()
    for _ in range(30_000):
        label = 1 if rng.random() < 0.7 else -1
        vote_counts[
            tuple(
                (label if rng.random() < accuracy else -label) * (rng.random() < 0.8)
                for accuracy in accuracies
            )
        ] += 1
    model = LabelModel.fit(vote_counts, 4)
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )


def test_signals_use_no_python_udfs_or_shuffles(spark, sample_dir):
    plan = get_query_plan(
        with_signals(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_empty_table(spark):
    scores, model = score_quality(documents(spark, []))
    assert collect_sorted(scores) == [] and model.good_share == 0.8
