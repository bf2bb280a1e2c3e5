"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from plumbline.llm.components import connected_components
from plumbline.llm.jaccard_join import deduplicate_by_similarity, similarity_classes
from plumbline.llm.minhash import VALUE_TYPE, ShingleSets, SimilaritySettings
from plumbline.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    expected_jaccard_clusters,
    generate_text,
    sample,
)
from tests.support import collect_sorted, make_df, session_without_broadcasts


def signatures(*texts: str) -> np.ndarray:
    return np.stack(
        [
            np.frombuffer(SimilaritySettings().sketch(text.encode())[1], VALUE_TYPE)
            for text in texts
        ]
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in sample("documents", "sf0.001")}
    assert collect_sorted(
        near_duplicate_classes(spark, sample_dir)
    ) == expected_jaccard_clusters(texts)


def test_splitting_groups_into_blocks_preserves_clusters(spark):
    base = generate_text(1, 120)
    long_text = generate_text(2, 30_000)
    numbered_words = [f"w{number}" for number in range(400)]
    texts = [replace_random_words(base, seed, seed % 4) for seed in range(90)] + [
        base
    ] * 60
    texts += [
        long_text,
        replace_random_words(long_text, 1, 50),
        long_text[: len(long_text) // 2],
    ]
    texts += [
        " ".join(numbered_words[start : start + 100]) for start in range(0, 300, 8)
    ]
    texts += [
        generate_text(seed, 40) + " " + base[:200] for seed in range(10, 40)
    ] + EDGE_CASE_TEXTS
    random.Random(0).shuffle(texts)
    docs = documents(session_without_broadcasts(spark), texts).withColumns(
        {"digest": lit(1), "class_id": lit("x")}
    )
    assert collect_sorted(
        similarity_classes(docs, block_size=16)
    ) == expected_jaccard_clusters(dict(enumerate(texts)))


def test_threshold_boundary_and_duplicate_ids(spark):
    nine_words = "a b c d e f g h i"
    eight_words = "a b c d e f g h"
    seven_words = "b c d e f g h"
    rows = [
        (1, nine_words, 0),
        (1, nine_words, 0),
        (2, eight_words, 0),
        (3, seven_words, 0),
        (4, "x", 0),
        (4, "y", 0),
        (None, nine_words, 0),
    ]
    docs = make_df(spark, "doc_id long, text string, _row int", rows)
    assert collect_sorted(similarity_classes(docs)) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 0),
        (4, 4, 0),
    ]
    assert collect_sorted(deduplicate_by_similarity(docs)) == [
        (1, nine_words, 0),
        (3, seven_words, 0),
        (4, "x", 0),
    ]


def test_empty_table(spark):
    assert collect_sorted(similarity_classes(documents(spark, []))) == []


def test_minhash_match_counts_have_binomial_mean_and_variance():
    z_scores = []
    for seed in range(300):
        pair = generate_text(seed, 150), replace_random_words(
            generate_text(seed, 150), seed, 4
        )
        (jaccard,) = ShingleSets([text.encode() for text in pair], 5).jaccard(
            np.array([0]), np.array([1])
        )
        matches = np.equal(*signatures(*pair)).sum()
        z_scores.append(
            (matches - 128 * jaccard) / np.sqrt(128 * jaccard * (1 - jaccard))
        )
    assert abs(np.mean(z_scores)) < 0.2 and 0.85 < np.std(z_scores) < 1.15


def test_pruning_keeps_similar_pairs_and_drops_dissimilar_pairs():
    text = generate_text(0, 300)
    signature_matrix = signatures(
        text,
        replace_random_words(text, 1, 5),
        replace_random_words(text, 2, 60),
        generate_text(1, 300),
    )
    _, right = SimilaritySettings().plausible(
        signature_matrix, np.zeros(3, int), np.arange(1, 4)
    )
    assert right.tolist() == [1]


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**20 * (1 - grid) ** 12
    assert SimilaritySettings().posterior(20, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), rel=1e-4
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 150)),
        (7, 7),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 150), 199)
    ]
    assert (
        collect_sorted(connected_components(make_df(spark, "a long, b long", edges)))
        == expected
    )
