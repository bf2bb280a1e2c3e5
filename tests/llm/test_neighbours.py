"""Tests for nearest-neighbour search, checked against brute force."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from plumbline.llm.binary_codes import Coder, Codes, MultiIndex
from plumbline.llm.neighbours import SearchSettings, nearest_neighbours
from plumbline.llm.queries import similar_embeddings
from tests.llm.corpus import sample
from tests.support import get_query_plan, collect_sorted, sample_data_dir, make_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall_at_k(
    results: list[tuple], vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k against exact cosine search, also asserting that result scores and ordering are correct."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        scores[query_id] = -2
        ranks, ids, actual_scores = zip(
            *(row[1:] for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and actual_scores == pytest.approx(
            scores[list(ids)], abs=1e-12
        )
        assert list(actual_scores) == sorted(actual_scores, reverse=True)
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / (k * len(query_ids))


@pytest.mark.parametrize("radius", [0, 3, 7, 12])
def test_probing_finds_all_codes_within_hamming_radius(radius):
    bits = np.random.default_rng(0).random((2000, 24)) < 0.5
    codes, query_ids = Codes(bits, 4), np.arange(20)
    index = MultiIndex(codes)
    candidates = {
        pair
        for step in range(radius + 1)
        for pair in zip(*index.probe(codes, query_ids, step))
    }
    assert candidates >= set(
        zip(*np.nonzero((bits[:20, None] != bits).sum(axis=2) <= radius))
    )
    assert radius > 3 or len(candidates) < 0.1 * 20 * 2000


def test_fitted_projection_aligns_vectors_with_hypercube_vertices():
    rng = np.random.default_rng(0)
    vertices = np.sign(rng.standard_normal((500, 4))) / 2
    vectors = vertices @ np.linalg.qr(rng.standard_normal((4, 4))).Q
    coder = Coder.fit(vectors, 4)
    assert (
        np.abs((vectors - coder.centre) @ coder.projection).mean()
        > 0.49
        > np.abs(vectors).mean()
    )


def test_recall_on_sample(spark):
    rows = sorted(sample("embeddings", "sf0.1"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    results = collect_sorted(similar_embeddings(spark, sample_data_dir("sf0.1")))
    assert recall_at_k(results, vectors, range(0, len(vectors), 50), 5) >= 0.95


def test_recall_on_sharded_uncentred_clusters_with_many_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = (
        2
        + rng.standard_normal((30, 300))[rng.integers(30, size=1500)]
        + rng.normal(0, 0.3, (1500, 300))
    )
    vectors[::3] = vectors[0]
    df = make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    settings = SearchSettings(sample_rows=100, shard_rows=400, block_queries=10)
    results = collect_sorted(
        nearest_neighbours(df, df.where("vec_id % 50 = 0"), 5, settings)
    )
    assert recall_at_k(results, vectors, range(0, 1500, 50), 5) >= 0.95
    assert [row[2] for row in results if row[0] == 150] == [0, 3, 6, 9, 12]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (3, [0.0, 1e200]),
        *[(2, [0.0, 1e-200])] * 2,
        (None, [1.0, 0.0]),
    ]
    df = make_df(
        spark, VECTOR_SCHEMA, [*rows, *enumerate(invalid_vectors, 10)]
    ).withColumns({"id": lit(7), "score": lit(7)})
    results = nearest_neighbours(df, df.where("vec_id = 0 OR vec_id >= 10"), 5)
    assert collect_sorted(results) == [(0, 1, 2, 0.0), (0, 2, 3, 0.0), (0, 3, 1, -1.0)]
    single_row_df = df.where("vec_id = 0")
    for vectors, queries in (
        (single_row_df, single_row_df),
        (df, df.limit(0)),
        (df.limit(0), df),
    ):
        assert collect_sorted(nearest_neighbours(vectors, queries, 5)) == []


def test_partial_top_k_is_applied_before_shuffle(spark):
    vectors = spark.range(1, 200).selectExpr(
        "id AS vec_id", "array(cos(id), sin(id)) AS embedding"
    )
    results = nearest_neighbours(
        vectors, vectors.where("vec_id = 50"), 3, SearchSettings(shard_rows=8)
    )
    after_shuffle, _, before_shuffle = get_query_plan(results, "simple").partition(
        "Exchange"
    )
    assert "Final" in after_shuffle and re.search(
        "WindowGroupLimit .* Partial", before_shuffle
    )
    assert collect_sorted(results, "rank", "vec_id")[2] == (3, 138)


def test_results_are_merged_for_duplicate_query_ids(spark):
    vectors = spark.range(1, 5).selectExpr(
        "id AS vec_id", "array(cos(id), sin(id)) AS embedding"
    )
    queries = spark.range(200).selectExpr(
        "0 AS vec_id", "array(cos(id / 1000), sin(id / 1000)) AS embedding"
    )
    angles = np.arange(200) / 1000
    expected = [
        (rank, i, pytest.approx(np.cos(i - angles).max()))
        for rank, i in enumerate((1, 2, 4), 1)
    ]
    assert (
        collect_sorted(
            nearest_neighbours(vectors, queries, 3), "rank", "vec_id", "score"
        )
        == expected
    )


def test_training_sample_is_not_empty_with_low_cardinality_ids(spark):
    vectors = spark.range(2000).selectExpr(
        "id % 2 AS vec_id", "array(1D, id % 2) AS embedding"
    )
    results = nearest_neighbours(
        vectors, vectors.where("vec_id = 0"), 5, SearchSettings(sample_rows=1)
    )
    assert collect_sorted(results, "query_id", "rank", "vec_id") == [(0, 1, 1)]
