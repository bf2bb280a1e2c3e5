"""Tests that sample- and sketch-based estimates stay within their documented error bounds."""

from math import sqrt

import pytest

from plumbline.functions.numbers import rounded_numbers_of
from plumbline.jobs.profiling import estimates
from plumbline.jobs.rates.comparison import approx_rate_difference
from plumbline.operators.profiles import set_similarity
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import query_duckdb, collect_sorted, sample_data_dir

UNPIVOT_SQL = "distributor_rows UNPIVOT INCLUDE NULLS (value FOR name IN (distibutor_id, state, gender, age, salary))"


@pytest.fixture(params=["sf0.01", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return (
        sample_data_dir(request.param)
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )


def test_sampling_is_independent_of_row_order(spark, awkward_dir, tmp_path):
    reversed_dir = write_tables(
        tmp_path,
        {name: rows[::-1] for name, rows in generate_edge_case_tables().items()},
    )
    original, reordered = (
        collect_sorted(estimates.sampled_rule_estimates(spark, path))
        for path in (awkward_dir, reversed_dir)
    )
    assert original == reordered


def test_approx_distinct_counts_per_week_and_overall(spark, data_dir):
    exact_counts = query_duckdb(
        data_dir,
        f"""SELECT name, date_trunc('week', arrived_at)::DATE AS week, count(*), count(*) - count(value),
                   count(DISTINCT value)
            FROM {UNPIVOT_SQL} GROUP BY name, ROLLUP (week) ORDER BY name, week NULLS FIRST""",
    )
    expected = [
        (*row[:4], pytest.approx(row[4], rel=0.05, abs=2)) for row in exact_counts
    ]
    assert (
        collect_sorted(estimates.approx_distinct_profile(spark, data_dir)) == expected
    )


def test_approx_dominant_values_includes_frequent_and_excludes_rare_values(
    spark, data_dir
):
    [(n_rows,)] = query_duckdb(data_dir, "SELECT count(*) FROM distributor_rows")
    counts = query_duckdb(
        data_dir,
        f"SELECT name, value, count(*) FROM {UNPIVOT_SQL} WHERE value IS NOT NULL GROUP BY ALL",
    )
    exact_counts = {(name, value): count for name, value, count in counts}
    approx_counts = {
        (name, value): count
        for name, value, count in collect_sorted(
            estimates.approx_dominant_values(spark, data_dir)
        )
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * n_rows
    } <= set(approx_counts)
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.005 * n_rows
        assert abs(estimate - exact_counts[key]) <= 0.002 * n_rows


@pytest.mark.parametrize(
    "shift, similarity", [(0, 1), (100_000, pytest.approx(0.5, abs=0.03))]
)
def test_set_similarity_for_sets_larger_than_sketch(spark, shift, similarity):
    left_df, right_df = (
        spark.range(start, start + 300_000).selectExpr("id", "1 AS value")
        for start in (0, shift)
    )
    expected_size = pytest.approx(300_000, rel=0.03)
    result_df = set_similarity(
        left_df, right_df.repartition(3), ["id"], ["value"], rounded_numbers_of
    )
    assert collect_sorted(result_df) == [
        ("value", expected_size, expected_size, similarity)
    ]
