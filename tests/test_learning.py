"""Tests for models and explanations: accuracy on held-out data and detection of injected anomalies."""

from datetime import datetime
from itertools import product
from random import Random
from statistics import fmean

import pytest

from plumbline.jobs.learning.discovery import unusual_record_ranking
from plumbline.jobs.learning.rejection import delivery_rejection_model
from plumbline.jobs.rates.comparison import load_releases
from plumbline.jobs.rates.explanation import rate_difference_explanation
from plumbline.sources.tables import RATE_KEY
from tests.awkward import START, generate_edge_case_tables, write_tables
from tests.support import query_duckdb, collect_sorted, sample_data_dir


def area_under_curve(scores: dict[int, float], labels: dict[int, str]) -> float:
    rejected, accepted = (
        [score for key, score in scores.items() if labels[key] == label]
        for label in ("rejected", "accepted")
    )
    return fmean(
        (positive > negative) + (positive == negative) / 2
        for positive, negative in product(rejected, accepted)
    )


def test_rejection_model_meets_auc_threshold_on_holdout_set(spark):
    data_dir = sample_data_dir("sf0.01")
    holdout_labels = dict(
        query_duckdb(
            data_dir,
            "SELECT delivery_id, verdict FROM deliveries WHERE received_at >= '2025-02-01'",
        )
    )
    scores = dict(
        collect_sorted(
            delivery_rejection_model(spark, data_dir), "delivery_id", "score"
        )
    )
    assert scores.keys() == holdout_labels.keys()
    assert all(0 <= score <= 1 for score in scores.values())
    assert area_under_curve(scores, holdout_labels) >= 0.75


def test_holdout_labels_do_not_leak_into_scores(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables()
    for manifest in tables["deliveries"]:
        if manifest[3] >= datetime(2025, 2, 1):
            manifest[-1] = "rejected"
    relabelled_df = delivery_rejection_model(spark, write_tables(tmp_path, tables))
    assert collect_sorted(relabelled_df) == collect_sorted(
        delivery_rejection_model(spark, awkward_dir)
    )


def test_scores_default_to_half_with_single_class_training_data(spark, tmp_path):
    tables = generate_edge_case_tables()
    tables["deliveries"] = [
        [*manifest[:-1], "accepted"] for manifest in tables["deliveries"]
    ]
    assert set(
        collect_sorted(
            delivery_rejection_model(spark, write_tables(tmp_path, tables)), "score"
        )
    ) == {(0.5,)}


def test_injected_anomalies_rank_highest(spark, tmp_path):
    rng = Random(0)
    id_state_pairs = [("DR-P1", "PARIS"), ("DR-I1", "INDIA")]
    anomalous_rows = [
        ["DR-P1", "PARIS", "F", "31", "4000000"],
        ["DR-P1", "INDIA", "M", "32", "40000"],
        ["DR-I1", "INDIA", "F", "33.0", "40000"],
    ]
    normal_rows = [
        [
            *rng.choice(id_state_pairs),
            rng.choice("MF"),
            str(rng.randrange(30, 40)),
            str(rng.randrange(35000, 60000)),
        ]
        for _ in range(500)
    ]
    invalid_row = ["DR-P1", "OSLO", "F", "31", "1"]
    rows = [
        [record_id, 1, *values, START, START]
        for record_id, values in enumerate([*anomalous_rows, *normal_rows, invalid_row])
    ]
    registry = [[distributor, START.date(), None] for distributor, _ in id_state_pairs]
    data_dir = write_tables(
        tmp_path,
        {"distributor_rows": rows + rows[:3] * 200, "distributor_registry": registry},
    )
    ranking = collect_sorted(
        unusual_record_ranking(spark, data_dir), "place", "record_id", "reason"
    )
    assert len(ranking) == 503 and ranking[0][0] == 1
    assert {row[1:] for row in ranking[:3]} == {
        (0, "salary_band"),
        (1, "state"),
        (2, "age_notation"),
    }


def test_explanation_recovers_condition_of_injected_revisions(spark, tmp_path):
    lines = [f"L{number}" for number in range(10)]
    years = map(str, range(2019, 2025))
    keys = list(
        product([1, 2], ["GROUP"], [None], ["WARD", "DRUG", "LAB"], lines, years)
    )
    revised_keys = {
        key for key in keys if key[0] == 1 and key[3] == "WARD" and key[5] >= "2023"
    }
    tables = {
        "rate_baseline": [[*key, *["1.0"] * 20] for key in keys],
        "rate_candidate": [
            [*key, *["2" if key in revised_keys else "1.2"] * 20] for key in keys
        ],
    }
    condition = "bt_cat = 'WARD' AND bench_year IN ('2023', '2024')"
    assert collect_sorted(
        rate_difference_explanation(spark, write_tables(tmp_path, tables))
    ) == [
        ("book", 1, 1, condition, 20, 20, 1.0, 9.0, 1.0),
        ("release", None, 1, condition, 40, 20, 0.5, 9.0, 1.0),
    ]


def test_uniformly_distributed_differences_are_unexplained(spark, tmp_path):
    keys = [
        [1, "GROUP", None, "WARD", str(line), str(year)]
        for line in range(6)
        for year in range(2019, 2025)
    ]
    tables = {
        "rate_baseline": [[*key, *["0"] * 20] for key in keys],
        "rate_candidate": [
            [*key, *[str((int(key[4]) + int(key[5])) % 2)] * 20] for key in keys
        ],
    }
    explanation_df = rate_difference_explanation(spark, write_tables(tmp_path, tables))
    assert (
        collect_sorted(
            explanation_df, "step", "condition", "n_differing", "explained_share"
        )
        == [(1, None, 18, 0.0)] * 2
    )


def test_explanation_sql_conditions_match_reported_key_counts(spark, awkward_dir):
    baseline_df, candidate_df = load_releases(spark, awkward_dir)
    keys_df = baseline_df.union(candidate_df).select(*RATE_KEY).distinct()
    first_steps = (
        rate_difference_explanation(spark, awkward_dir)
        .where("step = 1 AND scope = 'book'")
        .collect()
    )
    assert {row.book_id for row in first_steps} & {2, 3, 9} == {3, 9}
    for row in first_steps:
        assert (
            keys_df.where(f"book_id = {row.book_id}").where(row.condition).count()
            == row.n_keys
        )


@pytest.mark.parametrize(
    "job",
    [delivery_rejection_model, unusual_record_ranking, rate_difference_explanation],
)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
