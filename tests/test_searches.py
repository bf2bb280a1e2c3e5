"""Tests that check operators designed to avoid pairwise comparisons or long loops against naive implementations."""

from datetime import date, timedelta
from itertools import product
from random import Random
from statistics import fmean, pstdev

import pytest

from plumbline.jobs.learning.salaries import clipped_salary_limits
from plumbline.jobs.monitoring.causes import repair_priority_order
from plumbline.operators.chains import resolve_chain_roots
from plumbline.operators.outliers import clip_outliers
from plumbline.operators.terms import find_rows_outside_intervals
from plumbline.operators.typos import find_one_edit_matches
from tests.support import assert_same_rows, sort_rows, collect_sorted, make_df


def one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted([first, second], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def expected_clip_stats(values: list[float], max_passes: int) -> tuple:
    remaining, n_passes = values, 0
    for _ in range(max_passes):
        mean, stddev = fmean(remaining), pstdev(remaining)
        inliers = [
            value
            for value in remaining
            if stddev == 0 or abs(value - mean) <= 3 * stddev
        ]
        remaining, n_passes = inliers, n_passes + (len(inliers) < len(remaining))
    return (
        len(values),
        len(remaining),
        n_passes,
        fmean(remaining),
        min(remaining),
        max(remaining),
    )


def test_finds_all_matches_at_edit_distance_one(either_spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("0a😀", repeat=length)
    ]
    words += ["x" * length + word for length in (62, 200) for word in words[:20]]
    Random(0).shuffle(words)
    unknown, known = words[:60], words[60:]
    expected = []
    for word in unknown:
        candidates = [
            known_word for known_word in known if one_edit_apart(word, known_word)
        ]
        expected.append((word, len(candidates), min(candidates, default=None)))
    dfs = [
        make_df(either_spark, "id string", [(word,) for word in word_list * 2])
        for word_list in (unknown, known)
    ]
    assert collect_sorted(find_one_edit_matches(*dfs, "id")) == sort_rows(expected)


def test_chains_resolve_to_root_and_cycles_to_null(spark):
    parents = {node: node - 1 for node in range(300)} | {
        400: 401,
        401: 400,
        402: 401,
        500: 500,
        501: None,
        502: 7,
    }
    expected = {node: (0, node) for node in range(300)} | dict.fromkeys(
        [400, 401, 402], (None, None)
    )
    expected |= {500: (500, 0), 501: (501, 0), 502: (0, 8)}
    roots_df = resolve_chain_roots(
        make_df(spark, "id bigint, parent bigint", parents.items()), "id", "parent"
    )
    assert {row.id: (row.root, row.depth) for row in roots_df.collect()} == expected


def test_intervals_are_start_inclusive_and_end_exclusive(spark):
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(8)]
    intervals = [
        ("a", days[1], days[4]),
        ("a", days[2], days[3]),
        ("a", days[5], days[5]),
        ("a", days[6], None),
    ]
    unmatched_df = find_rows_outside_intervals(
        make_df(spark, "id string, day date", product(["a", "unknown"], days)),
        make_df(spark, "id string, valid_from date, valid_to date", intervals),
        "id",
    )
    assert collect_sorted(unmatched_df, "day", "started", "next_valid_from") == [
        (days[0], False, days[1]),
        (days[4], True, days[5]),
        (days[5], True, days[6]),
    ]


def test_clip_outliers_matches_reference_implementation(spark):
    rng = Random(0)
    groups = {
        "never settles": [3.0**power for power in range(40)],
        "on the limit": [1.0] * 9 + [11.0],
        "equal": [0.1] * 30,
        "single": [5.0],
        None: [rng.lognormvariate(10, 0.5) for _ in range(300)],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = make_df(spark, "group string, pay double", rows)
    limits_df = clip_outliers(df, ["group"], "pay", max_passes=4)
    assert_same_rows(
        collect_sorted(limits_df),
        [(group, *expected_clip_stats(values, 4)) for group, values in groups.items()],
    )
