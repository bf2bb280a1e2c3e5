"""Tests for table normalization and set-based comparison."""

from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import upper

from plumbline import column_is_equal, compare_tables, differences
from plumbline.operators.columns import (
    apply_to_columns,
    normalize,
    select_for_comparison,
)
from plumbline.operators.compare import compare_by_key
from tests.support import sort_rows, collect_sorted, make_df

SCHEMA = "key string, a string, b string"


def random_rows(seed: int) -> list[tuple]:
    rng = Random(seed)
    keys = [None, "", *map(str, range(80)), *["frequent"] * 40]
    return [
        (rng.choice(keys), rng.choice([None, "1"]), rng.choice([None, "1", "2", "3"]))
        for _ in range(200)
    ]


def test_apply_to_columns_transforms_only_listed_columns(spark):
    df = make_df(spark, "`a.b` string, c string", [("x", "y")])
    assert collect_sorted(apply_to_columns(df, ["a.b"], upper)) == [("X", "y")]


def test_normalize_trims_spaces_and_rounds_half_away_from_zero(spark):
    rows = [
        (" a ", "2.5", -2.5, "x"),
        ("\tb", "-0.4", 0.5, "x"),
        ("  ", "n/a", None, "x"),
    ]
    df = make_df(spark, "key string, text string, typed double, other string", rows)
    normalized_df = normalize(df, ["key"], ["text", "typed"])
    assert collect_sorted(normalized_df) == [
        ("", None, None),
        ("\tb", 0, 1),
        ("a", 3, -3),
    ]
    assert collect_sorted(
        normalize(normalized_df, ["key"], ["text", "typed"])
    ) == collect_sorted(normalized_df)
    with pytest.raises(ValueError):
        select_for_comparison(df, [], [])


def test_differences_match_set_symmetric_difference(either_spark):
    left, right = random_rows(1), random_rows(2)
    left_cells, right_cells = (
        {(key, *cell) for key, *values in rows for cell in zip("ab", values)}
        for rows in (left, right)
    )
    diff_df = differences(
        *[make_df(either_spark, SCHEMA, rows) for rows in (left, right)],
        ["key"],
        ["a", "b"]
    )
    assert collect_sorted(diff_df) == sort_rows(
        (*cell, cell in left_cells) for cell in left_cells ^ right_cells
    )


@pytest.mark.parametrize("numeric", ["a", "ab", "abc", "bc"])
def test_compare_tables_counts_every_group_with_same_or_mixed_measure_types(
    either_spark, numeric
):
    def generate_rows(seed: int) -> list[tuple]:
        rng = Random(seed)
        choices = (
            [None, 1, 2],
            [None, "", " k", *"kkkkx"],
            [None, *range(9)],
            [None, -0.0, 0.0, 1.0],
            [None, 7.0],
        )
        return [tuple(map(rng.choice, choices)) for _ in range(60)]

    def get_cells(rows: list[tuple], group: int | None, measure: str) -> set[tuple]:
        return {
            (key and key.strip(), values["abc".index(measure)])
            for file, key, *values in rows
            if file == group
        }

    shared_row = (3, None, None, None, None)
    left = [*generate_rows(1), shared_row, shared_row, (4, "k", 1, 1.0, None)]
    right = [*generate_rows(2), shared_row, (5, "", None, 2.0, 2.0)]
    expected = []
    for group, measure in product({row[0] for row in left + right}, numeric):
        left_cells = get_cells(left, group, measure)
        right_cells = get_cells(right, group, measure)
        result = "Success" if left_cells == right_cells else "Failure"
        expected.append(
            (
                group,
                measure,
                len(left_cells - right_cells),
                len(right_cells - left_cells),
                result,
            )
        )

    def run_comparison(*datasets: list[tuple]) -> list[tuple]:
        dfs = [
            make_df(
                either_spark, "file int, key string, a bigint, b double, c double", rows
            )
            for rows in datasets
        ]
        return collect_sorted(
            compare_tables(*dfs, ["file", "key"], list(numeric), by=["file"])
        )

    assert run_comparison(left, right) == sort_rows(expected)
    assert run_comparison([], []) == []


def test_compare_by_key_flags_keys_with_unmatched_rows(spark):
    left, right = random_rows(1), random_rows(1)[20:]
    differing_keys = {row[0] for row in set(left) ^ set(right)}
    result_df = compare_by_key(
        make_df(spark, SCHEMA, left), make_df(spark, SCHEMA, right), ["key"], ["a", "b"]
    )
    assert dict(result_df.collect()) == {
        row[0]: row[0] in differing_keys for row in left
    }


def test_column_is_equal_ignores_duplicates_and_matches_nulls_nans_and_signed_zeros(
    spark,
):
    rows = [("a", None), (None, float("nan")), ("c", 1.25)]
    left_df = make_df(spark, "key string, value double", [*rows, ("zero", 0.0)])
    right_df = make_df(
        spark, "key string, value double", [*rows, *rows, ("zero", -0.0)]
    )
    assert column_is_equal(left_df, right_df, ["key"], "value")
    assert not column_is_equal(
        left_df, right_df.where("key IS NOT NULL"), ["key"], "value"
    )


def test_compare_tables_supports_mixed_types_arbitrary_column_names_and_no_grouping(
    spark,
):
    text_df = make_df(
        spark,
        "`the.key` string, value string, l string",
        [(" x", "p", "1.5"), ("y", "q", "7")],
    )
    typed_df = make_df(
        spark,
        "`the.key` string, value string, l double",
        [("x", "p", 2.2), ("z", "q", 7.0)],
    )
    assert collect_sorted(
        compare_tables(text_df, typed_df, ["the.key", "value"], ["l"])
    ) == [("l", 1, 1, "Failure")]
    assert collect_sorted(
        compare_tables(text_df.union(text_df), typed_df, [], ["l"])
    ) == [("l", 0, 0, "Success")]


def test_large_numbers_are_rounded_and_compared(spark):
    left_df, right_df = (
        make_df(spark, "key string, a string", [("k", text)])
        for text in ("20000000000.4", "3e10")
    )
    assert collect_sorted(compare_tables(left_df, right_df, ["key"], ["a"])) == [
        ("a", 1, 1, "Failure")
    ]
    assert collect_sorted(normalize(left_df, ["key"], ["a"])) == [("k", 2e10)]


def test_each_measure_is_compared_in_its_own_type(spark):
    schema = "key string, code string, count bigint, share double"
    left_df = make_df(spark, schema, [("k", "07", 2**53, 0.5)])
    right_df = make_df(spark, schema, [("k", "7", 2**53 + 1, 0.5)])
    diff_df = differences(left_df, right_df, ["key"], ["code", "count", "share"])
    assert collect_sorted(diff_df.where("NOT in_left"), "measure", "value") == [
        ("code", "7"),
        ("count", str(2**53 + 1)),
    ]
    comparison_df = compare_tables(left_df, right_df, ["key"], ["count", "share"])
    assert collect_sorted(comparison_df, "measure", "result") == [
        ("count", "Failure"),
        ("share", "Success"),
    ]
