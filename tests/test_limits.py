"""Tests for boundary values and for valid input that exceeds default parser limits."""

from decimal import Decimal

from plumbline.functions.strict_json import with_json_fields
from plumbline.operators.outliers import clip_outliers
from tests.support import collect_sorted, make_df


def test_value_at_exactly_three_standard_deviations_is_not_clipped(spark):
    salaries = [Decimal(12_345_678) * step + Decimal("0.07") for step in range(1, 60)]
    rows = [
        (sender, salary + Decimal("0.01") * (i == 0))
        for sender, salary in enumerate(salaries)
        for i in range(10)
    ]
    clipped_df = clip_outliers(
        make_df(spark, "sender int, salary decimal(20,10)", rows), ["sender"], "salary"
    )
    assert set(collect_sorted(clipped_df, "n_kept", "n_passes")) == {(10, 0)}


def test_deeply_nested_json_is_valid(spark):
    body = '{"spare": ' + "[" * 5000 + "]" * 5000 + ', "AGE": 7}'
    parsed_df = with_json_fields(
        make_df(spark, "body string", [(body,)]), "body", {"age": "AGE"}
    )
    assert collect_sorted(parsed_df, "corrupt", "age") == [(False, "7")]


def test_json_keys_have_no_length_limit(spark):
    # Some of these synthetic objects are intentionally malformed.
    key, value = "k" * 60_000, 'é\\"' * 30_000
    expected = {
        f'{{"{key}": 1, "AGE": 7}}': (False, "7"),
        f'{{"a": {{"{value}"\n: 1}}, "AGE": "{value}"}}': (False, 'é"' * 30_000),
        f'{{"a": "x", {" " * 60_000} ":": 1, "AGE": "{key}"}}': (False, key),
        f'{{"{key}\\x": 1, "AGE": 7}}': (True, None),
        f'{{"{key}\t": 1, "AGE": 7}}': (True, None),
        f'{{"AGE": 7, "{key}": }}': (True, None),
        f'{{"AGE": 7, "{value}': (True, None),
    }
    parsed_df = with_json_fields(
        make_df(spark, "body string", [(body,) for body in expected]),
        "body",
        {"age": "AGE"},
    )
    actual = {row.body: (row.corrupt, row.age) for row in parsed_df.collect()}
    assert [actual[body] == outcome for body, outcome in expected.items()] == [
        True
    ] * len(expected)
