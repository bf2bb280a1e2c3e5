"""Tests for parsing text as numbers, CSV fields and JSON objects. The malformed inputs are synthetic."""

import re
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit, transform

from plumbline.functions.delimited import field_value, split_fields
from plumbline.functions.numbers import (
    is_negative_sql,
    number,
    to_numeric_array,
    rounded_numbers_of,
    parse_whole_number,
)
from plumbline.functions.results import status
from plumbline.functions.strict_json import with_json_fields
from plumbline.functions.text import sql_literal
from tests.awkward import EDGE_CASE_NUMBERS, EDGE_CASE_TEXTS
from tests.support import make_df

EXTREME_NUMBERS = [
    *[
        "1e-999999999",
        "1e999999999",
        "0e50",
        "0e9",
        "1e10",
        "9.9e9",
        "5e-11",
        "4.9e-11",
        "-5E-11",
        "1e",
        "e1",
        "1d",
    ],
    *[
        "9999999999.99999999994",
        "9999999999.99999999995",
        "0" * 80 + "7",
        "0." + "0" * 80 + "1",
        "7\n",
        "\u00a07",
    ],
    *[
        "1.2.3",
        "--1",
        "1-",
        "1,",
        "1,2",
        "４２",
        "Infinity",
        "0x1F",
        "0.99999999995",
        "-0.49999999995",
    ],
]


def expected_number(text: str | None) -> Decimal | None:
    if text is None or not re.fullmatch(
        r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*", text
    ):
        return None
    if Decimal(text).copy_abs() >= Decimal("9999999999.99999999995"):
        return None
    return Decimal(text).quantize(Decimal("1e-10"), ROUND_HALF_UP)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsers_match_decimal_arithmetic(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    rng = Random(0)
    fuzz_inputs = [
        "".join(rng.choices("0014559.-+eE ,", k=rng.randrange(1, 8)))
        for _ in range(3000)
    ]
    text_df = make_df(
        session,
        "text string",
        [
            (text,)
            for text in EDGE_CASE_NUMBERS
            + EDGE_CASE_TEXTS
            + EXTREME_NUMBERS
            + fuzz_inputs
        ],
    )
    parsed_df = text_df.select(
        "text",
        number("text"),
        to_numeric_array(text_df, ["text", "text"])[1],
        rounded_numbers_of(text_df, ["text"])[0],
        parse_whole_number("text"),
        expr(f"{is_negative_sql('text')} IS TRUE"),
    )
    for text, *actual in parsed_df.collect():
        expected = expected_number(text)
        if expected is None:
            assert actual == [None, None, None, None, False], text
        else:
            expected_int = None if "e" in text.lower() else int(expected)
            assert actual == [
                expected,
                expected,
                expected.quantize(1, ROUND_HALF_UP),
                expected_int,
                expected < 0,
            ], text


def test_split_fields_splits_on_unquoted_commas(spark):
    expected = {
        "a, b ,c": ["a", " b ", "c"],
        'a,"b,c",': ["a", "b,c", None],
        '"",NULL," "': [None, "NULL", " "],
        '"say ""x"""': ['say "x"'],
        '"open,b': ['"open', "b"],
        ",": [None, None],
    }
    lines_df = make_df(spark, "line string", [(line,) for line in expected])
    assert (
        dict(
            lines_df.select(
                "line", transform(split_fields(col("line")), field_value)
            ).collect()
        )
        == expected
    )


def test_json_parsing_requires_single_well_formed_object(spark):
    valid = {
        '{"AGE": "7"}': "7",
        ' {"AGE": -70}\n': "-70",
        '{"AGE": ""}': "",
        '{"AGE": "\\u00e9"}': "é",
        '{"age": "7", "OLD": {"AGE": "8"}}': None,
        '{"malformed": "x", "_seal": "1"}': None,
        "{}": None,
    }
    corrupt = [
        None,
        "",
        "null",
        "7",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]}",
        "{'AGE': 7}",
        '{"AGE": NaN}',
        '{"AGE": 07}',
    ]
    corrupt += [
        '{"AGE": "7",}',
        '{"AGE": "7"',
        '{"NOTE": "a\nb"}',
        '{"NOTE": "\\x"}',
        '{"NOTE": [1,]}',
        "{AGE: 7}",
    ]
    json_df = make_df(spark, "body string", [(body,) for body in [*valid, *corrupt]])
    actual = {
        row.body: (row.corrupt, row.age)
        for row in with_json_fields(json_df, "body", {"age": "AGE"}).collect()
    }
    assert actual == {
        body: (False, age) for body, age in valid.items()
    } | dict.fromkeys(corrupt, (True, None))


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "a\\b",
        "\\",
        "${spark.app.name}",
        "two\nlines",
        "100%_",
        "\\u0041",
        None,
        7,
    ]
    assert list(spark.range(1).selectExpr(*map(sql_literal, values)).first()) == values


def test_status_is_success_only_for_true(spark):
    status_df = spark.range(1).select(
        *[status(lit(passed).cast("boolean")) for passed in (True, False, None)]
    )
    assert list(status_df.first()) == ["Success", "Failure", "Failure"]
