"""Strict parsing of strings that must contain exactly one JSON object."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    octet_length,
    regexp_replace,
    when,
    xxhash64,
)

from plumbline.functions.results import with_pushdown_barrier
from plumbline.functions.text import sql_name

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # Raise the parser limits so that valid JSON is never rejected for its size.
    **dict.fromkeys(("maxNumLen", "maxNestingDepth", "maxStringLen"), str(2**31 - 1)),
    "columnNameOfCorruptRecord": "malformed",
}
# The parser's 50,000-byte key limit is not configurable. Keys of up to this many characters always fit.
_MAX_KEY_CHARACTERS = 10_000
_CHARACTER = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
# Match every string so that a closing quote is never mistaken for an opening one. Group 1 captures
# the string's content, unless it is a valid key that exceeds the length limit.
_STRING = rf'(?s)"(?:{_CHARACTER}{{{_MAX_KEY_CHARACTERS + 1},}}+(?="\s*:)|((?:[^"\\]++|\\.)*+))("?)'


def with_json_fields(
    df: DataFrame, json_col: str, fields: Mapping[str, str]
) -> DataFrame:
    """Add a ``corrupt`` flag and a string column per entry in ``fields`` (column name to top-level JSON key).

    Keys are case-sensitive, and missing keys yield null. All fields of a corrupt record are null.

    ``from_json`` stops after the first value and ignores the rest. To detect trailing content, the
    input is parsed as the first element of an array, followed by a sentinel containing the input's
    hash. The sentinel only appears as the second element if the input is a single JSON value.
    """
    sentinel = xxhash64(json_col).cast("string")
    envelope = concat(
        lit('{"items":['),
        _replace_long_keys(json_col),
        lit(',{"_seal":"'),
        sentinel,
        lit('"}]}'),
    )
    item_schema = ", ".join(
        f"{sql_name(key)}: string" for key in [*fields.values(), "_seal"]
    )
    parsed = from_json(
        envelope,
        f"items array<struct<{item_schema}>>, malformed string",
        _STRICT_JSON_OPTIONS,
    )
    is_single_object = expr(
        "_json.malformed IS NULL AND size(_json.items) = 2 AND get(_json.items, 0) IS NOT NULL"
    )
    sentinel_matches = expr("get(_json.items, 1)._seal") == sentinel
    field_columns = {
        name: expr(
            f"CASE WHEN NOT corrupt THEN get(_json.items, 0).{sql_name(key)} END"
        )
        for name, key in fields.items()
    }
    return (
        df.withColumn("_json", with_pushdown_barrier(parsed))
        .withColumn(
            "corrupt", ~coalesce(is_single_object & sentinel_matches, lit(False))
        )
        .withColumns(field_columns)
        .drop("_json")
    )


def _replace_long_keys(json_col: str) -> Column:
    """Replace oversized JSON keys with the empty key. This never makes invalid JSON valid."""
    shortened = regexp_replace(json_col, _STRING, '"$1$2')
    return when(octet_length(json_col) > _MAX_KEY_CHARACTERS, shortened).otherwise(
        col(json_col)
    )
