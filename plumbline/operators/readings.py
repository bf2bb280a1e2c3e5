"""Resolve and parse the columns that conditions reference. Name matching is case-insensitive."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructField

from plumbline.functions.numbers import (
    parse_array_sql,
    is_negative_sql,
    number_sql,
    numeric_array_sql,
    whole_number_sql,
)
from plumbline.functions.text import fold_name, sql_name, unique_column_name
from plumbline.plans.conditions import ParseMode, ColumnRef

_PARSERS = {
    ParseMode.NUMBER: number_sql,
    ParseMode.WHOLE_NUMBER: whole_number_sql,
    ParseMode.NEGATIVE: is_negative_sql,
}
# The JVM doesn't JIT-compile methods larger than 8 kB, and each inlined parser takes about 1 kB.
_MAX_INLINE_PARSERS = 6


def bind_column_refs(
    df: DataFrame, refs: Iterable[ColumnRef], seldom_needed: Collection[ColumnRef] = ()
) -> tuple[DataFrame, dict[ColumnRef, str]]:
    """Return the DataFrame with temporary columns added, and a SQL expression for each column reference.

    Strings are parsed once into temporary columns shared by all rules. References in
    ``seldom_needed`` may be parsed inline instead, so only rows that reach the expression are parsed.
    """
    sql_by_ref: dict[ColumnRef, str] = {}
    string_exprs: dict[ColumnRef, str] = {}
    for ref in refs:
        field = resolve_field(df, ref)
        column_sql = sql_name(field.name)
        if ref.kind is ParseMode.TEXT:
            sql_by_ref[ref] = f"CAST({column_sql} AS STRING)"
        elif ref.kind is ParseMode.STORED or isinstance(field.dataType, NumericType):
            sql_by_ref[ref] = (
                f"{column_sql} < 0" if ref.kind is ParseMode.NEGATIVE else column_sql
            )
        else:
            string_exprs[ref] = f"CAST({column_sql} AS STRING)"

    can_inline = (
        len({(ref.kind, expr) for ref, expr in string_exprs.items()})
        <= _MAX_INLINE_PARSERS
    )
    df, parsed = (
        _parse_as_columns(df, string_exprs, seldom_needed)
        if can_inline
        else _parse_as_arrays(df, string_exprs)
    )
    return df, sql_by_ref | parsed


def can_resolve(df: DataFrame, ref: ColumnRef) -> bool:
    """Return whether the reference matches exactly one column."""
    return len(_find_fields_by_name(df, ref.column)) == 1


def resolve_field(df: DataFrame, ref: ColumnRef) -> StructField:
    """Resolve a column reference to its schema field."""
    fields = _find_fields_by_name(df, ref.column)
    if len(fields) != 1:
        raise ValueError(
            f"The rules need exactly one column {ref.column}, but the table has {df.columns}"
        )
    return fields[0]


def _find_fields_by_name(df: DataFrame, name: str) -> list[StructField]:
    normalized_name = fold_name(name)
    return [field for field in df.schema if fold_name(field.name) == normalized_name]


def _parse_as_columns(
    df: DataFrame,
    string_exprs: Mapping[ColumnRef, str],
    seldom_needed: Collection[ColumnRef],
) -> tuple[DataFrame, dict[ColumnRef, str]]:
    """Parse each column reference with a separate expression."""
    sql_by_ref = {ref: _PARSERS[ref.kind](expr) for ref, expr in string_exprs.items()}
    shared_exprs = dict.fromkeys(
        expr for ref, expr in sql_by_ref.items() if ref not in seldom_needed
    )
    aliases = {
        expr: unique_column_name(f"_parsed_{i}", df.columns)
        for i, expr in enumerate(shared_exprs)
    }
    df = df.selectExpr("*", *[f"{expr} AS {alias}" for expr, alias in aliases.items()])
    return df, {ref: aliases.get(expr, expr) for ref, expr in sql_by_ref.items()}


def _parse_as_arrays(
    df: DataFrame, string_exprs: Mapping[ColumnRef, str]
) -> tuple[DataFrame, dict[ColumnRef, str]]:
    """Parse the column references into one array column per parse mode."""
    sql_by_ref = {}
    for mode, parser in _PARSERS.items():
        mode_exprs = {
            ref: expr for ref, expr in string_exprs.items() if ref.kind is mode
        }
        if mode_exprs:
            inputs, alias = list(
                dict.fromkeys(mode_exprs.values())
            ), unique_column_name(f"_parsed_{mode.value}", df.columns)
            array_sql = (
                numeric_array_sql(inputs)
                if mode is ParseMode.NUMBER
                else parse_array_sql(parser, inputs)
            )
            df = df.selectExpr("*", f"{array_sql} AS {alias}")
            sql_by_ref |= {
                ref: f"get({alias}, {inputs.index(expr)})"
                for ref, expr in mode_exprs.items()
            }
    return df, sql_by_ref
