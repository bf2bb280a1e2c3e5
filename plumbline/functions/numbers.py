"""Parse numbers from string columns.

All columns in delivered files are strings, and some values are not numeric. These expressions never
raise, regardless of ANSI mode: invalid values parse to null.

A valid *number* is an optional sign, ASCII digits with at most one decimal point and an optional
exponent, possibly padded with spaces or tabs. It is parsed to ten decimal places and must be below
10^10 in magnitude. The regexes are needed because Spark's built-in cast is more permissive (it
accepts full-width digits, and line breaks as padding).

Parsing dominates the cost of a scan, so each parser first tries a fast path for common input.
Functions ending in ``_sql`` take and return SQL expression strings.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr
from pyspark.sql.types import NumericType

from plumbline.functions.text import sql_name

_MANTISSA = r"\A[ \t]*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_PLAIN = _MANTISSA + r"[ \t]*+\z"
_SCIENTIFIC = _MANTISSA + r"[eE][+-]?+[0-9]++[ \t]*+\z"
NUMBER_PATTERN = f"{_PLAIN}|{_SCIENTIFIC}"
_DIGITS = r"\A[0-9]{1,10}+\z"
# Matches comma-joined, non-empty values that Spark's cast accepts or rejects exactly as our parser does.
_CASTABLE = r"\A(?:[-.0-9]++(?:,|[eE][+-]?+0?[0-9],))*+\z"


def number(column: str) -> Column:
    """Parse a string column as ``decimal(20,10)``, returning null for invalid values."""
    return expr(number_sql(sql_name(column)))


def parse_whole_number(column: str) -> Column:
    """Parse a string column as integers, truncating toward zero. Scientific notation parses to null."""
    return expr(whole_number_sql(sql_name(column)))


def round_half_up(value: Column) -> Column:
    """Round a numeric value to the nearest integer, with ties away from zero."""
    return F.round(value, 0)


def number_of(table: DataFrame, name: str) -> Column:
    """Return a numeric column unchanged, or parse any other type as in :func:`number`."""
    return _parse_unless_typed(number_sql, table, name)


def any_number_of(table: DataFrame, name: str) -> Column:
    """Like :func:`number_of`, but parse strings as doubles, with no magnitude limit."""
    return _parse_unless_typed(_double_sql, table, name)


def to_numeric_array(table: DataFrame, names: Sequence[str]) -> Column:
    """Combine the given columns into a numeric array."""
    if _all_string_columns(table, names):
        return expr(numeric_array_sql([sql_name(name) for name in names]))
    return array(*[number_of(table, name) for name in names])


def rounded_numbers_of(table: DataFrame, names: Sequence[str]) -> Column:
    """Combine the given columns into a numeric array, rounding each value to the nearest integer."""
    if _all_string_columns(table, names):
        return to_numeric_array(table, names).cast("array<decimal(11,0)>")
    return array(*[round_half_up(number_of(table, name)) for name in names])


def number_sql(text: str) -> str:
    """Build SQL that parses ``text`` as in :func:`number`."""
    # Handle extreme exponents in floating point: rescaling 1e-999999999 as a decimal
    # would take minutes.
    magnitude = f"abs(TRY_CAST({text} AS DOUBLE))"
    return f"""TRY_CAST(CASE WHEN {text} RLIKE r'{_PLAIN}' THEN {text}
                             WHEN {text} NOT RLIKE r'{_SCIENTIFIC}' THEN NULL
                             WHEN {magnitude} < 1e-11 THEN '0'
                             WHEN {magnitude} < 1e11 THEN {text} END AS DECIMAL(20, 10))"""


def whole_number_sql(text: str) -> str:
    """Build SQL that parses ``text`` as in :func:`parse_whole_number`."""
    return f"""CASE WHEN {text} RLIKE r'{_DIGITS}' THEN TRY_CAST({text} AS BIGINT)
                    WHEN {text} RLIKE r'{_PLAIN}' THEN CAST(TRY_CAST({text} AS DECIMAL(20, 10)) AS BIGINT) END"""


def is_negative_sql(text: str) -> str:
    """Build a SQL predicate that is true if ``text`` is a negative number, and false or null otherwise."""
    return f"(contains({text}, '-') AND {number_sql(text)} < 0)"


def numeric_array_sql(exprs: Sequence[str]) -> str:
    """Build SQL that parses the string expressions into a numeric array."""
    args_sql = ", ".join(exprs)
    return f"""IF(concat_ws(',', {args_sql}, '') RLIKE r'{_CASTABLE}',
                  TRY_CAST(array({args_sql}) AS ARRAY<DECIMAL(20, 10)>),
                  {parse_array_sql(number_sql, exprs)})"""


def parse_array_sql(parser: Callable[[str], str], exprs: Iterable[str]) -> str:
    """Build SQL that applies ``parser`` to each expression and returns the results as an array.

    All elements share one parser expression. Inlining it per element would make the generated
    method too large for the JVM to compile.
    """
    return f"transform(array({', '.join(exprs)}), _text -> {parser('_text')})"


def _double_sql(text: str) -> str:
    return f"IF({text} RLIKE r'{NUMBER_PATTERN}', TRY_CAST({text} AS DOUBLE), NULL)"


def _parse_unless_typed(
    parser: Callable[[str], str], table: DataFrame, name: str
) -> Column:
    column = sql_name(name)
    is_numeric = isinstance(table.selectExpr(column).schema[0].dataType, NumericType)
    return expr(column if is_numeric else parser(f"CAST({column} AS STRING)"))


def _all_string_columns(table: DataFrame, names: Sequence[str]) -> bool:
    dtypes = dict(table.dtypes)
    return all(dtypes.get(name) == "string" for name in names)
