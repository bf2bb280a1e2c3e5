"""Row-level conditions.

A condition has two forms: the display text for reports, and the SQL that is evaluated. They
differ because input values are strings. ``AGE BETWEEN 0 AND 100`` is easy to read, but under
ANSI mode it would fail the job on a value such as ``forty``. The evaluated SQL therefore uses
:class:`ColumnRef` placeholders, which are resolved according to the column's type and never raise.

A condition that evaluates to null is treated as not met.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from enum import Enum

from plumbline.functions.text import sql_literal

Bound = int | float | Decimal


class ParseMode(Enum):
    """How a condition interprets a column's values."""

    STORED = "stored"
    TEXT = "text"
    NUMBER = "number"
    WHOLE_NUMBER = "whole"
    NEGATIVE = "negative"
    LISTED = "listed"


@dataclass(frozen=True)
class ColumnRef:
    """A column reference with a parse mode. Its string form is the placeholder used in a condition's SQL."""

    column: str
    kind: ParseMode
    list_name: str = ""

    def __str__(self) -> str:
        # Braces in SQL literals are escaped, so a literal can't collide with this placeholder.
        return f"${{{self.kind.value} {self.column!r} {self.list_name!r}}}"


@dataclass(frozen=True)
class Condition:
    """A row-level predicate. ``free_sql`` lists the raw SQL fragments that reference columns directly."""

    wording: str
    sql: str
    readings: tuple[ColumnRef, ...] = ()
    free_sql: tuple[str, ...] = ()

    def bound_sql(self, sql_by_ref: Mapping[ColumnRef, str]) -> str:
        """Return the SQL to evaluate, with each column placeholder replaced by its expression."""
        sql = self.sql
        for ref in self.readings:
            sql = sql.replace(str(ref), f"({sql_by_ref[ref]})")
        return sql

    def __and__(self, other: "Condition") -> "Condition":
        return Condition(
            f"({self.wording}) AND ({other.wording})",
            f"({self.sql}) AND ({other.sql})",
            self.readings + other.readings,
            self.free_sql + other.free_sql,
        )

    def __invert__(self) -> "Condition":
        return Condition(
            f"NOT ({self.wording})", f"NOT ({self.sql})", self.readings, self.free_sql
        )


def expression(sql: str) -> Condition:
    """Wrap a boolean Spark SQL expression. It uses non-ANSI semantics, so invalid values never raise.

    A string compared with an integer is truncated to a 32-bit integer. Compared with a decimal, or
    used in arithmetic, it is cast to double. A string that can't be cast becomes null.
    """
    return Condition(sql, sql, free_sql=(sql,))


def is_null(column: str) -> Condition:
    """Check that the value is null."""
    ref = ColumnRef(column, ParseMode.STORED)
    return Condition(f"{column} is Null", f"{ref} IS NULL", (ref,))


def not_null(column: str) -> Condition:
    """Check that the value is not null. Empty strings pass."""
    ref = ColumnRef(column, ParseMode.STORED)
    return Condition(f"{column} IS NOT NULL", f"{ref} IS NOT NULL", (ref,))


def all_null(columns: Sequence[str]) -> Condition:
    """Check that all of the columns are null."""
    if not columns:
        raise ValueError("all_null needs at least one column")
    refs = tuple(ColumnRef(column, ParseMode.STORED) for column in columns)
    display_text = " AND ".join(f"({column} IS NULL)" for column in columns)
    return Condition(display_text, " AND ".join(f"{ref} IS NULL" for ref in refs), refs)


def blank(column: str) -> Condition:
    """Check that the value is null or empty. Whitespace does not count as blank."""
    ref = ColumnRef(column, ParseMode.TEXT)
    return Condition(
        f"ISNULL(NULLIF({column}, ''))", f"{ref} IS NULL OR {ref} = ''", (ref,)
    )


def upper_case(column: str) -> Condition:
    """Check that the value is null or equals its uppercase form."""
    return _unchanged_by("UPPER", column)


def trimmed(column: str) -> Condition:
    """Check that the value is null or has no leading or trailing spaces. Tabs and non-breaking spaces pass."""
    return _unchanged_by("TRIM", column)


def equal_text(column: str, value: str | None) -> Condition:
    """Check that the value equals the given string exactly. Null never matches."""
    ref = ColumnRef(column, ParseMode.TEXT)
    literal = sql_literal(value)
    return Condition(f"{column} = {literal}", f"{ref} = {literal}", (ref,))


def one_of(column: str, values: Iterable[str]) -> Condition:
    """Check that the value is null or exactly matches one of a few strings. For long lists see :func:`in_list`."""
    ref = ColumnRef(column, ParseMode.TEXT)
    literals = ",".join(sql_literal(value) for value in values)
    sql = f"{ref} IS NULL OR {ref} IN ({literals})" if literals else f"{ref} IS NULL"
    return Condition(f"`{column}` IS NULL OR `{column}` IN ({literals})", sql, (ref,))


def in_list(column: str, list_name: str) -> Condition:
    """Check that the value is null or in a list of any size, supplied as a lookup table at run time."""
    ref = ColumnRef(column, ParseMode.LISTED, list_name)
    return Condition("", str(ref), (ref,))


def is_number(column: str) -> Condition:
    """Check that the value is numeric."""
    ref = ColumnRef(column, ParseMode.NUMBER)
    return Condition(
        f"CAST({column} AS DECIMAL(20,10)) IS NOT NULL", f"{ref} IS NOT NULL", (ref,)
    )


def between(column: str, low: Bound, high: Bound) -> Condition:
    """Check that the value is a number in the inclusive range."""
    return _in_range(ColumnRef(column, ParseMode.NUMBER), low, high)


def whole_between(column: str, low: Bound, high: Bound) -> Condition:
    """Check that the value is in the inclusive range. Numeric strings are truncated toward zero."""
    return _in_range(ColumnRef(column, ParseMode.WHOLE_NUMBER), low, high)


def integer_below(column: str, limit: int) -> Condition:
    """Check that the value is less than ``limit``. Numeric strings are truncated toward zero."""
    ref = ColumnRef(column, ParseMode.WHOLE_NUMBER)
    return Condition(f"{column} < {limit}", f"{ref} < {limit}", (ref,))


def equal_number(column: str, value: Bound) -> Condition:
    """Check that the value equals the given number, regardless of formatting."""
    ref = ColumnRef(column, ParseMode.NUMBER)
    return Condition(f"{column} == {float(value)}", f"{ref} = {value}", (ref,))


def not_negative(column: str) -> Condition:
    """Check that the value is not a negative number. Nulls and non-numeric strings pass."""
    negative_ref = ColumnRef(column, ParseMode.NEGATIVE)
    display_text = f"COALESCE(CAST({column} AS DECIMAL(20,10)), 0.0) >= 0"
    return Condition(display_text, f"{negative_ref} IS NOT TRUE", (negative_ref,))


def positive(column: str) -> Condition:
    """Check that the value is null or positive. Non-numeric strings fail, as does ``"0.5"``, which truncates to 0."""
    raw_ref = ColumnRef(column, ParseMode.STORED)
    int_ref = ColumnRef(column, ParseMode.WHOLE_NUMBER)
    return Condition(
        f"COALESCE({column}, 1) > 0",
        f"{raw_ref} IS NULL OR {int_ref} > 0",
        (raw_ref, int_ref),
    )


def _unchanged_by(function: str, column: str) -> Condition:
    ref = ColumnRef(column, ParseMode.TEXT)
    display_text = f"COALESCE({column}, '') == COALESCE({function}({column}), '')"
    return Condition(display_text, f"{ref} <=> {function}({ref})", (ref,))


def _in_range(value: ColumnRef, low: Bound, high: Bound) -> Condition:
    display_text = f"{value.column} BETWEEN {low} AND {high}"
    return Condition(display_text, f"{value} >= {low} AND {value} <= {high}", (value,))
