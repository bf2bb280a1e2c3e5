"""Expressions that derive rule results from counts, and helpers for building result rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr, try_divide, when

from plumbline.functions.text import sql_literal

SUCCESS = "Success"
FAILURE = "Failure"


def status(condition: Column) -> Column:
    """Return ``Success`` where the condition is true and ``Failure`` where it is false or null."""
    return when(condition, SUCCESS).otherwise(FAILURE)


def rule_result(min_percent: Column | int = 100) -> Column:
    """Return ``Success`` if ``n_match`` is at least ``min_percent`` percent of ``n_rows``, else ``Failure``.

    A rule that applies to no rows fails, since there is no evidence that it holds.
    """
    return status(expr("100 * n_match") >= expr("nullif(n_rows, 0)") * min_percent)


def match_ratio() -> Column:
    """Return ``n_match / n_rows``, or null if the rule applies to no rows."""
    return try_divide("n_match", "n_rows")


def literal_at(values: Iterable[str | int | None], index_col: str) -> Column:
    """Look up a literal in ``values`` by the 0-based index in ``index_col``."""
    return expr(f"get(array({', '.join(map(sql_literal, values))}), {index_col})")


def set_bit_positions(mask: str, width: int) -> Column:
    """Return the positions of the set bits in the SQL expression ``mask``, in ascending order."""
    return expr(
        f"filter(sequence(0, {width - 1}), position -> getbit({mask}, position) = 1)"
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression so that a downstream filter doesn't evaluate it again.

    Predicate pushdown inlines a projected expression into the filters that reference it, but it stops
    at a generator. A generator also gets its own method in the generated code.
    """
    return explode(array(value))
