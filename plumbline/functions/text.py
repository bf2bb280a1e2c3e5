"""Helpers for string values and for quoting identifiers and literals in Spark SQL."""

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, translate

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fold_name(name: str) -> str:
    """Lowercase ASCII letters only, so that non-ASCII characters can't case-fold into a known name."""
    return name.translate(_ASCII_LOWERCASE_TABLE)


def fold_case(text: Column | str) -> Column:
    """Lowercase the ASCII letters in a column, as in :func:`fold_name`."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def unique_column_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Build a temporary column name by prefixing ``candidate`` with ``_`` until no existing name starts with it."""
    lowercase_names = [name.lower() for name in existing_names]
    while any(name.startswith(candidate.lower()) for name in lowercase_names):
        candidate = f"_{candidate}"
    return candidate


def sql_name(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | int | None) -> str:
    """Format a value as a SQL literal. Braces are escaped so that Spark doesn't expand ``${...}``."""
    if isinstance(value, str):
        return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"
    return "NULL" if value is None else str(value)
