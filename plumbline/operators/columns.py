"""Column-wise transforms that prepare a table for validation or comparison."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim

from plumbline.functions.numbers import any_number_of, round_half_up
from plumbline.functions.text import sql_literal, sql_name

# Returns the named column of a DataFrame as a numeric expression.
NumberReader = Callable[[DataFrame, str], Column]


def apply_to_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to each listed column in a single projection."""
    return df.withColumns({name: transform(col(sql_name(name))) for name in columns})


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces from the listed columns, skipping non-string columns."""
    return apply_to_columns(df, text_columns(df.select(*map(sql_name, columns))), trim)


def round_columns(
    df: DataFrame, columns: Sequence[str], read_number: NumberReader = any_number_of
) -> DataFrame:
    """Round the listed columns to whole numbers. Non-numeric strings become null."""
    return df.withColumns(
        {name: round_half_up(read_number(df, name)) for name in columns}
    )


def select_for_comparison(
    df: DataFrame, group_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Select the grouping and numeric columns, trimming only the grouping columns."""
    if not group_cols and not numeric_cols:
        raise ValueError("Name at least one grouping or numeric column")
    return trim_columns(
        df.select(*map(sql_name, [*group_cols, *numeric_cols])), group_cols
    )


def normalize(
    df: DataFrame,
    group_cols: Sequence[str],
    numeric_cols: Sequence[str],
    read_number: NumberReader = any_number_of,
) -> DataFrame:
    """Select the trimmed grouping columns and the rounded numeric columns."""
    return round_columns(
        select_for_comparison(df, group_cols, numeric_cols), numeric_cols, read_number
    )


def with_placeholders(
    df: DataFrame, column: str, values: Iterable[str | int]
) -> DataFrame:
    """Append an otherwise null row per value, so grouping by ``column`` also reports empty groups."""
    explode_sql = (
        f"explode(array({', '.join(map(sql_literal, values))})) AS {sql_name(column)}"
    )
    placeholders = df.sparkSession.range(1, numPartitions=1).selectExpr(explode_sql)
    return df.unionByName(placeholders, allowMissingColumns=True)
