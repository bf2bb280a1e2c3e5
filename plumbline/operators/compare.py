"""Comparison of two tables, column by column, as sets of (key, value) pairs.

Taking two set differences per column would shuffle both tables dozens of times, and unpivoting
them would shuffle every key once per column. Instead, each row is shuffled once, with its values
packed into an array, and compared locally with the rows that share its key. Only keys that may have
more than two distinct rows on one side are unpivoted, which spreads even a hot key over all partitions.

An array has a single element type, and casting a column could hide its differences, so each data
type is compared separately. A column that is the only one of its type is simply grouped by key and value.

All comparisons are null-safe and ignore duplicate rows.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or, coalesce, col, explode, expr, lit

from plumbline.functions.numbers import any_number_of, round_half_up
from plumbline.functions.results import literal_at, status
from plumbline.functions.text import sql_name
from plumbline.operators.columns import select_for_comparison, with_placeholders
from plumbline.operators.joins import Lookup
from plumbline.plans.catalog import suite_named
from plumbline.sources.workspace import materialize

# Returns the columns to compare as a single array column.
ValuesReader = Callable[[DataFrame, Sequence[str]], Column]


def stored_values(table: DataFrame, columns: Sequence[str]) -> Column:
    """Return the unmodified column values as an array."""
    return array(*[table[sql_name(name)] for name in columns])


def rounded_values(table: DataFrame, columns: Sequence[str]) -> Column:
    """Return an array of the columns parsed as numbers of any magnitude and rounded to whole numbers."""
    return array(*[round_half_up(any_number_of(table, name)) for name in columns])


def compare_tables(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    numeric_cols: Sequence[str],
    values: ValuesReader = rounded_values,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Trim the grouping columns, then round each numeric column and test it for equality.

    Returns one row per ``measure`` with ``n_left_only``, ``n_right_only`` and ``result``. Pass a subset
    of the grouping columns as ``by`` to get these rows for each group.
    """
    tables = [
        select_for_comparison(table, group_cols, numeric_cols)
        for table in (left, right)
    ]
    keys = [f"key_{list(group_cols).index(name)}" for name in by]
    diffs = _compute_differences(*tables, group_cols, numeric_cols, values).select(
        *keys, "measure", "in_left"
    )
    packed_cols = [
        name
        for cols in _group_measures_by_type(*tables, numeric_cols)
        if len(cols) > 1
        for name in cols.values()
    ]
    if not by:
        diffs = with_placeholders(diffs, "measure", numeric_cols)
    elif packed_cols:
        # Measures compared as arrays produce no rows for groups where the tables match.
        groups = reduce(
            DataFrame.union, [table.select(*map(sql_name, by)) for table in tables]
        ).distinct()
        diffs = diffs.union(groups.select("*", explode(lit(packed_cols)), lit(None)))
    counts = diffs.groupBy(*keys, "measure").agg(
        expr("count_if(in_left) AS n_left_only"),
        expr("count_if(NOT in_left) AS n_right_only"),
    )
    results = counts.withColumn(
        "result", status(expr("n_left_only + n_right_only = 0"))
    )
    return results.toDF(*by, *results.columns[len(by) :])


def compare_as(
    file_type: str, left: DataFrame, right: DataFrame, *, by: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`compare_tables` on the grouping and numeric columns of the suite registered as ``file_type``."""
    suite = suite_named(file_type)
    if not suite.numeric:
        raise ValueError(f"Suite {file_type} names no numeric columns to compare")
    return compare_tables(left, right, suite.grouping, suite.numeric, by=by)


def column_is_equal(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str], column: str
) -> bool:
    """Return whether both tables have the same set of (grouping key, ``column``) pairs, without normalization."""
    return differences(left, right, group_cols, [column]).isEmpty()


def differences(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    values: ValuesReader = stored_values,
) -> DataFrame:
    """Return the symmetric difference for each measure as the keys, ``measure``, ``value`` and ``in_left``.

    Each measure is compared in its own data type. If the types differ, ``value`` is cast to string.
    """
    diffs = _compute_differences(left, right, keys, measures, values).where(
        "in_left IS NOT NULL"
    )
    return diffs.toDF(*keys, "measure", "value", "in_left")


def compare_by_key(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    values: ValuesReader = stored_values,
) -> DataFrame:
    """Return each key in either table, with ``differs`` true if any of its rows appears on only one side."""
    tables = [
        table.select(*keys, values(table, measures).alias("values"))
        for table in (left, right)
    ]
    return (
        _union_sides(*tables, keys)
        .groupBy(*keys, coalesce("l", "r"))
        .agg(expr("count(l) = 0 OR count(r) = 0 AS one_sided"))
        .groupBy(*keys)
        .agg(bool_or("one_sided").alias("differs"))
    )


def pair_by_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine the ``values`` columns of two tables into one row per key found in either.

    ``n_left`` and ``n_right`` are the key's row counts. ``left_values`` and ``right_values`` hold each
    side's values, or the minimum if it has several rows. This uses an aggregation instead of a join,
    so a hot key is reduced before the shuffle and never produces a Cartesian product.
    """
    return (
        _union_sides(left, right, keys)
        .groupBy(*keys)
        .agg(
            expr("count(l) AS n_left"),
            expr("count(r) AS n_right"),
            expr("min(l) AS left_values"),
            expr("min(r) AS right_values"),
        )
    )


def _compute_differences(
    left: DataFrame,
    right: DataFrame,
    key_names: Sequence[str],
    measure_names: Sequence[str],
    values: ValuesReader,
) -> DataFrame:
    """Compute :func:`differences`, with the keys aliased to avoid collisions with internal columns.

    A measure that is the only one of its type also returns the values in both tables, with null ``in_left``.
    """
    keys = [f"key_{i}" for i in range(len(key_names))]
    measures = [f"measure_{i}" for i in range(len(measure_names))]
    source_cols = [sql_name(name) for name in [*key_names, *measure_names]]
    tables = [
        table.select(*source_cols).toDF(*keys, *measures) for table in (left, right)
    ]

    diff_dfs = []
    for same_type_measures in _group_measures_by_type(left, right, measure_names):
        compare = (
            _diff_same_type_measures
            if len(same_type_measures) > 1
            else _value_presence_by_side
        )
        diff_dfs.append(compare(tables, keys, same_type_measures, values))
    if len({df.schema["value"].dataType for df in diff_dfs}) > 1:
        diff_dfs = [
            df.withColumn("value", col("value").cast("string")) for df in diff_dfs
        ]
    return reduce(DataFrame.union, diff_dfs)


def _group_measures_by_type(
    left: DataFrame, right: DataFrame, measure_names: Sequence[str]
) -> list[dict[str, str]]:
    """Return one mapping per data type from internal measure aliases to their original names."""
    source_cols = [sql_name(name) for name in measure_names]
    by_type = defaultdict(dict)
    for i, field in enumerate(
        left.select(*source_cols).union(right.select(*source_cols)).schema
    ):
        by_type[field.dataType][f"measure_{i}"] = measure_names[i]
    return list(by_type.values())


def _value_presence_by_side(
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    measures: Mapping[str, str],
    values: ValuesReader,
) -> DataFrame:
    """Return the distinct (key, value) pairs of one measure, with ``in_left`` null for pairs in both tables."""
    [(alias, name)] = measures.items()
    left, right = (
        table.select(*keys, values(table, [alias])[0].alias("value"))
        for table in tables
    )
    return (
        left.withColumn("from_left", lit(True))
        .union(right.withColumn("from_left", lit(False)))
        .groupBy(*keys, "value")
        .agg(
            expr("IF(min(from_left) = max(from_left), min(from_left), NULL) AS in_left")
        )
        .select(*keys, lit(name).alias("measure"), "value", "in_left")
    )


def _diff_same_type_measures(
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    measures: Mapping[str, str],
    values: ValuesReader,
) -> DataFrame:
    """Diff columns of the same data type. ``measures`` maps their internal aliases to their original names."""

    def with_values(table: DataFrame) -> DataFrame:
        return table.withColumn("values", values(table, list(measures)))

    candidates = materialize(
        _union_sides(*map(with_values, tables), keys)
        .groupBy(*keys)
        .agg(
            expr("array(min(l), max(l)) AS left_ends"),
            expr("array(min(r), max(r)) AS right_ends"),
            expr(
                "count(l) > 2 AND min(l) != max(l) OR count(r) > 2 AND min(r) != max(r) AS crowded"
            ),
        )
        .where("crowded OR left_ends != right_ends")
    )
    diffs = _diff_min_max_rows(candidates.where("NOT crowded"), keys)
    keys_to_unpivot = candidates.where("crowded").select(*keys)
    if not keys_to_unpivot.isEmpty():
        key_lookup = Lookup(keys_to_unpivot, keys, null_safe=True)
        filtered_tables = (
            [key_lookup.join(table, "left_semi") for table in tables]
            if keys
            else tables
        )
        diffs = diffs.unionByName(_diff_cells(*map(with_values, filtered_tables), keys))
    return diffs.select(
        *keys,
        literal_at(measures.values(), "position").alias("measure"),
        "value",
        "in_left",
    )


def _union_sides(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union both tables, putting left ``values`` in ``l`` and right ``values`` in ``r``, with a common type."""
    left_df = left.select(*keys, "values", lit(True))
    right_df = right.select(*keys, "values", lit(False))
    combined = left_df.union(right_df).toDF(*keys, "values", "is_left")
    return combined.select(
        *keys,
        expr("IF(is_left, values, NULL) AS l"),
        expr("IF(is_left, NULL, values) AS r"),
    )


def _diff_min_max_rows(min_max_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Diff the keys whose only distinct rows are the minimum and maximum on each side."""

    def values_sql(column: str) -> str:
        return f"IF({column}[0] IS NULL, array(), array({column}[0][position], {column}[1][position]))"

    return (
        min_max_df.withColumn(
            "position",
            expr(
                "explode(sequence(0, size(coalesce(left_ends[0], right_ends[0])) - 1))"
            ),
        )
        .select(
            *keys,
            "position",
            expr(f"{values_sql('left_ends')} AS l"),
            expr(f"{values_sql('right_ends')} AS r"),
        )
        .where("l != r")
        .withColumn("in_left", expr("explode(array(true, false))"))
        .withColumn(
            "value",
            expr("explode(IF(in_left, array_except(l, r), array_except(r, l)))"),
        )
        .drop("l", "r")
    )


def _diff_cells(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Diff keys with any number of rows by unpivoting their values."""
    return (
        _union_sides(left, right, keys)
        .select(
            *keys,
            expr("posexplode(coalesce(l, r)) AS (position, value)"),
            expr("r IS NULL AS from_left"),
        )
        .groupBy(*keys, "position", "value")
        .agg(
            expr("bool_or(from_left) AS in_left"),
            expr("bool_or(NOT from_left) AS in_right"),
        )
        .where("in_left != in_right")
        .drop("in_right")
    )
