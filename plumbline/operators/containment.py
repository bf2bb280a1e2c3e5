"""Containment and uniqueness checks for value lists and key sets that can be as large as the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
)

from plumbline.functions.results import rule_result
from plumbline.operators.joins import lookup


def foreign_key_check(
    df: DataFrame, column: str, ref_df: DataFrame, ref_col: str, *, mutual: bool = False
) -> DataFrame:
    """Return one row counting the values of ``column`` that are null or present in the referenced column.

    With ``mutual``, a second row reports the reverse direction at no extra cost. Both columns go
    through one aggregation by value instead of a join, so a hot key on either side is reduced to
    one row per task before the shuffle.
    """

    def build_stats(name: str, source_count: str, ref_count: str) -> Column:
        is_missing = f"value IS NOT NULL AND {ref_count} = 0"
        return struct(
            lit(name).alias("column_name"),
            expr(f"coalesce(sum({source_count}), 0) AS n_rows"),
            expr(f"coalesce(sum(IF({is_missing}, 0, {source_count})), 0) AS n_match"),
            expr(f"count_if({is_missing}) AS n_missing_values"),
        )

    stats = [
        build_stats(column, "n_own", "n_other"),
        *([build_stats(ref_col, "n_other", "n_own")] if mutual else []),
    ]
    return (
        df.select(col(column).alias("value"), lit(True).alias("own"))
        .unionByName(
            ref_df.select(col(ref_col).alias("value"), lit(False).alias("own"))
        )
        .groupBy("value")
        .agg(expr("count_if(own) AS n_own"), expr("count_if(NOT own) AS n_other"))
        .agg(array(*stats).alias("directions"))
        .select(inline("directions"))
        .withColumn("result", rule_result())
    )


def list_usage(
    df: DataFrame,
    by: Sequence[str],
    checks: Mapping[str, str],
    allowed_values: DataFrame,
) -> DataFrame:
    """Validate columns against lists of allowed values, returning one row per group and ``list_name``.

    ``checks`` maps each list name to the column to validate. In addition to the rule's counts,
    ``n_unlisted`` counts the distinct values not in the list and ``n_unused`` counts the allowed
    values that the group never uses. A list with no rows is treated as empty.
    """
    allowed_df = (
        allowed_values.where(col("list_name").isin(*checks))
        .selectExpr("list_name", "allowed_value AS value", "true AS listed")
        .distinct()
    )
    pairs = array(
        *[
            struct(lit(name).alias("list_name"), col(checks[name]).alias("value"))
            for name in checks
        ]
    )
    value_counts = (
        df.select(*by, inline(pairs)).groupBy(*by, "list_name", "value").count()
    )
    usage = (
        lookup(value_counts, allowed_df, ["list_name", "value"])
        .groupBy(*by, "list_name")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("sum(IF(value IS NULL OR listed, count, 0)) AS n_match"),
            expr("count(value) - count(listed) AS n_unlisted"),
            expr("count(listed) AS n_used"),
        )
    )
    # Safe to broadcast: at most one row per entry in ``checks``.
    list_sizes = broadcast(
        allowed_df.groupBy("list_name").agg(count("value").alias("n_members"))
    )
    return usage.join(list_sizes, "list_name", "left").select(
        *by,
        "list_name",
        "n_rows",
        "n_match",
        "n_unlisted",
        expr("coalesce(n_members, 0) - n_used AS n_unused"),
        rule_result().alias("result"),
    )


def key_uniqueness(df: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    """Check that non-null ``key`` values are unique per group, reporting the most duplicated one as ``worst``."""
    counts = df.groupBy(*by, col(key).alias("key")).agg(count(key).alias("n"))
    return (
        counts.groupBy(*by)
        .agg(
            expr("sum(n) AS n_rows"),
            expr("count(key) AS n_distinct"),
            expr("count_if(n = 1) AS n_match"),
            expr("min(IF(n > 1, struct(-n, key), NULL)).key AS worst"),
        )
        .withColumn("result", rule_result())
    )
