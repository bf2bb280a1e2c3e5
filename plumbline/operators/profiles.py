"""Single-pass column profiling with a fixed amount of state per group.

Sketches are small, but every task emits its own, and there may be a million tasks. They are
therefore merged in two stages, so that no task receives more than a small fraction of them.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    lit,
    posexplode,
    theta_union_agg,
    xxhash64,
)

from plumbline.functions.numbers import number, number_of
from plumbline.functions.results import with_pushdown_barrier, literal_at, status
from plumbline.functions.text import sql_name
from plumbline.operators.columns import text_columns, with_placeholders
from plumbline.operators.compare import ValuesReader
from plumbline.operators.outcomes import matches_sql, with_outcome_masks
from plumbline.plans import conditions
from plumbline.plans.conditions import Condition
from plumbline.plans.rules import satisfies

_TEXT_QUALITY_CHECKS = {
    "complete": conditions.not_null,
    "blank": conditions.blank,
    "upper": conditions.upper_case,
    "trimmed": conditions.trimmed,
}

# Log2 of the sketch sizes. The standard errors are 0.8% and 0.55%, respectively.
_DISTINCT_SKETCH_BITS = 14
_SET_SKETCH_BITS = 15
# Tracking this many items bounds the count error at about 0.02% of the rows.
_MAX_TRACKED_ITEMS = 10_000
# At this size, the quantile rank error is below 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192

# The first merge stage combines the sketches of partitions in the same bucket.
_PARTITION_BUCKET_SQL = "spark_partition_id() % 1024 AS _share"


def count_column_matches(
    df: DataFrame, checks: Mapping[str, Callable[[str], Condition]]
) -> DataFrame:
    """For each string column, count the rows (``n_rows``) and the values passing each check (``n_<check>``).

    The columns are unpivoted to keep the generated code small regardless of table width.
    """
    columns = text_columns(df)
    rules = [satisfies(check("text"), name) for name, check in checks.items()]
    outcomes_df = with_outcome_masks(_unpivot_columns(df, columns), rules).withColumn(
        "n", lit(1)
    )
    return (
        with_placeholders(outcomes_df, "position", range(len(columns)))
        .groupBy("position")
        .agg(
            count("n").alias("n_rows"),
            *[
                expr(f"count_if({matches_sql(rule_no)}) AS n_{name}")
                for rule_no, name in enumerate(checks)
            ],
        )
        .select(literal_at(columns, "position").alias("column_name"), "*")
        .drop("position")
    )


def profile_text_quality(df: DataFrame) -> DataFrame:
    """Count the non-null, blank, uppercase and trimmed values in each string column."""
    counts_df = count_column_matches(df, _TEXT_QUALITY_CHECKS)
    passed = {
        name: expr(f"n_{name} = n_rows AND n_rows > 0")
        for name in _TEXT_QUALITY_CHECKS
        if name != "blank"
    }
    return counts_df.withColumns(
        {f"{name}_result": status(condition) for name, condition in passed.items()}
    )


def infer_column_types(df: DataFrame, min_match_pct: int = 95) -> DataFrame:
    """Infer each string column's type from its counts of blank, integer, decimal and text values.

    ``likely_type`` is the narrowest type that fits at least ``min_match_pct`` percent of the
    non-blank values. An empty input produces no rows.
    """
    columns = text_columns(df)
    threshold_sql = f"{min_match_pct} * (n_integer + n_decimal + n_text)"
    likely_type = f"""CASE WHEN n_integer + n_decimal + n_text = 0 THEN NULL
                           WHEN 100 * n_integer >= {threshold_sql} THEN 'integer'
                           WHEN 100 * (n_integer + n_decimal) >= {threshold_sql} THEN 'decimal'
                           ELSE 'text' END"""
    return (
        _unpivot_columns(df, columns)
        .withColumn("number", with_pushdown_barrier(number("text")))
        .selectExpr(
            "position",
            "text != '' AS filled",
            "number = CAST(number AS BIGINT) AS is_integer",
        )
        .groupBy(literal_at(columns, "position").alias("column_name"))
        .agg(
            expr("count_if(filled IS NOT TRUE) AS n_blank"),
            expr("count_if(is_integer) AS n_integer"),
            expr("count_if(NOT is_integer) AS n_decimal"),
            expr("count_if(filled AND is_integer IS NULL) AS n_text"),
        )
        .withColumn("likely_type", expr(likely_type))
    )


def profile_cardinality(
    df: DataFrame, columns: Sequence[str], period: Column
) -> DataFrame:
    """Compute ``n_rows``, ``n_null`` and ``approx_distinct`` per ``column_name`` and ``period``.

    Table-level totals are reported with a null period. Their HyperLogLog sketches are the union of
    the per-period sketches, so the input is scanned only once.
    """

    def build_summary_agg(name: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        sketch_sql = f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {_DISTINCT_SKETCH_BITS})"
        return expr(f"struct(count({name}) AS n_present, {sketch_sql} AS sketch)")

    summary_aggs = [build_summary_agg(sql_name(name)) for name in columns]
    return (
        df.select(
            *map(sql_name, columns),
            period.alias("own_period"),
            expr(_PARTITION_BUCKET_SQL),
        )
        .groupBy("own_period", "_share")
        .agg(count("*").alias("n"), array(*summary_aggs).alias("summaries"))
        .selectExpr(
            "own_period", "n", "posexplode_outer(summaries) AS (position, summary)"
        )
        .selectExpr("*", "explode(array_distinct(array(own_period, NULL))) AS period")
        .groupBy(literal_at(columns, "position").alias("column_name"), "period")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(n - summary.n_present) AS n_null"),
            expr(
                "hll_sketch_estimate(hll_union_agg(summary.sketch)) AS approx_distinct"
            ),
        )
    )


def numeric_quantiles(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the ``quantile`` of the ``n_values`` numeric values per group, ``column_name`` and ``percent``."""
    numeric_values = array(*[number_of(df, name).cast("double") for name in columns])
    ranks = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        df.select(*by, posexplode(numeric_values).alias("position", "value"))
        .where("value IS NOT NULL")
        .selectExpr("*", _PARTITION_BUCKET_SQL)
        .groupBy(*by, "position", "_share")
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(*by, "position")
        .agg(
            F.sum("n").alias("n_values"),
            kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .selectExpr(
            "*",
            f"posexplode(kll_sketch_get_quantile_double(sketch, array({ranks}))) AS (step, quantile)",
        )
        .select(
            *by,
            literal_at(columns, "position").alias("column_name"),
            literal_at(percentiles, "step").alias("percent"),
            "n_values",
            "quantile",
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """For each ``column_name``, find every non-null ``frequent_value`` in at least ``min_support`` of the rows.

    Counts come from a frequent-items sketch, so high-cardinality columns don't require shuffling
    their values. To avoid false negatives, values down to 75% of ``min_support`` are also reported.
    """
    cutoff = 0.75 * min_support
    top_k = math.ceil(1 / cutoff)
    max_tracked = max(_MAX_TRACKED_ITEMS, 20 * top_k)
    sketch_aggs = [
        f"approx_top_k_accumulate(CAST({sql_name(name)} AS STRING), {max_tracked})"
        for name in columns
    ]
    return (
        df.selectExpr(*map(sql_name, columns), _PARTITION_BUCKET_SQL)
        .groupBy("_share")
        .agg(
            count("*").alias("n"), expr(f"array({', '.join(sketch_aggs)}) AS sketches")
        )
        .selectExpr("n", "posexplode_outer(sketches) AS (position, sketch)")
        .groupBy("position")
        .agg(
            F.sum("n").alias("n_rows"),
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
        .selectExpr(
            "*",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (frequent_value, approx_rows)",
        )
        .where(f"frequent_value IS NOT NULL AND approx_rows >= {cutoff} * n_rows")
        .select(
            literal_at(columns, "position").alias("column_name"),
            "frequent_value",
            "approx_rows",
        )
    )


def set_similarity(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    read_values: ValuesReader,
) -> DataFrame:
    """Estimate each side's distinct (key, value) pair count and their Jaccard ``similarity`` per ``measure``.

    Each task shuffles one theta sketch per measure instead of rows. The union size is the sum of
    its three disjoint parts, so identical sets score exactly 1.
    """

    def build_sketches(df: DataFrame, side: str) -> DataFrame:
        # xxhash64 skips nulls, so null flags are needed to distinguish (null, "x") from ("x", null).
        key_hash = xxhash64(*keys, *[isnull(name) for name in keys])
        sketches_sql = ", ".join(
            f"theta_sketch_agg(pair_{i}, {_SET_SKETCH_BITS})" for i in positions
        )
        return (
            df.select(key_hash.alias("key"), read_values(df, measures).alias("values"))
            .selectExpr(
                _PARTITION_BUCKET_SQL,
                *[f"xxhash64(key, values[{i}]) AS pair_{i}" for i in positions],
            )
            .groupBy("_share")
            .agg(expr(f"array({sketches_sql}) AS sketches"))
            .selectExpr(f"posexplode_outer(sketches) AS (position, {side})")
        )

    positions = range(len(measures))
    sketches_df = build_sketches(left_df, "l").unionByName(
        build_sketches(right_df, "r"), allowMissingColumns=True
    )
    return (
        with_placeholders(sketches_df, "position", positions)
        .groupBy(literal_at(measures, "position").alias("measure"))
        .agg(*[theta_union_agg(side, _SET_SKETCH_BITS).alias(side) for side in "lr"])
        .selectExpr(
            "measure",
            "theta_sketch_estimate(l) AS approx_left",
            "theta_sketch_estimate(r) AS approx_right",
            "theta_sketch_estimate(theta_intersection(l, r)) AS shared",
            "theta_sketch_estimate(theta_difference(l, r)) + theta_sketch_estimate(theta_difference(r, l)) AS unshared",
        )
        .withColumn(
            "similarity", expr("IF(unshared = 0, 1D, shared / (shared + unshared))")
        )
        .drop("shared", "unshared")
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the columns into one row per value (``text``), with its index in ``columns`` (``position``)."""
    return df.selectExpr(
        f"posexplode(array({', '.join(map(sql_name, columns))})) AS (position, text)"
    )
