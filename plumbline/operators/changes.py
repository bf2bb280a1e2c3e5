"""Change detection over time: consecutive failures and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, expr, posexplode

from plumbline.operators.ordering import with_running_totals


def failure_runs(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    mask_col: str,
    n_rules: int,
) -> DataFrame:
    """Return one row per group, ``rule_no`` and maximal run of consecutive rows with that bit of ``mask_col`` set.

    ``length`` is the run's row count. ``first``, ``last`` and ``next`` are structs of the ``order_by``
    columns for the run's first row, its last row, and the passing row that ended it, if any.

    This is a gaps-and-islands query. The rows of a run and the passing row that ends it all have the
    same number of preceding passes. That count identifies the run, so one running total and one
    aggregation find all runs.
    """
    pass_flags = {
        f"_passes_{rule_no}": expr(f"1 - getbit({mask_col}, {rule_no})")
        for rule_no in range(n_rules)
    }
    sort_key = f"struct({', '.join(order_by)})"
    return (
        with_running_totals(df, by, order_by, pass_flags)
        .select(
            *by,
            *order_by,
            mask_col,
            posexplode(array(*pass_flags)).alias("rule_no", "passes"),
        )
        .withColumn("failed", expr(f"getbit({mask_col}, rule_no) = 1"))
        .groupBy(*by, "rule_no", expr("IF(failed, passes, passes - 1) AS run"))
        .agg(
            expr("count_if(failed) AS length"),
            expr(f"min({sort_key}) AS first"),
            expr(f"max({sort_key}) FILTER (WHERE failed) AS last"),
            expr(f"max({sort_key}) FILTER (WHERE NOT failed) AS next"),
        )
        .where("length > 0")
        .drop("run")
    )


def distribution_shift(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    is_earlier: Column,
    max_percent: int,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` for each group with both earlier and later values.

    The distance is the maximum difference between the two cumulative distributions. ``drifted``
    indicates whether it exceeds ``max_percent``, evaluated in integer arithmetic.
    """
    counts = df.groupBy(*by, value_col).agg(
        count_if(is_earlier).alias("earlier"), count_if(~is_earlier).alias("later")
    )
    cumulative = with_running_totals(
        counts, by, [value_col], {"earlier": col("earlier"), "later": col("later")}
    )
    denominator = "CAST(n_earlier AS DECIMAL(18)) * n_later"
    return (
        cumulative.withColumnsRenamed(
            {"earlier_total": "n_earlier", "later_total": "n_later"}
        )
        .groupBy(*by, "n_earlier", "n_later")
        .agg(
            expr(
                "max(abs(CAST(earlier AS DECIMAL(18)) * n_later - CAST(later AS DECIMAL(18)) * n_earlier)) AS gap"
            )
        )
        .where("n_earlier > 0 AND n_later > 0")
        .selectExpr(
            *by,
            "n_earlier",
            "n_later",
            f"CAST(gap AS DOUBLE) / CAST({denominator} AS DOUBLE) AS distance",
            f"100 * gap > {max_percent} * {denominator} AS drifted",
        )
    )
