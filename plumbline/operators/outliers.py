"""Sigma clipping: iteratively remove each group's outliers until convergence."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, percentile_approx

from plumbline.operators.joins import Lookup
from plumbline.operators.sizes import choose_join_strategy
from plumbline.sources.workspace import materialize

# Retains values exactly on the threshold despite floating-point rounding error.
_TOLERANCE_FACTOR = 1 + 1e-9


def clip_outliers(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    sigma: float = 3,
    max_passes: int = 20,
) -> DataFrame:
    """Sigma-clip each group and return ``n_values``, ``n_kept``, ``n_passes``, ``mean``, ``low`` and ``high``.

    Each pass permanently removes values more than ``sigma`` population standard deviations from
    the mean of the remaining values. ``n_passes`` counts the passes that removed at least one value;
    ``mean``, ``low`` and ``high`` describe the retained values. Each pass is a single aggregation,
    so groups can be arbitrarily large.
    """
    if sigma < 1:
        raise ValueError("Clipping at less than one deviation can discard every value")
    values_df = _with_median_offsets(
        df.select(*by, col(value_col).alias("value")).dropna(subset="value"), by
    )
    active_df = materialize(
        _compute_moments(values_df, by).selectExpr(
            "*", "n_kept AS n_values", "0 AS n_passes"
        )
    )
    join_strategy = choose_join_strategy(active_df)
    converged_dfs = []
    is_inlier = f"lowest = highest OR pow(offset - centre, 2) <= variance * {sigma**2 * _TOLERANCE_FACTOR}"
    for pass_no in range(1, max_passes + 1):
        inliers_df = (
            Lookup(active_df, by, null_safe=True, method=join_strategy)
            .join(values_df, "inner")
            .where(f"offset BETWEEN lowest AND highest AND ({is_inlier})")
            .withColumn("n_before", col("n_kept"))
        )
        n_passes = expr(f"{pass_no} - IF(n_kept = n_before, 1, 0)")
        stats_df = materialize(
            _compute_moments(inliers_df, [*by, "n_values", "n_before"]).withColumn(
                "n_passes", n_passes
            )
        )
        converged_dfs.append(stats_df.where("n_kept = n_before"))
        active_df = stats_df.where("n_kept < n_before")
        if active_df.isEmpty():
            break
    result_df = reduce(DataFrame.unionByName, converged_dfs, active_df)
    return result_df.select(
        *by, "n_values", "n_kept", "n_passes", "mean", "low", "high"
    )


def _with_median_offsets(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each value's ``offset`` from its group median, preserving small differences between large decimals."""
    df = materialize(df)
    medians_df = materialize(
        df.groupBy(*by).agg(percentile_approx("value", 0.5, 100).alias("median"))
    )
    joined_df = Lookup(medians_df, by, null_safe=True).join(df, "inner")
    return materialize(
        joined_df.selectExpr(
            *by, "double(value) AS value", "double(value - nvl(median, 0)) AS offset"
        )
    )


def _compute_moments(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(
        expr("count(1) AS n_kept"),
        expr("avg(offset) AS centre"),
        expr("var_pop(offset) AS variance"),
        expr("min(offset) AS lowest"),
        expr("max(offset) AS highest"),
        expr("avg(value) AS mean"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
    )
