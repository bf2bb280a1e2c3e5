"""Regression tests of the candidate release against the baseline, at increasing levels of detail."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    isnull,
    lit,
    when,
)

from plumbline.functions.numbers import (
    number,
    to_numeric_array,
    round_half_up,
    rounded_numbers_of,
)
from plumbline.functions.results import literal_at, rule_result, status
from plumbline.operators.columns import trim_columns, with_placeholders
from plumbline.operators.compare import compare_tables, differences, pair_by_key
from plumbline.operators.profiles import set_similarity
from plumbline.sources.tables import RATE_KEY, RATE_MEASURES, Tables


def load_releases(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the baseline and candidate releases with trimmed keys."""
    tables = Tables(spark, data_dir)
    return trim_columns(tables["rate_baseline"], RATE_KEY), trim_columns(
        tables["rate_candidate"], RATE_KEY
    )


def pair_measures(baseline: DataFrame, candidate: DataFrame) -> DataFrame:
    """Return ``book_id``, ``position``, ``old`` and ``new`` per measure, for keys with one row in each release."""
    releases = [
        release.withColumn("values", to_numeric_array(release, RATE_MEASURES))
        for release in (baseline, candidate)
    ]
    return (
        pair_by_key(*releases, RATE_KEY)
        .where("n_left = 1 AND n_right = 1")
        .selectExpr(
            "book_id", "right_values", "posexplode(left_values) AS (position, old)"
        )
        .selectExpr("book_id", "position", "old", "right_values[position] AS new")
    )


def approx_rate_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the releases' similarity per measure from sketches, as a cheap check before the exact comparison."""
    estimates = set_similarity(
        *load_releases(spark, data_dir), RATE_KEY, RATE_MEASURES, rounded_numbers_of
    )
    return estimates.select(
        "measure",
        F.round("approx_left").cast("long").alias("approx_baseline"),
        F.round("approx_right").cast("long").alias("approx_candidate"),
        "similarity",
    )


def rate_table_comparison(
    spark: SparkSession,
    data_dir: str,
    key_cols: Sequence[str] = RATE_KEY,
    numeric_cols: Sequence[str] = RATE_MEASURES,
) -> DataFrame:
    """Test each numeric column of the baseline (left) and the candidate for equality, after trimming and rounding."""
    tables = Tables(spark, data_dir)
    return compare_tables(
        tables["rate_baseline"],
        tables["rate_candidate"],
        key_cols,
        numeric_cols,
        rounded_numbers_of,
    )


def rate_difference_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rounded values that differ between the releases. A changed value produces one row per side."""
    return differences(
        *load_releases(spark, data_dir), RATE_KEY, RATE_MEASURES, rounded_numbers_of
    ).selectExpr(
        *RATE_KEY,
        "measure",
        "CAST(value AS BIGINT) AS rounded_value",
        "IF(in_left, 'baseline', 'candidate') AS side",
    )


def rate_book_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all rate books at once, listing the measures that differ in each book after rounding."""
    mismatches = (
        rate_difference_rows(spark, data_dir).select("book_id", "measure").distinct()
    )
    # Deduplication bounds collect_list to one element per measure for each book.
    mismatches_by_book = mismatches.groupBy("book_id").agg(
        array_sort(collect_list("measure")).alias("measures")
    )
    return (
        _union_releases(spark, data_dir)
        .groupBy("book_id")
        .agg(
            expr("count_if(in_baseline) AS n_baseline"),
            expr("count_if(NOT in_baseline) AS n_candidate"),
        )
        .join(mismatches_by_book, "book_id", "left")
        .withColumns(
            {
                "unequal_measures": coalesce("measures", array()),
                "result": status(isnull("measures")),
            }
        )
        .drop("measures")
    )


def rate_key_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every rate key as added, removed, ambiguous, changed or unchanged, at full precision.

    ``n_baseline`` and ``n_candidate`` count the key's distinct combinations of measure values in each release.
    """
    measures = sorted(RATE_MEASURES)
    deduplicated_releases = [
        release.select(
            *RATE_KEY, to_numeric_array(release, measures).alias("values")
        ).distinct()
        for release in load_releases(spark, data_dir)
    ]
    classification = """CASE WHEN n_left = 0 THEN 'added'
                             WHEN n_right = 0 THEN 'removed'
                             WHEN n_left > 1 OR n_right > 1 THEN 'ambiguous'
                             WHEN left_values = right_values THEN 'unchanged'
                             ELSE 'changed' END"""
    changed_measures = F.filter(
        lit(measures),
        lambda _, i: ~get("left_values", i).eqNullSafe(get("right_values", i)),
    )
    return (
        pair_by_key(*deduplicated_releases, RATE_KEY)
        .withColumn("status", expr(classification))
        .withColumn(
            "changed_measures",
            when(col("status") == "changed", changed_measures).otherwise(array()),
        )
        .selectExpr(
            *RATE_KEY,
            "n_left AS n_baseline",
            "n_right AS n_candidate",
            "status",
            "changed_measures",
        )
    )


def rate_tolerance_comparison(
    spark: SparkSession,
    data_dir: str,
    abs_tol: Decimal = Decimal("0.001"),
    rel_tol: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Compare each measure within a tolerance, since rounding hides changes in small values.

    Only keys with exactly one row in each release are compared. Two values match if they differ by at
    most ``abs_tol`` plus ``rel_tol`` times the baseline's magnitude, or if both are non-numeric.
    """
    measure_pairs = pair_measures(*load_releases(spark, data_dir)).selectExpr(
        "*", "abs(new - old) AS difference", "isnull(old) != isnull(new) AS one_sided"
    )
    return (
        with_placeholders(measure_pairs, "position", range(len(RATE_MEASURES)))
        .groupBy(literal_at(RATE_MEASURES, "position").alias("measure"))
        .agg(
            expr("count(book_id) AS n_rows"),
            expr(
                f"count_if(coalesce(difference <= {abs_tol} + {rel_tol} * abs(old), NOT one_sided)) AS n_match"
            ),
            expr("count_if(one_sided) AS n_one_sided"),
            expr("CAST(max(difference) AS DOUBLE) AS max_difference"),
        )
        .withColumn("result", rule_result())
    )


def rate_totals_reconciliation(
    spark: SparkSession, data_dir: str, measure: str = "lm_acpmpm"
) -> DataFrame:
    """Compare the releases' row counts and rounded totals of one measure by book, category and year.

    Rows are not deduplicated, so this detects duplicates that a set-based comparison misses.
    """
    return (
        _union_releases(spark, data_dir)
        .withColumn("amount", number(measure))
        .groupBy("book_id", "bt_cat", "bench_year")
        .agg(
            expr("count_if(in_baseline) AS n_baseline"),
            expr("count_if(NOT in_baseline) AS n_candidate"),
            round_half_up(expr("sum(amount) FILTER (WHERE in_baseline)"))
            .cast("long")
            .alias("baseline_total"),
            round_half_up(expr("sum(amount) FILTER (WHERE NOT in_baseline)"))
            .cast("long")
            .alias("candidate_total"),
        )
        .withColumn(
            "result",
            status(
                expr("n_baseline = n_candidate AND baseline_total <=> candidate_total")
            ),
        )
    )


def _union_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    baseline, candidate = load_releases(spark, data_dir)
    baseline = baseline.withColumn("in_baseline", lit(True))
    return baseline.unionByName(candidate.withColumn("in_baseline", lit(False)))
