"""Summarize the differences between two releases as a few SQL predicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    flatten,
    lit,
    regexp_replace,
    transform,
    when,
)

from plumbline.functions.numbers import rounded_numbers_of
from plumbline.jobs.rates.checks import BENCH_YEARS
from plumbline.jobs.rates.comparison import load_releases
from plumbline.operators.compare import compare_by_key
from plumbline.operators.patterns import MATCH_ALL, explain_differences
from plumbline.sources.tables import RATE_KEY, RATE_KEY_COLUMNS, RATE_MEASURES


def rate_difference_explanation(
    spark: SparkSession, data_dir: str, max_steps: int = 3, enough_percent: int = 80
) -> DataFrame:
    """Explain a failed comparison with a few key predicates that cover most of the differing keys.

    A key differs if, after rounding, one release has a row for it that the other lacks. Explanations cover
    the whole release (``scope`` is ``release``) and each mismatched book, since books are revised
    independently. ``condition`` is a SQL predicate on the trimmed key, such as
    ``bt_cat = 'WARD' AND bench_year IN ('2023', '2024')``. ``n_keys`` and ``n_differing`` count only the
    matching keys not covered by earlier steps. Evenly distributed differences get a null condition.
    """
    key_counts = (
        compare_by_key(
            *load_releases(spark, data_dir), RATE_KEY, RATE_MEASURES, rounded_numbers_of
        )
        .withColumn("book_id", expr("explode(array(book_id, NULL))"))
        .groupBy(*RATE_KEY)
        .agg(count("*").alias("n_keys"), count_if("differs").alias("n_differing"))
    )
    explanation = explain_differences(
        key_counts, ["book_id"], _candidate_predicates(), max_steps, enough_percent
    )
    return explanation.selectExpr(
        "IF(book_id IS NULL, 'release', 'book') AS scope", "*"
    )


def _candidate_predicates() -> Column:
    """Build a key's candidate predicates, each combining an optional attribute filter and an optional year filter."""
    *attr_filters, year_filter = [
        _format_equality_predicate(name) for name in RATE_KEY_COLUMNS
    ]
    year_ranges = [
        [str(year) for year in BENCH_YEARS[start:]]
        for start in range(1, len(BENCH_YEARS) - 1)
    ]
    range_filters = [
        when(col("bench_year").isin(years), f"bench_year IN {tuple(years)}")
        for years in year_ranges
    ]
    attr_options = array(lit(None), *attr_filters)
    period_options = array_prepend(
        array_compact(array(year_filter, *range_filters)), lit(None)
    )
    conjunctions = transform(
        period_options,
        lambda period: transform(
            attr_options, lambda attr: _format_conjunction(attr, period)
        ),
    )
    return flatten(conjunctions)


def _format_equality_predicate(name: str) -> Column:
    escaped_value = regexp_replace(name, r"[\\'{]", r"\\$0")
    return coalesce(
        concat(lit(f"{name} = '"), escaped_value, lit("'")), lit(f"{name} IS NULL")
    )


def _format_conjunction(left: Column, right: Column) -> Column:
    return coalesce(concat(left, lit(" AND "), right), left, right, lit(MATCH_ALL))
