"""Upsert a new release into the current rate table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from plumbline.functions.numbers import is_negative_sql
from plumbline.jobs.rates.comparison import load_releases
from plumbline.operators.joins import lookup
from plumbline.sources.files import save_table
from plumbline.sources.tables import RATE_KEY, RATE_LEVELS, RATE_MEASURES
from plumbline.sources.workspace import materialize, output_path


def merge_release(
    current: DataFrame, release: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the merged rates with their ``origin``, and the rejected release rows with their ``reason``.

    An accepted row replaces all current rows with the same key. A single aggregation by key both
    classifies the keys and produces the accepted rows, so only the few remaining keys need to be
    joined back to the two tables.
    """
    classified_keys = materialize(_classify_release_keys(current, release))
    is_accepted = expr("offered IS NOT NULL AND reason IS NULL")
    accepted = classified_keys.where(is_accepted).selectExpr(
        *RATE_KEY, "offered.*", "IF(is_current, 'updated', 'inserted') AS origin"
    )
    unchanged_keys = classified_keys.where(~is_accepted).selectExpr(
        *RATE_KEY, "'kept' AS origin"
    )
    rejected_keys = classified_keys.where("reason IS NOT NULL").select(
        *RATE_KEY, "reason"
    )
    unchanged = lookup(
        current, unchanged_keys, RATE_KEY, "inner", null_safe=True
    ).distinct()
    rejected = lookup(
        release, rejected_keys, RATE_KEY, "inner", null_safe=True
    ).distinct()
    return accepted.unionByName(unchanged), rejected


def rate_release_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the candidate into the baseline, accepting only unambiguous rows without negative levels.

    Writes a pre-merge snapshot to ``rates_before``, the merged table to ``rates``, and rejected rows
    with their reason to ``rates_quarantine``. Identical rows are deduplicated, and no key is deleted.
    """
    baseline, candidate = load_releases(spark, data_dir)
    current = save_table(baseline, output_path(spark, output_dir, "rates_before"))
    merged, rejected = merge_release(current, candidate)
    save_table(rejected, output_path(spark, output_dir, "rates_quarantine"))
    return save_table(merged, output_path(spark, output_dir, "rates"))


def _classify_release_keys(current: DataFrame, release: DataFrame) -> DataFrame:
    """Return each key in either table with ``is_current``, the ``offered`` measures and any rejection ``reason``."""
    levels_sql = ", ".join(f"offered.{level}" for level in RATE_LEVELS)
    has_negative_level = expr(
        f"exists(array({levels_sql}), level -> {is_negative_sql('level')})"
    )
    return (
        release.select(*RATE_KEY, struct(*RATE_MEASURES).alias("measures"))
        .unionByName(current.select(*RATE_KEY), allowMissingColumns=True)
        .groupBy(*RATE_KEY)
        .agg(
            expr("bool_or(measures IS NULL) AS is_current"),
            expr("min(measures) AS offered"),
            expr("min(measures) != max(measures) AS ambiguous"),
        )
        .withColumn(
            "reason",
            when(col("ambiguous"), "ambiguous_key").when(
                has_negative_level, "negative_level"
            ),
        )
    )
