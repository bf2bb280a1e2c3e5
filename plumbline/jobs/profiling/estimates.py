"""Fast, approximate profiles of the distributor rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, trunc, xxhash64

from plumbline.functions.results import match_ratio
from plumbline.jobs.distributors import DistributorRules
from plumbline.operators.profiles import (
    profile_cardinality,
    find_frequent_values,
    numeric_quantiles,
)
from plumbline.plans.distributor import STATES
from plumbline.sources.tables import FILE_COLUMNS, Tables


def sampled_rule_estimates(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate every rule's pass ratio from a sample of the records.

    Records are sampled by the hash of their id. This is independent of row order, selects either all
    duplicates of a record or none, and runs before any shuffle.
    """
    tables = Tables(spark, data_dir)
    sampled_rows = tables["distributor_rows"].where(
        xxhash64("record_id") / 2.0**64 + 0.5 < fraction
    )
    counts = DistributorRules.of(tables).count_records(sampled_rows)
    return counts.select(
        "rule_no", col("n_rows").alias("n_sampled"), match_ratio().alias("estimate")
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file column's null count and approximate distinct count, per arrival week and overall.

    A column with low, stable cardinality is a candidate for an allowlist. The overall rows have a null week.
    """
    week = trunc(to_date("arrived_at"), "week")
    profile = profile_cardinality(
        Tables(spark, data_dir)["distributor_rows"], FILE_COLUMNS, week
    )
    return profile.withColumnRenamed("period", "week_start")


def approx_numeric_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Approximate the quantiles of age and salary in each known state, to set the limits of range rules."""
    rows = Tables(spark, data_dir)["distributor_rows"].where(col("state").isin(*STATES))
    return numeric_quantiles(rows, ["state"], ["age", "salary"], percentiles)


def approx_dominant_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find unusually frequent values in each column, such as placeholders that completeness rules miss."""
    return find_frequent_values(
        Tables(spark, data_dir)["distributor_rows"], FILE_COLUMNS, min_share
    )
