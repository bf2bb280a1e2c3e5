"""Salary outlier detection, by sender and by state and age."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from plumbline.functions.numbers import number, parse_whole_number
from plumbline.functions.results import with_pushdown_barrier
from plumbline.jobs.distributors import (
    CUTOFF,
    DistributorRules,
    filter_positive_salaries,
    records,
    with_sender,
)
from plumbline.operators.outliers import clip_outliers
from plumbline.sources.files import save_table
from plumbline.sources.tables import Tables
from plumbline.sources.workspace import output_path


def clipped_salary_limits(
    spark: SparkSession,
    data_dir: str,
    num_stddevs: float = 3.0,
    max_iterations: int = 20,
) -> DataFrame:
    """Compute salary bounds for each sender using iterative sigma clipping."""
    tables = Tables(spark, data_dir)
    salaries = with_sender(
        filter_positive_salaries(tables["distributor_rows"]), tables, "inner"
    )
    limits = clip_outliers(salaries, ["sender"], "salary", num_stddevs, max_iterations)
    return limits.withColumnsRenamed({"n_passes": "n_rounds", "mean": "mean_salary"})


def fit_salary_model(flagged_rows: DataFrame) -> DataFrame:
    """Fit a linear regression of log salary on age per state, skipping states with only one distinct age."""
    return (
        _filter_valid_salaries(flagged_rows)
        .groupBy("state")
        .agg(
            expr("regr_intercept(ln(salary), age) AS intercept"),
            expr("regr_slope(ln(salary), age) AS slope"),
            expr("min(age) < max(age) AS ages_differ"),
        )
        .where("ages_differ")
        .drop("ages_differ")
    )


def score_salaries(
    flagged_rows: DataFrame, model: DataFrame, max_ratio: float = 10
) -> DataFrame:
    """Predict ``expected_salary`` and flag salaries that differ from it by more than a factor of ``max_ratio``."""
    # The model is small enough to broadcast: one row per state, and valid records use only the allowed states.
    return (
        _filter_valid_salaries(flagged_rows)
        .join(broadcast(model), "state", "left")
        .withColumn("expected_salary", expr("exp(intercept + slope * age)"))
        .selectExpr(
            "record_id",
            "state",
            "expected_salary",
            f"(salary > expected_salary * {max_ratio} OR salary < expected_salary / {max_ratio}) IS TRUE AS implausible",
        )
    )


def salary_plausibility_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Flag salaries that pass every rule but are implausible for their state and age, such as amounts in cents.

    The model is trained on records that arrived before ``cutoff`` and saved to ``salary_model``.
    Later records are scored with the saved model.
    """
    tables = Tables(spark, data_dir)
    rows = tables["distributor_rows"]
    rules = DistributorRules.of(tables)
    is_training = col("arrived_at") < cutoff
    model = fit_salary_model(rules.flag(rows.where(is_training)))
    saved_model = save_table(model, output_path(spark, output_dir, "salary_model"))
    return score_salaries(rules.flag(rows.where(~is_training)), saved_model)


def _filter_valid_salaries(flagged_rows: DataFrame) -> DataFrame:
    """Return the valid records with a salary of at least 1."""
    valid_rows = flagged_rows.where("broken = 0").withColumn(
        "salary", with_pushdown_barrier(number("salary").cast("double"))
    )
    return records(
        valid_rows.where("salary >= 1"),
        "state",
        parse_whole_number("age").alias("age"),
        "salary",
    )
