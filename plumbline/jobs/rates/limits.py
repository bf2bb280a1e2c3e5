"""Range rules that are learned from one release and applied to the next."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode

from plumbline.functions.numbers import to_numeric_array
from plumbline.functions.results import literal_at, rule_result
from plumbline.jobs.rates.comparison import load_releases
from plumbline.operators.joins import join_on, lookup
from plumbline.operators.ordering import exact_percentiles
from plumbline.sources.files import save_table
from plumbline.sources.tables import RATE_MEASURES
from plumbline.sources.workspace import output_path

_RULE_KEY = ["bt_cat", "measure"]


def learn_limits(rates: DataFrame, min_values: int = 20) -> DataFrame:
    """Compute exact 1st and 99th percentile limits for each category and measure with at least ``min_values`` values."""
    limits = exact_percentiles(
        _unpivot_measures(rates), _RULE_KEY, "value", {"low": 1, "high": 99}
    )
    return limits.withColumnRenamed("n_values", "n_train").where(
        col("n_train") >= min_values
    )


def check_limits(
    rates: DataFrame, limits: DataFrame, min_percent: int = 97
) -> DataFrame:
    """Return each range with the number of values checked, the number within its limits, and the check result."""
    counts = (
        lookup(_unpivot_measures(rates), limits, _RULE_KEY, "inner", null_safe=True)
        .groupBy(*_RULE_KEY)
        .agg(
            expr("count(1) AS n_rows"),
            expr("count_if(value >= low AND value <= high) AS n_match"),
        )
    )
    limits_with_counts = join_on(
        limits, counts, _RULE_KEY, "left", null_safe=True
    ).fillna(0, ["n_rows", "n_match"])
    return limits_with_counts.withColumn("result", rule_result(min_percent))


def learned_rate_limits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn range rules from the baseline, save them to ``rate_limits``, and validate the candidate against them."""
    baseline, candidate = load_releases(spark, data_dir)
    limits = save_table(
        learn_limits(baseline), output_path(spark, output_dir, "rate_limits")
    )
    return check_limits(candidate, limits).withColumns(
        {bound: col(bound).cast("double") for bound in ("low", "high")}
    )


def _unpivot_measures(rates: DataFrame) -> DataFrame:
    return (
        rates.select(
            "bt_cat",
            posexplode(to_numeric_array(rates, RATE_MEASURES)).alias(
                "position", "value"
            ),
        )
        .where("value IS NOT NULL")
        .select(
            "bt_cat", literal_at(RATE_MEASURES, "position").alias("measure"), "value"
        )
    )
