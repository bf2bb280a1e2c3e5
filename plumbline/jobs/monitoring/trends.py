"""Data quality trends per sender."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    expr,
    lead,
    stddev_samp,
    try_divide,
)

from plumbline.jobs.distributors import (
    CUTOFF,
    RULES,
    DistributorRules,
    delivery_quality,
    filter_positive_salaries,
)
from plumbline.operators.changes import distribution_shift, failure_runs
from plumbline.operators.joins import lookup
from plumbline.operators.ordering import with_rolling_aggregates
from plumbline.sources.tables import Tables

_RECEIPT_ORDER = ["received_at", "delivery_id"]


def sender_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sender's invalid records per business day and trailing week, including days with no deliveries.

    The windows run over daily aggregates, so each sender has one row per calendar day regardless of volume.
    """
    tables = Tables(spark, data_dir)
    sender_window = Window.partitionBy("sender").orderBy("day")
    week_window = sender_window.rowsBetween(-6, 0)
    count_cols = ["n_deliveries", "n_records", "n_bad"]
    return (
        tables["deliveries"]
        .where("business_date IS NOT NULL")
        .join(delivery_quality(tables), "delivery_id", "left")
        .fillna(0, ["n_records", "n_bad"])
        .groupBy("sender", col("business_date").alias("day"))
        .agg(
            count("*").alias("n_deliveries"),
            F.sum("n_records").alias("n_records"),
            F.sum("n_bad").alias("n_bad"),
        )
        .withColumn(
            "silent_until",
            coalesce(date_sub(lead("day").over(sender_window), 1), "day"),
        )
        .selectExpr(
            "sender",
            "posexplode(sequence(day, silent_until)) AS (days_since, day)",
            *count_cols,
        )
        .selectExpr(
            "sender",
            "day",
            *[f"IF(days_since = 0, {name}, 0) AS {name}" for name in count_cols],
        )
        .withColumn(
            "week_bad_share",
            try_divide(
                F.sum("n_bad").over(week_window), F.sum("n_records").over(week_window)
            ),
        )
    )


def failure_streaks(
    spark: SparkSession, data_dir: str, min_deliveries: int = 3
) -> DataFrame:
    """Find streaks of a sender's deliveries that fail the same rule, and the delivery that ended each streak.

    Empty deliveries neither extend nor end a streak.
    """
    tables = Tables(spark, data_dir)
    delivery_results = DistributorRules.of(tables).failed(
        tables["distributor_rows"], ["delivery_id"]
    )
    deliveries = (
        tables["deliveries"]
        .select("sender", *_RECEIPT_ORDER)
        .join(delivery_results, "delivery_id")
    )
    return (
        failure_runs(deliveries, ["sender"], _RECEIPT_ORDER, "failed", len(RULES))
        .where(col("length") >= min_deliveries)
        .selectExpr(
            "sender",
            "rule_no",
            "first.delivery_id AS first_delivery_id",
            "last.delivery_id AS last_delivery_id",
            "length AS n_deliveries",
            "next.delivery_id AS ended_by",
        )
    )


def bad_share_anomalies(
    spark: SparkSession,
    data_dir: str,
    min_records: int = 10,
    window_size: int = 20,
    min_history: int = 5,
) -> DataFrame:
    """Flag deliveries whose share of invalid records is far above the sender's rolling average.

    The threshold is two standard deviations above the mean of the previous ``window_size`` deliveries,
    plus 0.001 so that a sender with zero variance isn't flagged for noise.
    """
    tables = Tables(spark, data_dir)
    failure_rates = (
        delivery_quality(tables)
        .where(col("n_records") >= min_records)
        .join(tables["deliveries"], "delivery_id")
        .selectExpr("sender", *_RECEIPT_ORDER, "n_bad / n_records AS bad_share")
    )
    aggregates = {
        "n_history": count("*"),
        "mean": avg("bad_share"),
        "deviation": stddev_samp("bad_share"),
    }
    return (
        with_rolling_aggregates(
            failure_rates, ["sender"], _RECEIPT_ORDER, window_size, aggregates
        )
        .withColumn(
            "threshold",
            expr(f"IF(n_history >= {min_history}, mean + 2 * deviation + 0.001, NULL)"),
        )
        .selectExpr(
            "delivery_id",
            "sender",
            "bad_share",
            "CAST(n_history AS INT) AS n_history",
            "threshold",
            "(bad_share > threshold) IS TRUE AS anomalous",
        )
    )


def salary_distribution_drift(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, max_percent: int = 15
) -> DataFrame:
    """Compare each sender's salaries before and since business date ``cutoff`` to detect drift that rules miss."""
    tables = Tables(spark, data_dir)
    rows = tables["distributor_rows"]
    deliveries = (
        tables["deliveries"]
        .where("business_date IS NOT NULL")
        .select("delivery_id", "sender", "business_date")
    )
    salaries = lookup(
        filter_positive_salaries(rows), deliveries, ["delivery_id"], "inner", like=rows
    )
    return distribution_shift(
        salaries, ["sender"], "salary", col("business_date") < cutoff, max_percent
    )
