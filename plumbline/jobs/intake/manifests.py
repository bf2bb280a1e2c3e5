"""Completeness and timeliness checks for deliveries and their manifests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from plumbline.functions.results import status
from plumbline.jobs.distributors import DistributorRules, records, with_sender
from plumbline.operators.ids import distinct_counts
from plumbline.operators.joins import join_on
from plumbline.operators.ordering import exact_percentiles
from plumbline.operators.reports import empty_report, report
from plumbline.operators.verify import verify
from plumbline.plans.distributor import DISTRIBUTOR
from plumbline.sources.files import write_file
from plumbline.sources.tables import Tables
from plumbline.sources.workspace import materialize, output_path

_MICROSECONDS_PER_HOUR = 3_600_000_000


def delivery_count_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag deliveries not worth validating: empty, under or over the declared count, or without a manifest.

    ``n_loaded`` includes loader duplicates, while the status is based on ``n_records``. A header-only
    report shared by all empty deliveries is written to ``empty_report``.
    """
    write_file(empty_report(spark), output_path(spark, output_dir, "empty_report"))
    tables = Tables(spark, data_dir)
    loaded_counts_df = (
        distinct_counts(tables["distributor_rows"], "record_id", ["delivery_id"])
        .groupBy("delivery_id")
        .agg(F.sum("n_loaded").alias("n_loaded"), F.sum("n").alias("n_records"))
    )
    status_sql = """CASE WHEN announced IS NULL THEN 'no_manifest'
                   WHEN n_records = 0 THEN 'empty'
                   WHEN declared_rows IS NULL THEN 'undeclared'
                   WHEN n_records < declared_rows THEN 'short'
                   WHEN n_records > declared_rows THEN 'over'
                   ELSE 'complete' END"""
    return (
        tables["deliveries"]
        .withColumn("announced", lit(True))
        .join(loaded_counts_df, "delivery_id", "full")
        .fillna(0, ["n_loaded", "n_records"])
        .selectExpr(
            "delivery_id",
            "declared_rows",
            "n_loaded",
            "n_records",
            f"{status_sql} AS status",
        )
    )


def delivery_report(tables: Tables, delivery_id: int) -> DataFrame:
    """Build the report for one delivery. An empty delivery skips validation and gets a header-only report."""
    delivery_df = tables["distributor_rows"].where(col("delivery_id") == delivery_id)
    if delivery_df.isEmpty():
        return empty_report(tables.spark)
    return report(verify(delivery_df, DISTRIBUTOR, DistributorRules.of(tables).lists))


def arrival_timeliness_check(
    spark: SparkSession, data_dir: str, max_lag_hours: int = 24, max_percent: int = 2
) -> DataFrame:
    """Check per sender that records are dated and arrive on time, and compute the exact 95th percentile lag.

    A sender passes if at most ``max_percent`` of its records are undated, dated after their
    arrival, or late. Records without a manifest are grouped under a null sender.
    """
    tables = Tables(spark, data_dir)
    lag_us = expr("(arrived_at - recorded_at) DIV INTERVAL '0.000001' SECOND AS lag")
    lags_df = records(tables["distributor_rows"], "delivery_id", lag_us)
    lags_df = materialize(with_sender(lags_df, tables).select("sender", "lag"))
    counts_df = lags_df.groupBy("sender").agg(
        expr("count(1) AS n_records"),
        expr("count_if(lag IS NULL) AS n_undated"),
        expr("count_if(lag < 0) AS n_ahead"),
        expr(f"count_if(lag > {max_lag_hours * _MICROSECONDS_PER_HOUR}) AS n_late"),
    )
    percentiles_df = exact_percentiles(
        lags_df.where("lag >= 0"), ["sender"], "lag", {"p95_lag_us": 95}
    ).drop("n_values")
    is_timely = expr(
        f"100 * (n_undated + n_ahead + n_late) <= {max_percent} * n_records"
    )
    return join_on(
        counts_df, percentiles_df, ["sender"], "left", null_safe=True
    ).withColumn("result", status(is_timely))
