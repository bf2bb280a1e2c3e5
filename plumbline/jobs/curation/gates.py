"""Data quality gates that block invalid rows, or entire deliveries containing them, from reaching consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, expr

from plumbline.functions.numbers import number, parse_whole_number
from plumbline.jobs.distributors import load_flagged_rows, records, rule_numbers
from plumbline.operators.joins import lookup
from plumbline.sources.files import save_partitions_as_tables, save_table
from plumbline.sources.tables import FILE_COLUMNS, Tables
from plumbline.sources.workspace import output_path


def row_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split records into clean and quarantine tables, and return the quarantined records with their failed rules.

    The tables are written to ``records/table=clean`` and ``records/table=quarantine``. A rerun overwrites both.
    """
    classified_df = (
        records(
            load_flagged_rows(Tables(spark, data_dir)),
            "delivery_id",
            *FILE_COLUMNS,
            "broken"
        )
        .withColumns(
            {
                "broken_rules": rule_numbers(),
                "table": expr("IF(broken = 0, 'clean', 'quarantine')"),
            }
        )
        .drop("broken")
    )
    partitions = save_partitions_as_tables(
        classified_df,
        output_path(spark, output_dir, "records"),
        "table",
        ["clean", "quarantine"],
    )
    return partitions["quarantine"]


def publish_passing_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish typed records from deliveries that have no invalid rows and were not superseded by a resend.

    Gate decisions are written first, to ``deliveries/gate=passed`` and ``deliveries/gate=held``
    (with the hold reason). The ``published`` table is partitioned by business date.
    """
    tables = Tables(spark, data_dir)
    partitions = save_partitions_as_tables(
        _evaluate_delivery_gate(tables),
        output_path(spark, output_dir, "deliveries"),
        "gate",
        ["passed", "held"],
    )
    passed_df = partitions["passed"].select("delivery_id", "business_date")
    published_df = records(
        lookup(tables["distributor_rows"], passed_df, ["delivery_id"], "inner"),
        "delivery_id",
        "business_date",
        "distibutor_id",
        "state",
        "gender",
        parse_whole_number("age").cast("int").alias("age"),
        number("salary").alias("salary"),
    )
    # Rebalance to avoid small files and to split date partitions that are too large for one task.
    rebalanced_df = published_df.hint("rebalance", "business_date")
    return save_table(
        rebalanced_df,
        output_path(spark, output_dir, "published"),
        partition_by=["business_date"],
    )


def _evaluate_delivery_gate(tables: Tables) -> DataFrame:
    """Return the gate decision and hold ``reason``, if any, for every delivery that has a manifest or rows."""
    deliveries_df = tables["deliveries"]
    violations_df = (
        load_flagged_rows(tables)
        .groupBy("delivery_id")
        .agg(bit_or("broken").alias("broken"))
    )
    superseded_df = deliveries_df.where("replaces_id != delivery_id").selectExpr(
        "replaces_id AS delivery_id", "true AS resent"
    )
    reason_sql = """CASE WHEN announced IS NULL THEN 'no_manifest'
                     WHEN resent THEN 'resent'
                     WHEN broken != 0 THEN 'bad_rows' END"""
    return (
        deliveries_df.selectExpr("delivery_id", "business_date", "true AS announced")
        .join(superseded_df.distinct(), "delivery_id", "left")
        .join(violations_df, "delivery_id", "full")
        .select(
            "delivery_id",
            "business_date",
            expr(reason_sql).alias("reason"),
            rule_numbers().alias("broken_rules"),
        )
        .withColumn("gate", expr("IF(reason IS NULL, 'passed', 'held')"))
    )
