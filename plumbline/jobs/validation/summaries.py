"""Per-sender text summaries of validation results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, when

from plumbline.jobs.distributors import RULES, DistributorRules, with_sender
from plumbline.operators.outcomes import mask_columns, with_outcome_masks
from plumbline.operators.reports import SUMMARY_FIELDS, build_summary_text
from plumbline.operators.sizes import fixed_partitions
from plumbline.operators.verify import count_outcomes, with_rule_metadata
from plumbline.plans.distributor import DISTRIBUTOR
from plumbline.sources.files import write_summary
from plumbline.sources.tables import Tables
from plumbline.sources.workspace import materialize, output_path


def sender_summary_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one tab-separated results file per sender under ``summaries``, and return each summary's text.

    Rows without a manifest have no sender and are excluded. A rerun overwrites all summaries.
    """
    tables = Tables(spark, data_dir)
    evaluated_rows = with_outcome_masks(
        tables["distributor_rows"], RULES, DistributorRules.of(tables).lists
    )
    delivery_counts = evaluated_rows.groupBy(
        "delivery_id", *mask_columns(RULES)
    ).count()
    counts = count_outcomes(
        with_sender(delivery_counts, tables, "inner", summed=True),
        RULES,
        "count",
        by=["sender"],
    )
    results = with_rule_metadata(materialize(counts), DISTRIBUTOR)

    # Write cost depends on file count rather than file size, so the partitions must not be coalesced.
    lines = (
        results.withColumn("sender", _folder_name(col("sender")))
        .repartition(fixed_partitions(spark), "sender")
        .sortWithinPartitions("sender", "rule_no")
        .select("sender", *SUMMARY_FIELDS)
    )
    write_summary(
        lines, output_path(spark, output_dir, "summaries"), partition_by=["sender"]
    )
    return build_summary_text(results, by=["sender"])


def _folder_name(sender: Column) -> Column:
    """Return the sender name if it is safe on all file systems, otherwise its SHA-256 digest."""
    return when(sender.rlike(r"\A[\w.-]{1,60}\z"), sender).otherwise(sha2(sender, 256))
