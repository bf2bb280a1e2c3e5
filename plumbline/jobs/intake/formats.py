"""Validation of distributor rows delivered as JSON messages or in other file formats."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, to_date

from plumbline.functions.results import rule_result
from plumbline.functions.strict_json import with_json_fields
from plumbline.jobs.distributors import RULE_COLUMNS, DistributorRules
from plumbline.operators.reports import report
from plumbline.operators.verify import verify_while_writing
from plumbline.plans.distributor import DISTRIBUTOR
from plumbline.sources.files import read_file, save_table, write_file
from plumbline.sources.tables import FILE_COLUMNS, Tables
from plumbline.sources.workspace import materialize, output_path

EXPORT_FORMATS = ("csv", "json", "parquet")


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Parse the five file columns from the upper-case keys of the JSON ``body``, and add a ``corrupt`` flag."""
    return with_json_fields(
        messages_df, "body", {column: column.upper() for column in FILE_COLUMNS}
    )


def json_feed_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the JSON feed per day, quarantining and counting corrupt messages.

    Corrupt messages are deduplicated and written unchanged to the ``corrupt_messages`` table. The
    other message bodies are parsed map-side and never shuffled.
    """
    tables = Tables(spark, data_dir)
    decoded_df = decode_messages(tables["feed_messages"])
    messages_df = materialize(
        decoded_df.withColumn("body", expr("IF(corrupt, body, NULL)"))
    )
    corrupt_df = (
        messages_df.where("corrupt")
        .select("message_id", "arrived_at", "body")
        .distinct()
    )
    save_table(corrupt_df, output_path(spark, output_dir, "corrupt_messages"))
    return (
        DistributorRules.of(tables)
        .count_records(
            messages_df.withColumn("day", to_date("arrived_at")),
            ["day", "corrupt"],
            key="message_id",
        )
        .groupBy("day", "rule_no")
        .agg(
            expr("sum(IF(corrupt, 0, n_rows)) AS n_rows"),
            expr("sum(IF(corrupt, 0, n_match)) AS n_match"),
            expr("sum(IF(corrupt, n_total, 0)) AS n_corrupt"),
        )
        .withColumn("result", rule_result())
        .select("day", *RULE_COLUMNS, "n_corrupt")
    )


def multi_format_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the distributor rows to ``exports`` as CSV, JSON and Parquet, then read back and validate each.

    The exports are equivalent, except that CSV can't distinguish empty strings from nulls.
    """
    tables = Tables(spark, data_dir)
    source_df = tables["distributor_rows"].select("record_id", *FILE_COLUMNS)
    rules = DistributorRules.of(tables)
    export_dir = output_path(spark, output_dir, "exports")
    result_dfs = []
    for file_format in EXPORT_FORMATS:
        write_file(source_df, f"{export_dir}/{file_format}", file_format)
        exported_df = read_file(
            spark,
            f"{export_dir}/{file_format}",
            file_format,
            schema=source_df.schema,
            multiline=True,
        )
        result_dfs.append(
            rules.count(exported_df, like=source_df).select(
                lit(file_format).alias("file_format"), *RULE_COLUMNS
            )
        )
    return reduce(DataFrame.unionByName, result_dfs)


def verified_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the distributor rows to ``export/rows`` and validate them in the same scan.

    The report is written to ``export/report`` and covers exactly the rows passed to the writer.
    """
    tables = Tables(spark, data_dir)
    export_dir = output_path(spark, output_dir, "export")
    write_rows = partial(write_file, path=f"{export_dir}/rows", file_format=file_format)
    results_df = verify_while_writing(
        tables["distributor_rows"],
        DISTRIBUTOR,
        write_rows,
        DistributorRules.of(tables).lists,
    )
    write_file(report(results_df), f"{export_dir}/report")
    return results_df.select(*RULE_COLUMNS)
