"""Output formats for the results of :func:`plumbline.operators.verify.verify`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    translate,
    when,
)

from plumbline.functions.results import FAILURE, SUCCESS
from plumbline.plans.rules import ERROR, WARNING
from plumbline.sources.literals import empty_table
from plumbline.sources.tables import text_schema

# Maps each report column to its header, in output order.
REPORT_HEADINGS = {
    "file_name": "FileName",
    "column_name": "ColumnName",
    "test_case_id": "TestCaseID",
    "result": "Result",
    "test_case": "TestCase",
}
# The fields of a summary line, in output order.
SUMMARY_FIELDS = ("file_name", "column_name", "test_case", "result")


def select_raw_results(results_df: DataFrame) -> DataFrame:
    """Select each rule's check name, full constraint text, status and counts."""
    status = col("result").alias("constraint_status")
    return results_df.select(
        "rule_no", "check_name", "constraint_text", status, "n_rows", "n_match"
    )


def with_test_case_ids(results_df: DataFrame) -> DataFrame:
    """Add ``test_case_id`` and replace commas in ``test_case`` with pipes to avoid CSV quoting."""
    return results_df.withColumns(
        {
            "test_case_id": concat_ws("_TC_", "file_name", "rule_no"),
            "test_case": translate("test_case", ",", "|"),
        }
    )


def report(results_df: DataFrame) -> DataFrame:
    """Build one table's report with output headers, as a single partition sorted by rule number."""
    return _select_with_headings(with_test_case_ids(results_df), list(REPORT_HEADINGS))


def build_summary_lines(results_df: DataFrame) -> DataFrame:
    """Build one table's summary with output headers, as a single partition sorted by rule number."""
    return _select_with_headings(results_df, SUMMARY_FIELDS)


def empty_report(spark: SparkSession) -> DataFrame:
    """Return an empty report for a file that had nothing to verify."""
    return empty_table(spark, text_schema(*REPORT_HEADINGS.values()))


def build_summary_text(results_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build one ``summary`` per group, with a tab-separated, newline-terminated line per rule, in rule order."""
    line = concat(concat_ws("\t", *SUMMARY_FIELDS), lit("\n"))
    # collect_list is safe here: each group has one row per rule, regardless of the size of the verified data.
    lines = array_sort(collect_list(struct("rule_no", line.alias("line"))))
    return results_df.groupBy(*by).agg(array_join(lines["line"], "").alias("summary"))


def roll_up_statuses(
    results_df: DataFrame, by: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Roll up rule results to a ``check_status`` per check and a ``table_status`` per ``by`` group.

    The status is the worst severity among the failed rules, or ``Success`` if none failed. Any
    severity other than ``Warning`` counts as an error.
    """
    failed = col("result") == FAILURE
    is_warning = col("severity").eqNullSafe(WARNING)
    checks_df = results_df.groupBy(*by, "check_name").agg(
        count("*").alias("n_rules"),
        count_if(failed & is_warning).alias("n_warnings"),
        count_if(failed & ~is_warning).alias("n_errors"),
    )
    table_window = Window.partitionBy(*by)
    return checks_df.withColumns(
        {
            "check_status": _worst_status(col("n_errors"), col("n_warnings")),
            "table_status": _worst_status(
                F.sum("n_errors").over(table_window),
                F.sum("n_warnings").over(table_window),
            ),
        }
    )


def _worst_status(n_errors: Column, n_warnings: Column) -> Column:
    return when(n_errors > 0, ERROR).when(n_warnings > 0, WARNING).otherwise(SUCCESS)


def _select_with_headings(results_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    sorted_df = results_df.coalesce(1).sortWithinPartitions("rule_no")
    return sorted_df.select(*columns).toDF(
        *[REPORT_HEADINGS[column] for column in columns]
    )
