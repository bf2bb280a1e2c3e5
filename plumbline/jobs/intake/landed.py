"""Loading, auditing and validating landed CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, getbit, lit

from plumbline.functions.results import FAILURE, literal_at, rule_result
from plumbline.functions.text import fold_name
from plumbline.jobs.distributors import RULE_COLUMNS, RULES, DistributorRules
from plumbline.sources.files import save_table
from plumbline.sources.landed import LandedFiles
from plumbline.sources.tables import DISTRIBUTOR_ID, FILE_COLUMNS, Tables
from plumbline.sources.workspace import output_path


def csv_ingest_by_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load files with different layouts into the ``loaded_rows`` table as strings, matching columns by name.

    ``ragged`` flags lines that have more or fewer fields than their header.
    """
    files = LandedFiles(Tables(spark, data_dir)["landed_lines"], FILE_COLUMNS)
    parsed_df = files.data_rows(files.layouts)
    loaded_df = parsed_df.selectExpr(
        "file_id", "line_no", *FILE_COLUMNS, "surplus != 0 AS ragged"
    )
    return save_table(loaded_df, output_path(spark, output_dir, "loaded_rows"))


def csv_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header and field counts before any rule runs, so senders can see why a file fails."""
    files = LandedFiles(Tables(spark, data_dir)["landed_lines"], FILE_COLUMNS)
    ragged_counts_df = (
        files.data_rows(files.layouts)
        .groupBy("file_id")
        .agg(
            expr("count_if(surplus < 0) AS n_short"),
            expr("count_if(surplus > 0) AS n_long"),
        )
    )
    missing_columns = F.filter(
        lit(list(FILE_COLUMNS)), lambda _, index: getbit("lacking", index) == 1
    )
    status_sql = """CASE WHEN n_data = 0 THEN 'empty'
                     WHEN lacking != 0 THEN 'missing_columns'
                     WHEN n_short + n_long > 0 THEN 'ragged'
                     ELSE 'ok' END"""
    return (
        files.layouts.join(ragged_counts_df, "file_id", "left")
        .fillna(0, ["n_short", "n_long"])
        .withColumns({"missing_columns": missing_columns, "status": expr(status_sql)})
        .select(
            "file_id",
            "n_blank",
            "n_data",
            "n_short",
            "n_long",
            "missing_columns",
            "n_unknown",
            "status",
        )
    )


def landed_files_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each landed file using its own header, and write all results to ``file_reports``.

    Files without data lines are skipped. Files with a missing column fail every rule with null
    counts, and their data lines are not parsed.
    """
    tables = Tables(spark, data_dir)
    files = LandedFiles(tables["landed_lines"], FILE_COLUMNS)
    layouts_df = files.layouts.where("n_data > 0")
    parsed_df = files.data_rows(layouts_df.where("lacking = 0"))
    validated_df = DistributorRules.of(tables).count(
        parsed_df, ["file_id"], like=files.sampled_fields(DISTRIBUTOR_ID)
    )
    rejected_df = layouts_df.where("lacking != 0").select(
        "file_id",
        expr(f"explode(sequence(0, {len(RULES) - 1})) AS rule_no"),
        lit(FAILURE).alias("result"),
    )
    results_df = validated_df.select("file_id", *RULE_COLUMNS).unionByName(
        rejected_df, allowMissingColumns=True
    )
    return save_table(results_df, output_path(spark, output_dir, "file_reports"))


def missing_column_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For files with a missing column, fail the rules that depend on it and evaluate the rest."""
    tables = Tables(spark, data_dir)
    files = LandedFiles(tables["landed_lines"], FILE_COLUMNS)
    parsed_df = files.data_rows(files.layouts.where("lacking != 0"))
    return (
        DistributorRules.of(tables)
        .count(
            parsed_df, ["file_id", "lacking"], like=files.sampled_fields(DISTRIBUTOR_ID)
        )
        .withColumn(
            "evaluated", _required_columns_mask().bitwiseAND(col("lacking")) == 0
        )
        .selectExpr(
            "file_id",
            "rule_no",
            "evaluated",
            "IF(evaluated, n_rows, NULL) AS n_rows",
            "IF(evaluated, n_match, NULL) AS n_match",
        )
        .withColumn("result", rule_result())
    )


def _required_columns_mask() -> Column:
    """Return the bitmask of the file columns read by rule ``rule_no``."""
    indices_per_rule = [
        {FILE_COLUMNS.index(fold_name(reading.column)) for reading in rule.readings}
        for rule in RULES
    ]
    return literal_at(
        [sum(1 << index for index in indices) for indices in indices_per_rule],
        "rule_no",
    )
