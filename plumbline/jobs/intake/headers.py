"""Header repair: infer which misnamed field holds a missing column from its values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, expr

from plumbline.functions.results import SUCCESS, literal_at
from plumbline.jobs.distributors import DistributorRules
from plumbline.operators.ordering import top_n_per_group
from plumbline.operators.verify import count_rules
from plumbline.plans import conditions
from plumbline.plans.distributor import GENDERS, MAX_AGE, REGISTRY, STATES
from plumbline.plans.rules import satisfies
from plumbline.sources.landed import LandedFiles
from plumbline.sources.tables import DISTRIBUTOR_ID, FILE_COLUMNS, Tables

_IS_NOT_NULL = conditions.not_null("value")
_IS_PLAUSIBLE_AGE = conditions.between("value", 1, MAX_AGE)

# Conditions that identify each file column's values. A plausible age doesn't count as a salary match.
COLUMN_MATCH_CONDITIONS = {
    DISTRIBUTOR_ID: _IS_NOT_NULL & conditions.in_list("value", REGISTRY),
    "state": _IS_NOT_NULL & conditions.one_of("value", STATES),
    "gender": _IS_NOT_NULL & conditions.one_of("value", GENDERS),
    "age": conditions.whole_between("value", 0, MAX_AGE),
    "salary": conditions.is_number("value")
    & conditions.not_negative("value")
    & ~_IS_PLAUSIBLE_AGE,
}


def header_repair_suggestions(
    spark: SparkSession, data_dir: str, min_percent: int = 70
) -> DataFrame:
    """For each column missing from a landed file, suggest the misnamed or duplicate field that holds it.

    The suggestion is the unmapped field with the most values matching the column's condition,
    provided at least ``min_percent`` of the lines match. Ties go to the first field.
    ``field_no`` is 1-based, and ``field_name`` is the lowercased header name.
    """
    tables = Tables(spark, data_dir)
    files = LandedFiles(tables["landed_lines"], FILE_COLUMNS)
    layouts_df = files.layouts.where("lacking != 0")
    rules = [
        satisfies(COLUMN_MATCH_CONDITIONS[column], column).at_least(min_percent)
        for column in FILE_COLUMNS
    ]
    counts_df = count_rules(
        files.unclaimed_fields(layouts_df),
        rules,
        DistributorRules.of(tables).lists,
        by=["file_id", "lacking", "position"],
        like=files.sampled_fields("value"),
    )
    candidates_df = counts_df.where(col("result") == SUCCESS).where(
        "getbit(lacking, rule_no) = 1"
    )
    return (
        top_n_per_group(
            candidates_df, ["file_id", "rule_no"], [desc("n_match"), asc("position")], 1
        )
        .join(layouts_df.select("file_id", "header"), "file_id")
        .select(
            "file_id",
            literal_at(FILE_COLUMNS, "rule_no").alias("column_name"),
            expr("position + 1 AS field_no"),
            expr("header[position] AS field_name"),
            "n_rows",
            "n_match",
        )
    )
